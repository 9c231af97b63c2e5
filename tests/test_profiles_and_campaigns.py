"""Column profiles, campaign forecasts and daily campaign totals on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import duck_for
from rowcheck import diff_rows
from shelfwise.plans import promo_forecast, table_profile
from shelfwise.sources import schemas as S
from shelfwise.streaming import campaign_days

JOBS = {
    "profile": (table_profile.table_profile_write, table_profile.TABLE_PROFILE_WRITE_SQL),
    "days": (campaign_days.streaming_campaign_days, campaign_days.STREAMING_CAMPAIGN_DAYS_SQL),
}


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job):
    run, sql = JOBS[job]
    want = duck_for(odd_dir).sql(sql).fetchall()
    assert want and diff_rows([tuple(r) for r in run(spark, odd_dir).collect()], want) is None


def test_profile_sorts_values_by_their_type(spark):
    rows = [(9, Decimal("0.2300"), "b", None), (10, Decimal("-1"), "", None), (10, None, "B", None), (9, None, "é", None)]
    df = spark.createDataFrame(rows, "n int, rate decimal(5,4), name string, day date")
    want = {
        ("n", 4, 0, 2, "9", "10", "9", 2),
        ("rate", 4, 2, 2, "-1.0000", "0.2300", "-1.0000", 1),
        ("name", 4, 0, 4, "", "é", "", 1),
        ("day", 4, 4, 0, None, None, None, 0),
    }
    assert {tuple(r) for r in table_profile.profile_columns(df).collect()} == want
    assert {tuple(r)[1:] for r in table_profile.profile_columns(df.limit(0)).collect()} == {(0, 0, 0, None, None, None, 0)}


def _events(spark, *rows):
    return spark.createDataFrame([("E", "S", "C", "P", 10, *r) for r in rows], S.FACT_EVENTS)


def test_forecast_follows_the_response_of_its_type(spark):
    response = promo_forecast.learn_response(_events(spark, ("BOGOF", 10, 30), ("BOGOF", 10, 30), ("BOGOF", 1, 900), (None, 10, 20), (None, 0, 5), (None, 4, 8)))
    planned = _events(spark, ("BOGOF", 7, None), (None, 7, 1), ("new", 7, 1), ("BOGOF", None, 1))
    assert [r.forecast_units for r in promo_forecast.forecast_events(planned, response).collect()] == [21, 14, 21, 0]
    assert [r.forecast_units for r in promo_forecast.forecast_events(planned, promo_forecast.learn_response(planned.limit(0))).collect()] == [7, 7, 7, 0]


def test_daily_totals_survive_a_restart_and_late_receipts(spark, tmp_path):
    def line(n, units, hours, day=10):
        sold = dt.datetime(2024, 1, day, 23, 30)
        return n, "S", "P", units, 5, sold, sold + dt.timedelta(hours=hours)

    folder, day = str(tmp_path / "inbox"), dt.date(2024, 1, 10)
    campaigns = spark.createDataFrame([("C1", "x", day, day), ("C2", "y", day, dt.date(2024, 1, 11))], S.DIM_CAMPAIGNS)
    found = []
    # The second delivery sends line 1 again, and line 2 exactly 48 hours after its sale.
    for lines in ([line(1, 2, 1), line(3, 50, 49), line(4, 9, 1, 12)], [line(1, 2, 30), line(2, -1, 48), line(5, 4, 0, 11)]):
        spark.createDataFrame(lines, S.STORE_RECEIPTS).coalesce(1).write.mode("append").parquet(folder)
        campaign_days.start_campaign_days(spark, folder, "*.parquet", campaigns, "days_test", root=str(tmp_path / "tables"), checkpoint=str(tmp_path / "progress")).awaitTermination()
        found.append({(r.campaign_id, r.day.day): (r.units, r.revenue) for r in campaign_days.read_totals(spark, "days_test").collect()})
        # The next run starts with a catalog that has never seen the tables.
        late = [r.line_id for r in spark.table("retail_events.days_test_late").collect()]
        for part in ("", "_sales", "_late"):
            spark.sql(f"DROP TABLE retail_events.days_test{part}")
        assert late == [3]
    assert found == [{("C1", 10): (2, 10), ("C2", 10): (2, 10)}, {("C1", 10): (1, 5), ("C2", 10): (1, 5), ("C2", 11): (4, 20)}]
