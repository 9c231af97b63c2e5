"""Histories that grow delivery by delivery; the accounts and sales lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import duck_for
from rowcheck import diff_rows
from shelfwise.plans import histories as H
from shelfwise.sources.schemas import CUSTOMER_DELIVERIES, SALES_CHANGES
from shelfwise.sources.tables import load_typed, table_path

DAYS = [dt.date(2020, 1, d) for d in (1, 5, 9, 20)]


@pytest.mark.parametrize("job", ["customer_history_write", "sales_changes_merge"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, folder, job):
    root = small_dir if folder == "small" else odd_dir
    got = [tuple(r) for r in getattr(H, job)(spark, root).collect()]
    assert diff_rows(got, duck_for(root).sql(getattr(H, f"{job.upper()}_SQL")).fetchall()) is None


def _listing(spark):
    """Account 1 changes twice, 2 is missing once, 3 closes, 4 opens late, 5 is listed twice."""
    markets = {1: ["a", "b", "b", "a"], 2: ["a", "-", "a", "a"], 3: [None, None, "-", "-"], 4: ["-", "-", "x", "x"]}
    rows = [(DAYS[k], code, m) for code, found in markets.items() for k, m in enumerate(found) if m != "-"]
    rows += [(day, 5, m) for day in DAYS for m in ("old", "new")]
    rows = [(n, day, code, "shop", None, "c", m, "r") for n, (day, code, m) in enumerate(rows)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, CUSTOMER_DELIVERIES)


def test_history_has_a_row_per_unchanged_run(spark):
    spans = {(r.customer_code, r.market, r.valid_from, r.valid_to) for r in H.customer_history(_listing(spark)).collect()}
    one, two, three, four = DAYS
    assert spans == {
        (1, "a", one, two), (1, "b", two, four), (1, "a", four, None), (2, "a", one, two), (2, "a", three, None),
        (3, None, one, three), (4, "x", three, None), (5, "new", one, None),
    }


@pytest.mark.parametrize("order", [DAYS, [*DAYS, DAYS[3]], [DAYS[0], DAYS[0], DAYS[1], DAYS[2], DAYS[1], DAYS[3], DAYS[0]]])
def test_delivery_by_delivery_gives_the_same_history(spark, tmp_path, order):
    listing, database = _listing(spark), f"history_{len(order)}"
    whole = H.customer_history(listing)
    for day in order:
        written = H.load_delivery(spark, listing, day, database, str(tmp_path))
    assert sorted(map(repr, written.collect())) == sorted(map(repr, whole.collect()))
    at = H.accounts_at(spark.table(f"{database}.customer_history"), dt.date(2020, 1, 10)).collect()
    assert {(r.customer_code, r.market) for r in at} == {(1, "b"), (2, "a"), (4, "x"), (5, "new")}


def test_pieces_of_the_feed_give_the_same_sales_in_any_order(spark, small_dir, tmp_path):
    feed = load_typed(spark, table_path(small_dir, "sales_changes"), SALES_CHANGES)
    want = sorted(map(repr, H.current_sales(H.latest_versions(feed)).collect()))
    for order in ([0, 1, 2], [2, 0, 2, 1]):
        database = f"feed_{len(order)}"
        for k in order:
            H.apply_changes(spark, feed.where(f"change_id % 3 = {k}"), database, str(tmp_path))
        assert sorted(map(repr, spark.table(f"{database}.sales_current").collect())) == want


def test_a_late_older_version_does_not_bring_a_cancelled_line_back(spark, tmp_path):
    at = lambda hour: dt.datetime(2021, 1, 1, hour)
    row = lambda change, hour, cancelled, units: (change, 7, at(hour), cancelled, None, "A", None, units)
    pieces = [[row(5, 3, True, 1)], [row(9, 2, False, 2)], [row(4, 3, False, 3)], [row(6, 3, False, None)]]
    sizes = []
    for piece in pieces:
        current = H.apply_changes(spark, spark.createDataFrame(piece, SALES_CHANGES), "cancelled_feed", str(tmp_path))
        sizes.append(current.count())
    assert sizes == [0, 0, 0, 1] and current.first().sold_quantity is None and current.first().fiscal_year is None


def test_a_failed_write_leaves_the_earlier_table(spark, tmp_path):
    good = spark.createDataFrame([(1, 7, dt.datetime(2021, 1, 1), False, None, "A", None, 3)], SALES_CHANGES)
    H.apply_changes(spark, good, "stopped_feed", str(tmp_path))
    with pytest.raises(Exception, match="stop here"):
        H.apply_changes(spark, good.selectExpr("change_id + 1 AS change_id", "* EXCEPT (change_id, sold_quantity)", "raise_error('stop here') AS sold_quantity"), "stopped_feed", str(tmp_path))
    assert spark.table("stopped_feed.sales_current").first().sold_quantity == 3
