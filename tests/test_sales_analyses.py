"""Priced sales, the dashboard summary, bundles, drivers, forecasts and segments on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from conftest import duck_for
from rowcheck import diff_rows
from shelfwise.plans import bundles, demand, filled_rates, market_months, price_response, receipts, revenue_drivers, sales_cube, segments, stock_classes
from shelfwise.sources import schemas as S
from shelfwise.sources.tables import PromotionTables, SalesTables

JOBS = {
    "filled": (filled_rates.sales_rates_filled_write, filled_rates.SALES_RATES_FILLED_WRITE_SQL),
    "cube": (sales_cube.sales_cube_write, sales_cube.SALES_CUBE_WRITE_SQL),
    "bundles": (bundles.product_bundle_pairs, bundles.PRODUCT_BUNDLE_PAIRS_SQL),
    "drivers": (revenue_drivers.revenue_change_drivers, revenue_drivers.REVENUE_CHANGE_DRIVERS_SQL),
    "months": (market_months.market_unusual_months, market_months.MARKET_UNUSUAL_MONTHS_SQL),
    "response": (price_response.product_price_response, price_response.PRODUCT_PRICE_RESPONSE_SQL),
    "classes": (stock_classes.product_stock_classes, stock_classes.PRODUCT_STOCK_CLASSES_SQL),
    "events": (receipts.campaign_events_build, receipts.CAMPAIGN_EVENTS_BUILD_SQL),
}


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job):
    run, sql = JOBS[job]
    want = duck_for(odd_dir).sql(sql).fetchall()
    for _ in range(2 if job == "cube" else 1):
        assert diff_rows([tuple(r) for r in run(spark, odd_dir).collect()], want) is None


def _tables(spark, **rows):
    names = {"sales": S.FACT_SALES_MONTHLY, "price": S.FACT_GROSS_PRICE, "cost": S.FACT_MANUFACTURING_COST, "discount": S.FACT_PRE_INVOICE_DEDUCTIONS, "customer": S.DIM_CUSTOMER, "product": S.DIM_PRODUCT}
    return SalesTables(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in names.items()})


def _sale(year, product="A", customer=1, quantity=2, day=dt.date(2021, 1, 1)):
    return day, product, customer, quantity, year


def test_rates_come_from_the_nearest_year(spark):
    price = [("A", 2019, Decimal(1)), ("A", 2021, Decimal(3)), ("A", 2021, Decimal(4)), ("A", 2021, None), ("A", 2023, Decimal(5)), ("B", 2020, None)]
    years = [2018, 2019, 2020, 2021, 2022, 2024, None]
    t = _tables(spark, sales=[*map(_sale, years), _sale(2020), _sale(2020, "B"), _sale(2020, None, None)], price=price, discount=[(1, 2021, Decimal("0.1"))])
    rows = filled_rates.fill_rates(t).collect()
    found = Counter((r.fiscal_year, r.product_code, r.price_year, r.gross_price, r.gross_sales_amount) for r in rows)
    taken = {2018: (2019, 1), 2019: (2019, 1), 2020: (2019, 1), 2021: (2021, 4), 2022: (2021, 4), 2024: (2023, 5)}
    want = Counter({(y, "A", of, rate, 2 * rate): 1 + (y == 2020) for y, (of, rate) in taken.items()})
    assert found == want + Counter({(None, "A", None, None, None): 1, (2020, "B", None, None, None): 1, (2020, None, None, None, None): 1})
    assert sum(r.discount_year == 2021 for r in rows) == 8 and not any(r.cost_year for r in rows)


def test_subtotals_keep_real_nulls_apart(spark):
    t = _tables(
        spark,
        sales=[_sale(2021), _sale(2021, customer=2), _sale(2020, customer=2)],
        price=[("A", y, Decimal(3)) for y in (2020, 2021)],
        cost=[("A", y, Decimal(1)) for y in (2020, 2021)],
        customer=[(1, "x", "p", None, "India", "r"), (2, "x", "p", "Direct", None, "r")],
        product=[("A", None, "s", "p", "v")],
    )
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in sales_cube.sales_cube(t).collect()}
    assert len({k[0] for k in rows}) == 16
    assert rows["", None, None, None, None] == (6, 18, 6, 2)
    assert rows["market", None, None, None, None] == (4, 12, 4, 1)
    assert rows["market", None, "India", None, None] == (2, 6, 2, 1)
    assert rows["division", None, None, None, None] == (6, 18, 6, 2)


def test_pairs_equal_brute_force_with_one_huge_basket(spark):
    baskets = {(1, 1): [f"P{k}" for k in range(400)]} | {(c, m): ["P1", "P2", f"P{c}"][: 1 + c % 3] for c in range(2, 22) for m in (1, 2)}
    sales = [_sale(2021, p, c, 1, dt.date(2021, m, 5)) for (c, m), found in baskets.items() for p in found]
    items = bundles.basket_items(_tables(spark, sales=[*sales, *sales[:50], _sale(2021, "P1", 99, 0)]).sales).checkpoint()
    pairs = Counter(p for found in baskets.values() for p in combinations(sorted(set(found)), 2))
    found = {(r.product_a, r.product_b): r.baskets for r in bundles.frequent_pairs(items, "0.05").collect()}
    assert found == {p: n for p, n in pairs.items() if 20 * n >= len(baskets)} and found


def test_effects_add_up_to_the_change(spark):
    t = _tables(
        spark,
        sales=[_sale(2020, "A", 1, 10), _sale(2021, "A", 1, 15), _sale(2021, "B", 1, 3), _sale(2020, "C", 1, 4), _sale(2020, "A", 1, None)],
        price=[("A", 2020, Decimal(2)), ("A", 2021, Decimal(3)), ("B", 2021, Decimal(5)), ("C", 2020, Decimal(1)), ("A", 2020, None)],
        customer=[(1, "x", "p", "c", None, "r")],
    )
    assert [tuple(r) for r in revenue_drivers.revenue_drivers(t).collect()] == [(None, 24, 60, 10.0, 15.0, 15.0, -4.0)]


def test_later_sales_never_change_a_forecast(spark, small_dir):
    monthly = demand.monthly_units(SalesTables.read(spark, small_dir).sales).checkpoint()
    forecast = {tuple(r) for r in demand.forecast_demand(monthly, demand.HELD_BACK).collect()}
    changed = monthly.selectExpr("product_code", "month", "if(month >= '2021-03-01', 7, units) AS units")
    assert forecast == {tuple(r) for r in demand.forecast_demand(changed, demand.HELD_BACK).collect()}
    february = {r.product_code: r.units for r in monthly.where("month = '2021-02-01'").collect()}
    rows = demand.held_back_forecast(monthly).collect()
    repeat = sum(abs(february.get(r.product_code, 0) - r.actual_units) for r in rows)
    assert sum(abs(r.forecast_units - r.actual_units) for r in rows) < 0.95 * repeat


def test_one_month_of_sales_is_enough_for_a_forecast(spark):
    monthly = demand.monthly_units(_tables(spark, sales=[_sale(2021, quantity=-6, product="B"), _sale(2021, quantity=12), _sale(2021, quantity=None, product="C")]).sales)
    found = demand.forecast_demand(monthly, demand.HELD_BACK).collect()
    assert len(found) == 18 and {(r.product_code, r.forecast_units) for r in found} == {("A", 2.0), ("B", 0.0), ("C", 0.0)}


def _segments(spark, activity):
    rows = spark.createDataFrame(activity, "customer_code long, units long, active_months long, products long")
    return {r.customer_code: r.segment for r in segments.segment_customers(segments.scale_measures(rows)).collect()}


def test_segments_find_planted_groups_in_the_order_of_units(spark):
    planted = [(100_000, 24, 200), (5_000, 23, 10), (300, 3, 90), (10, 2, 2)]
    activity = [(10 * k + g, u + k, m, p) for g, (u, m, p) in enumerate(planted) for k in range(5 + 20 * g)]
    activity = [(i, *rest) for i, (_, *rest) in enumerate(activity)]
    group = [g for g in range(4) for _ in range(5 + 20 * g)]
    assert _segments(spark, activity) == {i: g + 1 for i, g in enumerate(group)}


def test_few_different_accounts_give_few_segments(spark):
    assert _segments(spark, [(1, 5, 1, 1), (2, 5, 1, 1), (3, 9, 1, 1)]) == {1: 2, 2: 2, 3: 1}
    assert _segments(spark, [(1, 5, 1, 1)]) == {1: 1}
    assert set(_segments(spark, [(i, 5, 1, 1) for i in range(90)] + [(90, 6, 1, 1), (91, 7, 1, 1), (92, 8, 2, 1)]).values()) == {1, 2, 3, 4}
    assert _segments(spark, []) == {}


def test_a_planted_jump_is_unusual_and_steady_markets_are_not(spark):
    customer = [(c, "x", "p", "c", m, "r") for c, m in enumerate(["India", "USA", None, "Peru"])]
    month = lambda k: dt.date(2019 + (8 + k) // 12, (8 + k) % 12 + 1, 1 + k % 5)
    season = lambda k: 3 if month(k).month == 12 else 1
    sales = [_sale(2020, "A", c, (10 + 90 * c) * season(k) * (9 if (c, k) == (1, 7) else 1) + k % 3, month(k)) for c in range(3) for k in range(24)]
    found = market_months.unusual_months(_tables(spark, sales=[*sales, _sale(2020, "A", 3)], customer=customer)).collect()
    assert len(found) == 72 and [(r.market, r.month) for r in found if r.unusual] == [("USA", dt.date(2020, 4, 1))]


def test_price_response_is_the_least_squares_line(spark):
    event = lambda product, price, promo, before, after: ("E", "S", "C", product, price, promo, before, after)
    events = [event("A", 100, "50% OFF", 10, 40), event("A", 100, "BOGOF", 10, 40), event("B", 7, None, 3, 900), event("B", 7, "x", 4, 900), event("C", 400, "500 Cashback", 5, 9), event("D", 8, "25% OFF", 6, 6), event("E", 0, "BOGOF", 6, 6)]
    found = {r.product_code: tuple(r)[1:] for r in price_response.price_response(PromotionTables(events=spark.createDataFrame(events, S.FACT_EVENTS))).collect()}
    assert found["A"] == pytest.approx((4, -2.0, 1.0)) and found["B"] == (2, None, None) and found["C"] == (1, None, None)
    assert found["D"] == (2, pytest.approx(0), None) and len(found) == 4


def test_products_of_equal_revenue_share_a_class(spark):
    revenue = [("A", 70), ("B", 10), ("C", 5), ("D", 5), ("E", 5), ("F", 5)]
    classes = stock_classes.stock_classes(spark.createDataFrame([(p, Decimal(r)) for p, r in revenue], "product_code string, revenue decimal(38,4)"))
    assert {r.product_code: (r.share_above, r.stock_class) for r in classes.collect()} == {"A": (0, "A"), "B": (0.7, "A"), **{p: (0.8, "B") for p in "CDEF"}}
    assert stock_classes.stock_classes(classes.select("product_code", "revenue").limit(0)).count() == 0


def test_receipts_count_once_and_for_every_campaign_of_their_day(spark):
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour)
    line = lambda n, day, units, received=1: (n, "S", "P", units, 5, at(day, 23), dt.datetime(2024, 2, received))
    sales = [line(1, 10, 2), line(1, 10, 2, 3), line(2, 10, -1), line(3, 3, 4), line(4, 2, 9), line(5, 16, 1), line(6, 17, 50)]
    campaigns = [("C1", "x", dt.date(2024, 1, 10), dt.date(2024, 1, 16)), ("C2", "y", dt.date(2024, 1, 17), dt.date(2024, 1, 16))]
    found = receipts.campaign_events(spark.createDataFrame(sales, S.STORE_RECEIPTS), spark.createDataFrame(campaigns, S.DIM_CAMPAIGNS)).collect()
    assert {tuple(r) for r in found} == {("S", "C1", "P", 4, 2, 20, 10), ("S", "C2", "P", 2, 0, 10, 0)}
