"""The split of sales into clean and quarantined rows; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from shelfwise.plans import writes as W
from shelfwise.sources import schemas as S
from shelfwise.sources.tables import SalesTables

DAY = dt.date(2020, 9, 1)
GOOD = (DAY, "A1", 7, 2, 2021)


def test_every_row_is_clean_once_or_quarantined_with_its_first_reason(spark, tmp_path, monkeypatch):
    bad = {
        (None, "A1", 7, 0, 2021): "null_field",
        (DAY, None, 7, 2, 2021): "null_field",
        (dt.date(2031, 1, 1), "A1", 7, -1, 2021): "out_of_range",
        (DAY, "unknown", 7, 0, 2021): "non_positive",
        (DAY, "unknown", 7, 1, 2021): "unknown_product",
    }
    sales = [GOOD] * 6 + [(DAY, "A1", 8, 2, 2021)] + [row for row in bad for _ in range(3)]
    for name, schema in S.SALES_SCHEMAS.items():
        rows = {"fact_sales_monthly": sales, "dim_product": [("A1", *[None] * (len(schema) - 1))]}.get(name, [])
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(W, "COPIES_PER_RUN", 2)  # several runs of copies for the repeated row
    clean, quarantine = W.split_clean_sales(W.tag_sales(SalesTables.read(spark, str(tmp_path))))
    assert sorted(map(tuple, clean.collect())) == [GOOD, (DAY, "A1", 8, 2, 2021)]
    expected = Counter({(*row, reason): 3 for row, reason in bad.items()} | {(*GOOD, "duplicate"): 5})
    assert Counter(map(tuple, quarantine.collect())) == expected
