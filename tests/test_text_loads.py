"""Text deliveries record by record; all records are made up for the tests, the broken ones on purpose."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shelfwise.plans.text_loads import load_promotion_text
from shelfwise.sources import schemas as S
from shelfwise.sources.deliveries import read_records
from shelfwise.sources.tables import load_typed

DAY = dt.date(2024, 1, 2)
CAMPAIGNS = """end_date,campaign_id,note,campaign_name,start_date
2024-01-02,C1,x," a ""b"", \\
\r
 c ",2024-01-02
2024-1-2,C2,x,other date form,2024-01-02
2024-01-02,"",x,,2024-01-02
one field
"5"
2024-01-02,C4,x,y,2024-01-02,one too many
2024-01-02,007,x,  É  ,2024-01-02
"""


def test_csv_records_keep_their_values_or_their_text(spark, tmp_path):
    (tmp_path / "part.csv").write_text(CAMPAIGNS, newline="")
    rows = read_records(spark, str(tmp_path), S.DIM_CAMPAIGNS).collect()
    assert [tuple(r.row) for r in rows if r.readable] == [("C1", ' a "b", \\\n\r\n c ', DAY, DAY), ("", None, DAY, DAY), ("007", "  É  ", DAY, DAY)]
    refused = [r.record for r in rows if not r.readable]
    assert refused == ["2024-1-2,C2,x,other date form,2024-01-02", "one field", '"5"', "2024-01-02,C4,x,y,2024-01-02,one too many"]


def _event(**changes):
    whole = {"event_id": "4.07E+31", "store_id": "S", "campaign_id": "C", "product_code": "P", "base_price": 10, "promo_type": "", "quantity_sold_before_promo": 3, "quantity_sold_after_promo": 4}
    return whole | changes


EVENTS = [_event(), _event(), _event(promo_type=None), _event(base_price=None), _event(quantity_sold_after_promo="many"), _event(base_price=2**31)]


def _deliver(folder, format, events=EVENTS):
    tables = {
        "dim_campaigns": [{"campaign_id": "C", "campaign_name": "Spring", "start_date": "2024-01-02", "end_date": "2024-01-02"}],
        "dim_products": [{"product_code": "P", "product_name": 'a "b",\n\\', "category": "c"}],
        "dim_stores": [{"city": "Pune", "store_id": "S"}],
        "fact_events": events,
    }
    field = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"'
    for name, rows in tables.items():
        (folder / name).mkdir(parents=True)
        csv = "\n".join([",".join(rows[0]), *[",".join(map(field, r.values())) for r in rows]]) + "\n"
        (folder / name / f"part.{format}").write_text(csv if format == "csv" else "\n".join(map(json.dumps, rows)) + '\n{"event_id": "cut off\n' * (name == "fact_events"))


@pytest.mark.parametrize("format", ["csv", "json"])
def test_loaded_and_quarantined_records_add_up(spark, tmp_path, format):
    _deliver(tmp_path / "first", format)
    for _ in range(2):
        loaded = load_promotion_text(spark, str(tmp_path / "first"), format, f"text_{format}", str(tmp_path / "tables"))
        assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(repr(tuple(e.values())) for e in EVENTS[:3])
        refused = [r.record for r in spark.table(f"text_{format}.promotion_quarantine").collect()]
        assert len(refused) == 3 + (format == "json") and any("many" in r for r in refused)
    assert spark.table(f"text_{format}.dim_products").first().product_name == 'a "b",\n\\'
    short = [{k: v for k, v in e.items() if k != "promo_type"} for e in EVENTS[:1]]
    _deliver(tmp_path / "second", format, short)
    with pytest.raises(ValueError, match="promo_type"):
        load_promotion_text(spark, str(tmp_path / "second"), format, f"text_{format}", str(tmp_path / "tables"))
    assert spark.table(f"text_{format}.fact_events").count() == 3


@pytest.mark.parametrize(
    "format,text",
    [("csv", "store_id,city\nS1,Pune\nS2\n"), ("json", '{"store_id": "S1", "city": "Pune"}\n{"store_id": "S2", "ci\n')],
)
def test_a_typed_load_stops_at_a_broken_record(spark, tmp_path, format, text):
    (tmp_path / "part").write_text(text)
    options = {"header": "true"} if format == "csv" else {}
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_typed(spark, str(tmp_path), S.DIM_STORES, format=format, **options).select("store_id").collect()


def test_a_typed_load_stops_at_a_value_of_another_type(spark, tmp_path):
    (tmp_path / "part").write_text('{"product_code": "A", "fiscal_year": "soon", "gross_price": 1.5}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|PARSE"):
        load_typed(spark, str(tmp_path), S.FACT_GROSS_PRICE, format="json").collect()
