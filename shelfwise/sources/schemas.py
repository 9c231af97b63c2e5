"""Declared schemas of the two star schemas.

Sales (hardware): customers, products, monthly sales and three yearly
rate tables.  Promotions (retail): campaigns, products, stores and the
before/after event table.  Types are fixed here so that every job reads the
same columns with the same types whatever the file says.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 4)
FRACTION = T.DecimalType(5, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DIM_CUSTOMER = _schema(
    ("customer_code", T.LongType()),
    ("customer", T.StringType()),
    ("platform", T.StringType()),
    ("channel", T.StringType()),
    ("market", T.StringType()),
    ("region", T.StringType()),
)

DIM_PRODUCT = _schema(
    ("product_code", T.StringType()),
    ("division", T.StringType()),
    ("segment", T.StringType()),
    ("product", T.StringType()),
    ("variant", T.StringType()),
)

FACT_SALES_MONTHLY = _schema(
    ("date", T.DateType()),
    ("product_code", T.StringType()),
    ("customer_code", T.LongType()),
    ("sold_quantity", T.IntegerType()),
    ("fiscal_year", T.IntegerType()),
)

FACT_GROSS_PRICE = _schema(
    ("product_code", T.StringType()),
    ("fiscal_year", T.IntegerType()),
    ("gross_price", MONEY),
)

FACT_MANUFACTURING_COST = _schema(
    ("product_code", T.StringType()),
    ("cost_year", T.IntegerType()),
    ("manufacturing_cost", MONEY),
)

FACT_PRE_INVOICE_DEDUCTIONS = _schema(
    ("customer_code", T.LongType()),
    ("fiscal_year", T.IntegerType()),
    ("pre_invoice_discount_pct", FRACTION),
)

DIM_CAMPAIGNS = _schema(
    ("campaign_id", T.StringType()),
    ("campaign_name", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)

DIM_PRODUCTS = _schema(
    ("product_code", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
)

DIM_STORES = _schema(
    ("store_id", T.StringType()),
    ("city", T.StringType()),
)

FACT_EVENTS = _schema(
    ("event_id", T.StringType()),
    ("store_id", T.StringType()),
    ("campaign_id", T.StringType()),
    ("product_code", T.StringType()),
    ("base_price", T.IntegerType()),
    ("promo_type", T.StringType()),
    ("quantity_sold_before_promo", T.IntegerType()),
    ("quantity_sold_after_promo", T.IntegerType()),
)

CUSTOMER_DELIVERIES = _schema(
    ("row_id", T.LongType()),
    ("delivery_date", T.DateType()),
    *((f.name, f.dataType) for f in DIM_CUSTOMER.fields),
)

SALES_CHANGES = _schema(
    ("change_id", T.LongType()),
    ("line_id", T.LongType()),
    ("loaded_at", T.TimestampNTZType()),
    ("cancelled", T.BooleanType()),
    *((f.name, f.dataType) for f in FACT_SALES_MONTHLY.fields if f.name != "fiscal_year"),
)

STORE_RECEIPTS = _schema(
    ("line_id", T.LongType()),
    ("store_id", T.StringType()),
    ("product_code", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.IntegerType()),
    ("sold_at", T.TimestampNTZType()),
    ("received_at", T.TimestampNTZType()),
)

SALES_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales_monthly": FACT_SALES_MONTHLY,
    "fact_gross_price": FACT_GROSS_PRICE,
    "fact_manufacturing_cost": FACT_MANUFACTURING_COST,
    "fact_pre_invoice_deductions": FACT_PRE_INVOICE_DEDUCTIONS,
}

PROMOTION_SCHEMAS: dict[str, T.StructType] = {
    "dim_campaigns": DIM_CAMPAIGNS,
    "dim_products": DIM_PRODUCTS,
    "dim_stores": DIM_STORES,
    "fact_events": FACT_EVENTS,
}


@dataclass(frozen=True)
class Constraints:
    """Declared rules of one table: primary key, NOT NULL columns, lengths."""

    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)


# Declared rules of the promotion tables: every column is NOT NULL except
# fact_events.promo_type; maximum lengths are in characters.
PROMOTION_CONSTRAINTS: dict[str, Constraints] = {
    "dim_campaigns": Constraints(
        primary_key=("campaign_id",),
        not_null=("campaign_id", "campaign_name", "start_date", "end_date"),
        max_length={"campaign_id": 20, "campaign_name": 50},
    ),
    "dim_products": Constraints(
        primary_key=("product_code",),
        not_null=("product_code", "product_name", "category"),
        max_length={"product_code": 10, "product_name": 255, "category": 50},
    ),
    "dim_stores": Constraints(
        primary_key=("store_id",),
        not_null=("store_id", "city"),
        max_length={"store_id": 15, "city": 50},
    ),
    "fact_events": Constraints(
        not_null=(
            "event_id",
            "store_id",
            "campaign_id",
            "product_code",
            "base_price",
            "quantity_sold_before_promo",
            "quantity_sold_after_promo",
        ),
        max_length={
            "event_id": 10,
            "store_id": 10,
            "campaign_id": 20,
            "product_code": 10,
            "promo_type": 50,
        },
    ),
}
