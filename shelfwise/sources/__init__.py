"""Table schemas, typed loading, named tables, views and snapshots."""

from shelfwise.sources.schemas import PROMOTION_CONSTRAINTS, PROMOTION_SCHEMAS, SALES_SCHEMAS
from shelfwise.sources.tables import (
    PromotionTables,
    SalesTables,
    load_typed,
    publish_view,
    replace_table,
    scan_table,
    snapshot_table,
    table_path,
)

__all__ = [
    "PROMOTION_CONSTRAINTS",
    "PROMOTION_SCHEMAS",
    "SALES_SCHEMAS",
    "PromotionTables",
    "SalesTables",
    "load_typed",
    "publish_view",
    "replace_table",
    "scan_table",
    "snapshot_table",
    "table_path",
]
