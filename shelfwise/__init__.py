"""shelfwise: sales, promotion and data-quality analytics as Spark jobs.

Every report is a lazy function from DataFrames (and plain parameters) to a
DataFrame, written with the DataFrame API so that Catalyst can prune
columns, push filters into the Parquet scan, pick join strategies and
plan partial aggregation.  Nothing is collected to the driver.

Sub-packages:

* ``sources``    - table schemas, typed loading, named tables, views, snapshots
* ``functions``  - column builders (revenue, exact ratios, fiscal calendar ...)
* ``operators``  - reusable DataFrame shapes (top-k, ranking, anti joins,
                   skew-aware joins, constraint checks, pre-aggregated pricing)
* ``plans``      - the reports and jobs themselves
* ``streaming``  - incremental loads and continuously updated aggregates
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
