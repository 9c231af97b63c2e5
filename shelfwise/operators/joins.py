"""Join shapes the standard operators do not give directly.

* ``not_in``      - SQL ``NOT IN`` (null-aware) as a shuffle anti join
* ``salted_join`` - a left join that spreads the rows of each key over several tasks
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``key`` is ``NOT IN`` the right side's key values.

    Three-valued logic as in SQL: if the right side holds a NULL key nothing
    is returned, and a NULL left key is returned only when the right side is
    empty.  Written as a ``left_anti`` join plus two scalar guards, so it
    shuffles on the key instead of needing the right side to fit in a
    broadcast (which the null-aware anti join requires).
    """
    rk = right_key or key
    r = right.select(F.col(rk).alias(key))
    stats = r.agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count(F.lit(1)).alias("rows"),
    )
    null_keys = stats.select("null_keys").scalar()
    rows = stats.select("rows").scalar()
    anti = left.join(r.where(F.col(key).isNotNull()), on=key, how="left_anti")
    return anti.where((null_keys == 0) & (F.col(key).isNotNull() | (rows == 0)))


def salted_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], spread_by: Sequence[str], salts: int = 8, keep_salt: bool = False) -> DataFrame:
    """``fact.join(dim, keys, "left")`` with each key's rows spread over ``salts`` tasks.

    Each fact row gets a salt from its ``spread_by`` columns, and each ``dim``
    row is repeated once per salt, so every pair meets exactly once.  A
    dominant key, or the rows without one, then never land in a single task.
    Meant for a ``dim`` that is much smaller than ``fact``.  With ``keep_salt``
    the salt stays as column ``_salt``.
    """
    salted = fact.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))
    repeated = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = salted.join(repeated, [*keys, "_salt"], "left")
    return joined if keep_salt else joined.drop("_salt")
