"""Quality rules with robust multivariate outliers, in DataFrame functions only.

Simple rules drop texts that are very short or mostly repeat themselves.  The
rest are described by a few transformed statistics.  For each language and
source, a minimum-covariance-determinant estimate finds the centre and spread
of the most compact three quarters of its documents, and a document far from
that centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.staging import read_table, stage

SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
GROUP = ("lang", "source")
# Least standard deviation of each transformed statistic: a group in which nearly all texts agree still allows this much.
LEAST_SPREAD = {"length": 0.5, "word_length": 0.5, "symbols": 0.05, "dup_lines": 0.08, "repeats": 0.08}
# Documents' worth of weight that the estimate of the whole corpus has in each group's own.
PRIOR_DOCUMENTS = 50
CORE_SHARE = 0.75
STEPS = 3
# Squared distances above this are outliers; six standard deviations along any one direction.
FARTHEST = 36.0


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and counts over the whole ``text`` (NULL: empty).

    n_words; word_chars, the code points in words; n_symbols; n_dup_lines,
    the lines with a word that equal an earlier line; n_repeat_words, the
    words inside 3-word windows that occur twice or more in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD_CHARACTER)))
    parts = docs.select("doc_id", *GROUP, text.alias("text"), F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"), lines.alias("lines"))
    word = F.col("words")
    windows = F.when(F.size(word) >= 3, F.transform(F.slice(word, 3, F.size(word)), lambda third, i: F.xxhash64(word[i], word[i + 1], third))).otherwise(F.array().cast("array<bigint>"))
    counted = parts.select(
        "doc_id",
        *GROUP,
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    sorted_windows = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = counted.withColumn("sorted", F.when(some_repeat, sorted_windows)).drop("windows")
    same = lambda w, i: (w["hash"] == F.get("sorted", i - 1)["hash"]) | (w["hash"] == F.get("sorted", i + 1)["hash"])
    starts = F.transform(F.filter("sorted", lambda w, i: F.coalesce(same(w, i), (i == 0) & (w["hash"] == F.get("sorted", i + 1)["hash"]), F.lit(False))), lambda w: w["at"])
    repeated = ordered.withColumn("starts", starts).drop("sorted")
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda at: F.array(at, at + 1, at + 2))))
    return repeated.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("starts")


def transformed(stats: DataFrame) -> dict[str, Column]:
    """The statistics on scales on which clean texts of one source spread about evenly."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "length": F.log(words),
        "word_length": F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _moments(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Count, sums and sums of products of the columns ``names`` per group."""
    sums = [F.sum(n).alias(f"s_{n}") for n in names]
    products = [F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), *sums, *products)


def _estimate(core: DataFrame, names: list[str]) -> DataFrame:
    """Centre m_* and Cholesky factor l_*_* of each group's spread, drawn towards the whole corpus's."""
    own, every = _moments(core, list(GROUP), names), _moments(core, [], names)
    values = [c for c in own.columns if c.startswith("s_")]
    both = own.crossJoin(F.broadcast(every.select(*[(F.col(c) / F.greatest("n", F.lit(1))).alias(f"all_{c}") for c in values])))  # one row of means
    weight = F.col("n") + PRIOR_DOCUMENTS
    table = both.select(*GROUP, *[((F.col(c) + PRIOR_DOCUMENTS * F.col(f"all_{c}")) / weight).alias(c) for c in values])
    table = table.select("*", *[F.col(f"s_{n}").alias(f"m_{n}") for n in names])
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            inner = reduce(lambda x, k: x + F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}"), names[:j], F.lit(0.0))
            rest = F.col(f"s_{a}_{b}") - F.col(f"m_{a}") * F.col(f"m_{b}") - inner
            entry = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[a] ** 2) if a == b else rest / F.col(f"l_{b}_{b}")
            table = table.withColumn(f"l_{a}_{b}", entry)
    return table.select(*[F.col(g).alias(f"of_{g}") for g in GROUP], *[c for c in table.columns if c[:2] in ("m_", "l_")])


def _distances(rows: DataFrame, estimate: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their group's centre (NULL without an estimate)."""
    same_group = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in GROUP])
    joined, scaled = rows.join(estimate, same_group, "left"), []
    for i, a in enumerate(names):
        inner = reduce(lambda x, k: x + F.col(f"l_{a}_{names[k]}") * scaled[k], range(i), F.lit(0.0))
        scaled.append((F.col(a) - F.col(f"m_{a}") - inner) / F.col(f"l_{a}_{a}"))
    return joined.select(*rows.columns, reduce(lambda a, b: a + b, [s * s for s in scaled]).alias("distance"))


def flag_outliers(docs: DataFrame) -> DataFrame:
    """(doc_id, counts of ``text_statistics``, distance, base_failed, kept) for each row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of them repeated.
    Such texts, NULL and empty ones among them, take no part in the estimates
    and have no distance.  A NULL language or source is a group like any
    other, and a small group leans on the whole corpus.  Repeated rows all
    count and all come back.
    """
    stats = stage(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    columns = transformed(stats)
    names = list(columns)
    rows = stats.withColumn("base_failed", failed).select("*", *[c.alias(n) for n, c in columns.items()])
    sound = rows.where("NOT base_failed").select(*GROUP, *names)
    estimate = stage(_estimate(sound, names), "outlier-estimate")
    for _ in range(STEPS):
        measured = _distances(sound, estimate, names)
        cut = measured.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
        cut = cut.select(*[F.col(g).alias(f"of_{g}") for g in GROUP], "cut")
        same_group = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in GROUP])
        core = measured.join(cut, same_group).where("distance <= cut").select(*GROUP, *names)
        estimate = stage(_estimate(core, names), "outlier-estimate")
    judged = _distances(rows, estimate, names).withColumn("distance", F.when(~F.col("base_failed"), F.col("distance")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distance", "base_failed", kept.alias("kept"))


def document_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules and outliers of the ``documents`` table."""
    return flag_outliers(read_table(spark, root, "documents"))
