"""From raw documents to encoded training text, one written stage after another.

Each stage takes (spark, docs, root), where ``root`` is the folder of the
tables, and returns a DataFrame that the next one reads from Parquet.  All
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import near_duplicates as near
from shelfwise.llm import paragraph_dedup, piece_lattice, source_mix
from shelfwise.llm import quality_ranking as quality
from shelfwise.llm.staging import read_table, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the ranking learned from ``labels`` scores below its cut."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest ``doc_id``, of each group of near-duplicates."""
    groups = near.near_duplicates(docs)
    gone = groups.where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out paragraphs that an earlier document holds too, and count the characters anew."""
    kept = paragraph_dedup.drop_repeated_paragraphs(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return source_mix.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's SentencePiece ids."""
    return piece_lattice.encode_documents(docs, piece_lattice.piece_model())


STAGES = [
    ("keep good documents", keep_good_documents),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop repeated passages", drop_repeated_passages),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, root, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name.replace(" ", "-"))
    return docs
