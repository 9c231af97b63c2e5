"""Text deliveries read record by record under a declared schema.

Each record of a delimited (CSV) or JSON delivery is kept as it was written
until it has been read as the declared types, so a record that cannot be read
is set aside with its own text instead of turning into NULLs.

Delimited files start with the column names.  Fields may be quoted; a quoted
field can hold commas, line breaks and doubled quotes.  An empty field without
quotes is NULL, a quoted one an empty text.  JSON files hold one object a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL inside Spark's CSV reader, which otherwise takes an empty text for NULL.
_NULL = "\x00NULL\x00"
CSV_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": _NULL,
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "columnNameOfCorruptRecord": "_unread",
}
JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "enableDateTimeParsingFallback": "false", "columnNameOfCorruptRecord": "_unread"}
_TEXT = T.StructField("_unread", T.StringType())


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the text of every record, however many lines and fields it has.

    No field is a date of this form, so the reader hands over each record's text as unreadable.
    """
    schema = T.StructType([T.StructField("_first", T.DateType()), _TEXT])
    unread = spark.read.options(**CSV_OPTIONS | {"header": "true", "dateFormat": "'\x01unread\x01'yyyy"}).schema(schema).csv(path)
    return unread.select(F.coalesce("_unread", F.col("_first").cast("string")).alias("record"))


def _require(path: str, schema: T.StructType, found: Sequence[str]) -> None:
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{path} lacks the declared columns {', '.join(missing)}")


def read_records(spark: SparkSession, path: str, schema: T.StructType, format: str = "csv") -> DataFrame:
    """(record, row, readable) for each record of the ``csv`` or ``json`` delivery at ``path``.

    ``row`` has the fields of ``schema``, found by name in any order.  It is
    ``readable`` if every value fits its declared type and, in CSV, the record
    has as many fields as the header.  A declared column that no record of the
    delivery names is an error.
    """
    if format == "csv":
        header = spark.read.options(**CSV_OPTIONS | {"header": "true"}).csv(path).columns
        _require(path, schema, header)
        kinds = {f.name: f.dataType for f in schema.fields}
        fields = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in header] + [_TEXT])
        records = _csv_records(spark, path)
        parsed = F.from_csv("record", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), CSV_OPTIONS)
    elif format == "json":
        records = spark.read.text(path).withColumnRenamed("value", "record").where(F.trim("record") != "")
        names = records.agg(F.array_distinct(F.flatten(F.collect_set(F.json_object_keys("record"))))).first()[0]
        if names or not records.isEmpty():
            _require(path, schema, names)
        parsed = F.from_json("record", T.StructType([*schema.fields, _TEXT]), JSON_OPTIONS)
    else:
        raise ValueError(f"unknown format {format}")
    row = F.struct(*[F.col(f"_parsed.`{f.name}`").alias(f.name) for f in schema.fields])
    return records.withColumn("_parsed", parsed).select("record", row.alias("row"), F.col("_parsed._unread").isNull().alias("readable"))
