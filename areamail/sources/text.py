"""Delimited text lookups: every column as text, every cell trimmed.

No type inference: the schema comes from the header (or the caller), all
columns are strings, and codes keep their leading zeros. Empty cells read as
empty strings, not NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail.operators.lookups import trim_cells

# A value no lookup file holds: no cell text is turned into NULL (empty cells become '' below).
_NO_NULL_MARKER = "\u0000"


def _reader(spark: SparkSession, sep: str):
    return (spark.read.option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", "true")  # a quoted cell may hold line breaks
            .option("nullValue", _NO_NULL_MARKER).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))


def header_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the header line (read by Spark, first line only)."""
    first = _reader(spark, sep).option("header", "false").csv(path).limit(1).collect()
    return [c.strip() for c in first[0]] if first else []


def csv_reference_load(spark: SparkSession, path: str, columns: list[str] | None = None, sep: str = ",") -> DataFrame:
    """A headed delimited file with every column as text and every cell trimmed."""
    columns = columns or header_columns(spark, path, sep)
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = _reader(spark, sep).option("header", "true").option("mode", "PERMISSIVE").schema(schema).csv(path)
    return trim_cells(raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]))


def csv_ragged_load(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                    header: bool = True) -> DataFrame:
    """A delimited file whose rows may be short or long, as ``columns`` text columns.

    Short rows are padded with empty strings, long rows are cut to the width of
    ``columns``, and every cell is trimmed.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    raw = (_reader(spark, sep).option("header", str(header).lower()).option("mode", "PERMISSIVE")
           .option("enforceSchema", "true").schema(schema).csv(path))
    return trim_cells(raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]))


# Columns of a vendor mail-date response file, and the timestamp format it carries (microseconds kept).
RECEIPT_FILE_SCHEMA = "record_id string, mail_date string, received_at timestamp_ntz"
RECEIPT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def scan_receipt_files(spark: SparkSession, folder: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Rows of every vendor response file in ``folder``, read with a declared schema.

    ``file_name`` is the name of the file each row came from; values are kept
    as written (an empty cell reads as NULL).
    """
    raw = (spark.read.schema(RECEIPT_FILE_SCHEMA).option("multiLine", "true").option("sep", sep).option("header", str(header).lower())
           .option("quote", '"').option("escape", '"').option("timestampNTZFormat", RECEIPT_TIMESTAMP_FORMAT)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(folder))
    return raw.select("record_id", "mail_date", F.col("_metadata.file_name").alias("file_name"), "received_at")
