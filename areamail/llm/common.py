"""Helpers shared by the corpus operators: written intermediate tables, bounded label samples, even work units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areamail.session import work_dir

# Unicode white space, as tokenizers split at it; for use inside a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once in the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and later plans start
    from measured sizes.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """Documents joined with at most ``rows`` of their labels, chosen by the hash of the key.

    The chosen labels are bounded by ``rows`` and therefore broadcast, so the
    documents are read once and never shuffled.
    """
    chosen = labels.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(rows)
    extra = [c for c in labels.columns if c != key]
    return documents.select(key, "text").join(F.broadcast(chosen.select(key, *extra)), key)


def work_units(rows: DataFrame, keys: list[str], spread_by: str, unit_rows: int) -> DataFrame:
    """Splits the groups of ``keys`` into units that together compare every two rows of a group.

    A group of at most ``unit_rows`` rows is one unit. A larger one is dealt into
    chunks by the hash of ``spread_by``, and each pair of chunks is a unit, so no
    task ever holds a whole hot group. Adds ``left_chunk`` and ``right_chunk``
    (the unit) and ``chunk`` (the row's own chunk). Groups of one row are dropped.
    The sizes are stored first, so the join back can split a hot group too.
    """
    sizes = written(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1"),
                    "group-sizes")
    chunks = F.ceil(F.col("group_rows") / F.lit(unit_rows)).cast("int")
    other = F.explode(F.sequence(F.lit(0), chunks - 1))
    return (rows.join(sizes, keys)
            .withColumn("chunk", F.pmod(F.xxhash64(spread_by), chunks).cast("int"))
            .withColumn("other", other)
            .withColumn("left_chunk", F.least("chunk", "other"))
            .withColumn("right_chunk", F.greatest("chunk", "other"))
            .drop("group_rows", "other"))
