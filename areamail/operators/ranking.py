"""Top row per key.

``row_number() == 1`` over a window is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most one row
per key and a hot key does not flood its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(c: str) -> Column:
    """Ascending, NULLs last."""
    return F.asc_nulls_last(c)


def desc(c: str) -> Column:
    """Descending, NULLs last."""
    return F.desc_nulls_last(c)


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``; the order must be total for stable results."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
