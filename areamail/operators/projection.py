"""Selecting and renaming columns, including names with spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str], keep_rest: bool = False) -> DataFrame:
    """Selects the ``mapping`` keys renamed to its values, in mapping order.

    With ``keep_rest`` the other columns follow unchanged (a ``t.*`` pass-through).
    Names may hold spaces or other characters; they are quoted.
    """
    chosen = [F.col(f"`{source}`").alias(target) for source, target in mapping.items()]
    rest = [F.col(f"`{c}`") for c in df.columns if c not in mapping] if keep_rest else []
    return df.select(*chosen, *rest)
