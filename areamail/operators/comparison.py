"""Value-by-value comparison of two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_values(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per value that differs between two tables whose rows ``key`` identifies.

    ``column_name`` runs over the columns that both have, and ``old_value`` and
    ``new_value`` are its values as text. NULL equals only NULL. A row that one table
    lacks gives a single change of the key column, NULL on the side without it. Both
    tables are matched in one join, and the changes of a row are listed beside it.
    """
    shared = [c for c in new.columns if c in old.columns and c != key]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(key), F.struct(F.col(key).alias("_key"), *shared).alias(name))

    def change(column: str, name: str):
        before, after = F.col("_old")[name].cast("string"), F.col("_new")[name].cast("string")
        row = F.struct(F.lit(column).alias("column_name"), before.alias("old_value"), after.alias("new_value"))
        return F.when(~before.eqNullSafe(after), row)

    in_both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    changes = F.when(in_both, F.array(*(change(c, c) for c in shared))).otherwise(F.array(change(key, "_key")))
    matched = side(old, "_old").join(side(new, "_new"), key, "full_outer")
    return matched.select(key, F.inline(F.array_compact(changes)))
