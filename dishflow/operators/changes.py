"""What differs between two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], ignored: Sequence[str] = ()) -> DataFrame:
    """Rows that only one state holds or whose values differ, with their new values.

    Both states have the same columns and one row per key; a null in a key is a value like any
    other. Columns ``ignored`` are left out. Returns the columns of ``new`` (for removed rows, null
    but for the keys) after ``change`` ('added', 'removed' or 'changed') and ``changed_columns``, the
    names of differing columns in code-point order, empty unless 'changed'. Two nulls are equal.
    """
    values = sorted(c for c in new.columns if c not in keys and c not in ignored)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"{name}_{i}") for i, k in enumerate(keys)], F.struct(F.lit(True).alias("held"), *values).alias(name))

    same_key = [F.col(f"old_{i}").eqNullSafe(F.col(f"new_{i}")) for i in range(len(keys))]
    both = side(old, "old").join(side(new, "new"), same_key, "full")
    in_old, in_new = F.col("old.held").isNotNull(), F.col("new.held").isNotNull()
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in values]).cast("array<string>"))
    found = both.withColumns({
        "change": F.when(~in_old, "added").when(~in_new, "removed").otherwise("changed"),
        "changed_columns": F.when(in_old & in_new, differing).otherwise(F.array().cast("array<string>"))})
    key = {k: F.when(in_new, F.col(f"new_{i}")).otherwise(F.col(f"old_{i}")).alias(k) for i, k in enumerate(keys)}
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).select(
        "change", "changed_columns", *[key[c] if c in key else F.col("new")[c].alias(c) for c in new.columns if c not in ignored])
