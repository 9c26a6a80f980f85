"""A salted join that avoids skew when the output is much larger than the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.selection import aggregate_by_symbol

ROWS_PER_COPY = 500


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    rows_per_copy: int = ROWS_PER_COPY,
) -> DataFrame:
    """Inner-join small left rows to large right rows on a salted key, such as list entries to histories.

    Spark detects skew from a join's input size, which is small here even for a hot key. A hot key's
    right rows are therefore replicated per salt value, and its left rows are salted by hashing `spread_by`.
    """
    salt_counts = aggregate_by_symbol(
        left_df, F.expr(f"count(*) DIV {rows_per_copy} + 1 AS _copies"), key=join_key
    )
    salted_df = left_df.join(salt_counts, join_key).withColumn(
        "_copy", F.pmod(F.xxhash64(*spread_by), "_copies")
    )
    replicated_df = right_df.join(salt_counts, join_key).withColumn(
        "_copy", F.expr("explode(sequence(0, _copies - 1))")
    )
    return (
        salted_df.drop("_copies")
        .join(replicated_df.drop("_copies"), [join_key, "_copy"])
        .drop("_copy")
    )
