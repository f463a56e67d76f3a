"""Exact 1-based ordinals within very large groups without sending a group to one task.

``row_number()`` over ``Window.partitionBy(group).orderBy(key)`` puts a whole group in a
single task. For an ordinal by a unique integer key (a listing's row number), the key
range is cut into fixed-width blocks instead: each block is numbered by a bounded window,
and a block's offset is the running count of the blocks before it, computed on a table
with one row per (group, block). The result equals the plain window exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def blocked_ordinal(df: DataFrame, group: list[str], key: str, out: str = "ord",
                    block: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within ``group`` ordered by ``key``.

    ``key`` must be a unique integer column. A block holds at most ``block`` keys, so no
    window partition exceeds that many rows however large a group is.
    """
    blk = F.floor(F.col(key) / F.lit(block)).cast("bigint")
    with_block = df.withColumn("_blk", blk)
    counts = with_block.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*group, "_blk").orderBy(key)
    return (
        with_block.withColumn("_local", F.row_number().over(local))
        .join(offsets, [*group, "_blk"], "inner")
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_blk", "_local", "_off")
    )
