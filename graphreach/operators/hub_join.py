"""An equi-join for keys with very many rows on both sides.

The pairs of one key all come from one task, and their number is the product of its rows on the two sides. Splitting
skewed partitions by size, as Spark does, comes too late for a hub: a million links on each side are a few megabytes, and
a million million pairs. Here the rows of such a key are dealt into parts on both sides, and each pair of parts is a
key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shuffle_partitions

#: Most rows of one key, on each side, that meet in one task.
ROWS_TOGETHER = 4096


def hub_join(left: DataFrame, right: DataFrame, key: str, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """The inner join on ``key``; other columns have different names on both sides.

    A row of a hub is copied once for each part of the other side, one copy for every ``rows_together`` pairs it is in.
    The number of tasks is set here, as Spark would merge parts again that are small in bytes.
    """
    tasks = shuffle_partitions(left.sparkSession)
    sizes = (left.select(key, F.lit(1).alias("l"), F.lit(0).alias("r"))
             .unionByName(right.select(key, F.lit(0).alias("l"), F.lit(1).alias("r")))
             .groupBy(key).agg(F.sum("l").alias("l"), F.sum("r").alias("r")))
    hubs = (sizes.filter(((F.col("l") > rows_together) | (F.col("r") > rows_together)) & (F.col("l") > 0) & (F.col("r") > 0))
            .select(key, F.ceil(F.col("l") / rows_together).alias("_lefts"), F.ceil(F.col("r") / rows_together).alias("_rights")))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        parts = lambda side: F.coalesce(f"_{side}s", F.lit(1).cast("long"))
        return (df.join(hubs, key, "left")
                .select(*df.columns, F.pmod(F.xxhash64(*df.columns), parts(own)).alias(f"_{own}"),
                        F.explode(F.sequence(F.lit(0).cast("long"), parts(other) - 1)).alias(f"_{other}"))
                .repartition(tasks, key, "_left", "_right"))

    return dealt(left, "left", "right").join(dealt(right, "right", "left"), [key, "_left", "_right"]).drop("_left", "_right")
