"""Order-dependent operators on unordered tables: positions, prefix sums, reproducible draws.

A table has no order, so these operators split the ordered key range into
contiguous blocks with ``repartitionByRange``, pin that split with a
reliable checkpoint (range sampling could choose other bounds if a stage
were recomputed), and combine a per-block pass with the totals of the
blocks before it. The only broadcast is the table of block offsets, whose
size is fixed by the number of blocks, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import md5_draw
from ..session import checkpoint_root, shuffle_partitions

_BLOCK = "_block"


def _ranged_blocks(df: DataFrame, order_by: list[str], blocks: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)  # make sure a reliable checkpoint folder is set
    n = blocks or max(1, 4 * shuffle_partitions(spark))
    ranged = (df.repartitionByRange(n, *order_by)
              .withColumn(_BLOCK, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def block_totals(blocked: DataFrame, value: str | None) -> DataFrame:
    """[_block, total, before]: per-block sums (or row counts) and the sum of all earlier blocks."""
    amount = F.sum(value) if value else F.count(F.lit(1))
    per_block = blocked.groupBy(_BLOCK).agg(amount.cast("long").alias("total"))
    # One row per block: this window is over a table the size of the block count.
    earlier = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return per_block.select(_BLOCK, "total",
                            F.coalesce(F.sum("total").over(earlier), F.lit(0)).cast("long").alias("before"))


def prefix_sum(df: DataFrame, order_by: str, value: str, out: str = "prefix_sum",
               blocks: int | None = None) -> DataFrame:
    """Inclusive running total of ``value`` in ``order_by`` order, over the whole table.

    ``order_by`` must be unique. The result does not depend on how the input
    is partitioned or ordered.
    """
    blocked = _ranged_blocks(df, [order_by], blocks)
    offsets = block_totals(blocked, value)
    running = F.sum(value).over(Window.partitionBy(_BLOCK).orderBy(order_by)
                                .rowsBetween(Window.unboundedPreceding, 0))
    return (blocked.join(F.broadcast(offsets.select(_BLOCK, "before")), _BLOCK)
            .select(*df.columns, (F.col("before") + running).cast("long").alias(out)))


def number_rows(df: DataFrame, order_by: list[str], out: str = "position",
                blocks: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order_by`` order (keys must be unique)."""
    blocked = _ranged_blocks(df, order_by, blocks)
    offsets = block_totals(blocked, None)
    local = F.row_number().over(Window.partitionBy(_BLOCK).orderBy(*order_by)) - 1
    return (blocked.join(F.broadcast(offsets.select(_BLOCK, "before")), _BLOCK)
            .select(*df.columns, (F.col("before") + local).cast("long").alias(out)))


def sample_by_trial(vertices: DataFrame, trials: DataFrame, trial_col: str = "trial",
                    out: str = "id") -> DataFrame:
    """For each trial row, the vertex at position md5_draw(trial) mod V in ascending id order.

    Draws are with replacement, from all vertices. The positions are joined,
    not looked up on the driver, so the number of jobs does not grow with the
    number of trials. With no vertices there is nothing to draw and no row.
    """
    numbered = number_rows(vertices.select("id"), ["id"])
    v = numbered.count()
    if v == 0:
        return trials.withColumn(out, F.lit(None).cast("string")).limit(0)
    with_pos = trials.withColumn("_pos", md5_draw(trial_col, v))
    return (with_pos.join(numbered.select(F.col("id").alias(out), F.col("position").alias("_pos")), "_pos")
            .drop("_pos"))
