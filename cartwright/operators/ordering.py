"""Global rankings that stay distributed.

A window function without ``PARTITION BY`` moves every row into one task.
:func:`global_rank` instead sorts with Spark's range-partitioned sort,
materialises the sorted partitions once (a reliable checkpoint, so both
passes see the same rows), counts each partition, and adds the running count
of the partitions before it to each row's position inside its partition.
Only one row per partition reaches the driver-side plan, as a broadcast.

:func:`top_k` is for small ``k``: ``orderBy().limit(k)`` runs as a
per-partition top-k followed by a merge of at most ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank column following ``order`` (which must be total)."""
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (ranked.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + position + 1).cast("int"))
            .drop("_part", "_pos", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (total), with a 1-based rank column."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def values_at_ranks(rows: DataFrame, keys: list[str], value: str, coarse: Column,
                    ranks: Callable[[Column], Column]) -> DataFrame:
    """The exact ``value`` at some places of every group's ascending order, for percentiles of large groups.

    ``ranks`` turns the size of a group into an array of places, from 1; ``coarse``
    is a rounded-down ``value``.  Counts per rounded value tell where a place lies,
    and only values that round to it are put in order, so no task holds a group."""
    rows = rows.select(*keys, value, coarse.alias("_coarse"))
    group = Window.partitionBy(*keys)
    wanted = (rows.groupBy(*keys, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
              .withColumns({"_end": F.sum("_n").over(group.orderBy("_coarse")), "_all": F.sum("_n").over(group)})
              .withColumn("_rank", F.explode(F.array_distinct(ranks(F.col("_all")))))
              .where("_rank <= _end AND _rank > _end - _n")
              .select(*keys, "_coarse", (F.col("_rank") - F.col("_end") + F.col("_n")).alias("_rank")))
    within = Window.partitionBy(*keys, "_coarse", "_rank").orderBy(value)
    return (rows.groupBy(*keys, "_coarse", value).agg(F.count(F.lit(1)).alias("_n"))
            .join(wanted, [*keys, "_coarse"]).withColumn("_end", F.sum("_n").over(within))
            .where("_rank <= _end AND _rank > _end - _n").select(*keys, value))
