"""Dense, gap-free row numbers over a global order without one-partition windows.

A global ``row_number()`` pulls every row into a single task.  Instead the
rows are range-partitioned on the order, sorted within each range and
written as a reliable checkpoint, which fixes the ranges once.  Each range
then numbers its rows locally, and a small table of per-range counts (one
row per range, so its size is bounded by the partition count) turns local
numbers into global ones through a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khonha.session import reliable_checkpoint


def dense_index(df: DataFrame, order: Sequence[Column | str], id_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows 0..n-1 in ``order`` (ascending columns).

    Rows equal in ``order`` get distinct numbers in an arbitrary order.
    Strings order by code point.  Needs the session's checkpoint folder.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Range bounds are sampled by one job and the checkpoint written by
    # another; keeping the input for both saves computing it twice.  Without
    # an explicit count, adaptive execution may merge adjacent small ranges,
    # which keeps the global order.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    by_range = (source.repartitionByRange(partitions, *order_cols) if partitions
                else source.repartitionByRange(*order_cols))
    ranged = reliable_checkpoint(by_range.sortWithinPartitions(*order_cols))
    source.unpersist()
    local = (ranged.withColumn("_range", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id()
                         - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    offsets = (local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_range")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long"))
               .select("_range", "_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_offset"))
