"""Running totals in a global order without sending a whole group to one task.

A window ``partitionBy(source).orderBy(name)`` puts every file of a source in
one task; one source may hold a third of the corpus. Instead the rows are
range-partitioned on the full ordering key (balanced by sampling) and written
once with their range's number. From that one table, each range is summed
locally, the small table of range totals is turned into offsets, and each row
adds its range's offset to its local running total. Reading the stored ranges
matters: partitioning the rows a second time could draw other borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doccorpus.session import work_dir
from doccorpus.sources.tables import store


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    num_ranges: int | None = None,
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<c>`` for each of ``sum_cols`` and ``row_index`` (0-based) within each group.

    For each of ``max_cols``, ``before_<c>`` is the largest value of the rows before this one, null if there is none.

    With no ``sum_cols`` this numbers the rows of each group in order.

    Rows are ordered by ``order_cols`` within ``group_cols``; the ordering key
    must be unique within a group for the running totals to be well defined.
    """
    spark = df.sparkSession
    n = num_ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [*group_cols, *order_cols]
    ranged = store(df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()), work_dir(spark, "ranges"))

    local_w = Window.partitionBy("_range", *group_cols).orderBy(*order_cols)
    # A stated number of partitions keeps Spark from merging small ranges into tasks that grow with the table.
    local = ranged.repartition(n, "_range", *group_cols).select(
        "*",
        F.row_number().over(local_w).alias("_local_n"),
        *[F.sum(c).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"_local_{c}") for c in sum_cols],
        *[F.max(c).over(local_w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_local_max_{c}") for c in max_cols],
    )

    totals = ranged.groupBy("_range", *group_cols).agg(
        F.count(F.lit(1)).alias("_range_n"),
        *[F.sum(c).alias(f"_range_{c}") for c in sum_cols],
        *[F.max(c).alias(f"_range_max_{c}") for c in max_cols],
    )
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *group_cols,
        F.coalesce(F.sum("_range_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_range_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.max(f"_range_max_{c}").over(before).alias(f"_off_max_{c}") for c in max_cols],
    )
    # One row per (range, group): bounded by the number of ranges times groups.
    joined = local.join(F.broadcast(offsets), ["_range", *group_cols], "left")
    return joined.select(
        *df.columns,
        (F.col("_off_n") + F.col("_local_n") - 1).cast("bigint").alias("row_index"),
        *[(F.col(f"_off_{c}") + F.col(f"_local_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[F.greatest(f"_off_max_{c}", f"_local_max_{c}").alias(f"before_{c}") for c in max_cols],
    )
