"""Ranking and running totals that never move a whole table or group into a single partition.

A window function sends all rows of a group to one task. These operators range-partition the rows instead,
compute within each partition, and add an offset from the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.errors import BadRequestError
from quarterbook.session import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row number within each partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def top_k(df: DataFrame, k: int, order_by: Order, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1 in ``rank_col``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values per key. Rows are pre-aggregated before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values per key."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def rank_rows(
    df: DataFrame, order_by: Order, rank_col: str, count: str | None = None
) -> DataFrame:
    """Sort ``df`` globally and number its rows from 1 in ``rank_col``, with one shuffle.

    The result stays sorted, including across output files. ``count`` optionally names an extra
    column for the total row count.
    """
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % _ROWS_PER_PARTITION + 1,
            }
        )
    )
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    ranked = partitioned.select(
        *df.columns, (F.get(offset_array, "_slice") + F.col("_place")).alias(rank_col)
    )
    return (
        ranked.withColumn(count, F.lit(sum(partition_sizes.values())).cast("bigint"))
        if count
        else ranked
    )


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Order, row_number_col: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, for groups of any size."""
    numbered = running_totals(df, group_by, order_by, rows=F.lit(1))
    return numbered.withColumnRenamed("rows_so_far", row_number_col).drop(
        "rows_in_group"
    )


def running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, **measures: Column
) -> DataFrame:
    """Add the inclusive running total ``<name>_so_far`` and the group total ``<name>_in_group`` for each measure.

    Measures must be non-null and ``order_by`` must be unique within a group. An empty ``group_by`` treats the
    whole table as one group.
    """
    measure_cols = {f"_{name}": value for name, value in measures.items()}
    # Range bounds come from a random sample. Checkpoint so that both uses below see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    helper_cols = {
        "_group": F.struct(*group_by) if group_by else F.lit(0),
        **measure_cols,
    }
    offsets = _partition_offsets(
        partitioned.withColumns(helper_cols), list(measure_cols)
    )

    partition_window = Window.partitionBy("_slice", *group_by)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Give each range partition its own task. Hash partitioning would put several ranges of a large group in one task.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_slice"
    ).withColumns(helper_cols)
    return repartitioned.join(
        F.broadcast(offsets), ["_group", "_slice"], "left"
    ).select(
        *df.columns,
        *(
            (F.sum(f"_{m}").over(running_window) + F.zeroifnull(f"_{m}_earlier")).alias(
                f"{m}_so_far"
            )
            for m in measures
        ),
        *(
            (
                F.sum(f"_{m}").over(partition_window) + F.zeroifnull(f"_{m}_elsewhere")
            ).alias(f"{m}_in_group")
            for m in measures
        ),
    )


def paginate(
    df: DataFrame, order_by: Order, page: int = 1, limit: int = 10
) -> DataFrame:
    """Return one page of ``df``. Unlike with ``offset``, the last page costs the same as the first."""
    if page < 1 or limit < 0:
        raise BadRequestError(
            f"Pages count from 1 and cannot have a negative size, got page={page}, limit={limit}."
        )
    is_on_page = F.col("_position").between((page - 1) * limit + 1, page * limit)
    return rank_rows(df, order_by, "_position").filter(is_on_page).drop("_position")


def _partition_offsets(partitioned: DataFrame, measure_cols: list[str]) -> DataFrame:
    """For each partition of a multi-partition group, sum the group's preceding partitions and all its other partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two rows per partition.
    """
    group_window = Window.partitionBy("_group")
    subtotals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(c).alias(c) for c in measure_cols)
    )
    return subtotals.select(
        "_group",
        "_slice",
        F.count("*").over(group_window).alias("_slices"),
        *(
            (F.sum(c).over(group_window.orderBy("_slice")) - F.col(c)).alias(
                f"{c}_earlier"
            )
            for c in measure_cols
        ),
        *(
            (F.sum(c).over(group_window) - F.col(c)).alias(f"{c}_elsewhere")
            for c in measure_cols
        ),
    ).filter("_slices > 1")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )
