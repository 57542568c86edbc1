"""Hot key detection and skew handling.

Key frequencies are estimated from a sample. The estimate only affects partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.session import (
    checkpoint,
    checkpoint_observed,
    fixed_shuffles,
    materialize_observed,
    shuffle_partitions,
)

Transform = Callable[[DataFrame], DataFrame]

_SAMPLE_FRACTION = 0.02
# A key is hot if it exceeds 1 / _PIECES_PER_TASK of an average task's rows.
_PIECES_PER_TASK = 4
# Every aggregation and sort in a stage buffers the task's rows, which adds up to a kilobyte or more per row.
_ROWS_PER_TASK = 200_000


class KeySample(NamedTuple):
    """The sampled ``count`` per key hash ``_key``, with the sum and the maximum of those counts."""

    counts: DataFrame
    rows: int
    most: int

    @property
    def tasks(self) -> int:
        """The estimated number of tasks needed for the full table at ``_ROWS_PER_TASK`` rows each."""
        return ceil(self.rows / _SAMPLE_FRACTION / _ROWS_PER_TASK)


def sample_keys(df: DataFrame, keys: Sequence[str]) -> KeySample:
    """Sample ``df`` to estimate its row count and key frequencies in one pass."""
    hashes = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*keys).alias("_key"))
    )
    counts, metrics = checkpoint_observed(
        hashes.groupBy("_key").count(), rows=F.sum("count"), most=F.max("count")
    )
    return KeySample(counts, metrics["rows"] or 0, metrics["most"] or 0)


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    sample: KeySample | None = None,
    num_tasks: int = 0,
) -> DataFrame | None:
    """Return the hash ``_key`` and salt count ``_ways`` of each hot key, or None if no key is hot.

    Pass ``sample`` to reuse an existing one, and ``num_tasks`` if it may exceed the session's shuffle partitions.
    There are always fewer than ``_PIECES_PER_TASK`` hot keys per task, so the result is safe to broadcast.
    """
    num_buckets = _PIECES_PER_TASK * max(num_tasks, shuffle_partitions(df.sparkSession))
    counts, sample_size, max_count = sample or sample_keys(df, keys)
    if max_count * num_buckets <= sample_size:
        return None
    return counts.select(
        "_key", F.ceil(F.col("count") * num_buckets / sample_size).alias("_ways")
    ).filter("_ways > 1")


def with_salt_count(
    df: DataFrame, keys: Sequence[str], salt_counts: DataFrame
) -> DataFrame:
    """Add the salt count ``_ways`` from :func:`hot_keys` to each row, defaulting to 1 for keys that are not hot."""
    joined = df.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(salt_counts), "_key", "left"
    )
    return joined.fillna({"_ways": 1}).drop("_key")


def apply_by_key(
    df: DataFrame,
    keys: Sequence[str],
    work: Transform,
    hot_work: Transform | None = None,
) -> DataFrame:
    """Apply ``work``, a transform whose steps all group by at least ``keys``, with as few shuffles as skew allows.

    Regular keys are repartitioned once, after which no step needs another shuffle. Hot keys go through
    the same steps separately, so that each step shuffles them by its own finer-grained keys. If a step needs
    all rows of a key in one task, pass a skew-safe alternative as ``hot_work``.

    The task count scales with the row count to keep task size bounded. By default, Spark would size tasks by
    compressed shuffle bytes, which greatly underestimate the memory the steps use.
    """
    sample = sample_keys(df, keys)
    num_tasks = max(sample.tasks, df.sparkSession.sparkContext.defaultParallelism)
    salt_counts = hot_keys(df, keys, sample, sample.tasks)
    if salt_counts is None:
        return work(df.repartition(num_tasks, *keys))
    tagged_df = with_salt_count(df, keys, salt_counts)
    regular_df = tagged_df.filter("_ways = 1").drop("_ways")
    hot_df = tagged_df.filter("_ways > 1").drop("_ways")
    return work(regular_df.repartition(num_tasks, *keys)).unionByName(
        (hot_work or work)(hot_df)
    )


def apply_in_bounded_tasks(df: DataFrame, work: Transform) -> DataFrame:
    """Apply and checkpoint ``work``, a transform whose steps shuffle by different keys, with bounded task sizes.

    This does for hot keys what :func:`apply_by_key` does for regular keys: every step's task count scales with the row
    count. Each task gets only ``1 / _PIECES_PER_TASK`` of the usual rows, leaving headroom for steps that explode rows.
    """
    spark = df.sparkSession
    materialized, metrics = materialize_observed(df, rows=F.count("*"))
    num_tasks = max(
        ceil(metrics["rows"] * _PIECES_PER_TASK / _ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    # Repartition so the first step does not buffer a whole input split. Partitioning by row position also spreads
    # duplicates, and is deterministic because a retried task reads the materialized rows in the same order.
    repartitioned = materialized.repartition(num_tasks, F.monotonically_increasing_id())
    with fixed_shuffles(spark, num_tasks):
        return checkpoint(work(repartitioned))
