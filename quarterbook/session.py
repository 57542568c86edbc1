"""Spark session helpers and shared storage for checkpoints and default job output."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also work with externally created sessions."""
    builder = SparkSession.builder.appName("quarterbook").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Without that setting it is a folder inside Spark's own warehouse, which executors have to share as well.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        folder = (
            spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            + "/quarterbook_scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared folder."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/quarterbook/{job}-{uuid.uuid4().hex}"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def fixed_shuffles(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count to ``tasks`` and disable AQE partition coalescing."""
    with (
        _override_setting(spark, "spark.sql.shuffle.partitions", str(tasks)),
        _override_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@contextmanager
def task_per_file(spark: SparkSession) -> Iterator[None]:
    """Use one task per file for scans planned within this context, splitting only very large files."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "64g",
        "spark.sql.files.openCostInBytes": "64g",
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Parse a size setting such as ``64MB`` or ``-1`` into a number of bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_observed(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute the named aggregates in the same pass."""
    observed, observation = with_observation(df, **aggregates)
    return checkpoint(observed), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a new Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner accurate size
    statistics. A checkpoint inherits its plan's size estimate, which is multiplied by every join in a loop.
    """
    spark = df.sparkSession
    path = output_folder(spark, "table")
    # The shuffle files are not needed once the table is written, so Spark can clean them up immediately.
    with _override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute the named aggregates in the same pass."""
    observed, observation = with_observation(df, **aggregates)
    return materialize(observed), observation.get


def with_observation(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregates as observed metrics, computed during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        ),
        observation,
    )


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
