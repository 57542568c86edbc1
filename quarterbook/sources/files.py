"""Helpers for small files and directory listings on any file system configured in Spark."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

METRICS_FILE = "figures.json"
# File metadata columns that identify a specific version of a file.
FILE_VERSION_COLUMNS = ("file_path", "file_size", "file_modification_time")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder, or 0 if the path is missing."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as reported by file scans."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def with_file_version(scan: DataFrame) -> DataFrame:
    """Add the ``FILE_VERSION_COLUMNS`` of each row's source file. Filters on them prune whole files."""
    return scan.withColumns(
        {name: F.col(f"_metadata.{name}") for name in FILE_VERSION_COLUMNS}
    )


def file_versions(scan: DataFrame) -> DataFrame:
    """Return the version columns of each non-empty file. For Parquet files, only the footers are read."""
    return with_file_version(scan).select(*FILE_VERSION_COLUMNS).distinct()


def fingerprint(scan: DataFrame) -> str:
    """Return a digest that changes when a scanned file is added, removed or rewritten, but not if its folder moves."""
    file_hash = "xxhash64(substring_index(file_path, '/', -1), file_size, file_modification_time)"
    digest = f"concat_ws(':', count(*), sum(CAST({file_hash} AS DECIMAL(28,0))))"
    return file_versions(scan).selectExpr(digest).first()[0]


def write_note(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, overwriting any existing one."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, default=str, indent=2).encode())
    finally:
        stream.close()


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file. Returns None if it is missing or malformed, e.g. after an interrupted write."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def report_metrics(spark: SparkSession, folder: str, **figures: object) -> dict:
    """Log a job's metrics and write them to its output folder."""
    log.info(
        "%s: %s",
        folder,
        ", ".join(f"{name}={value}" for name, value in figures.items()),
    )
    write_note(spark, f"{folder}/{METRICS_FILE}", figures)
    return figures


def read_metrics(spark: SparkSession, folder: str) -> dict | None:
    """Read the metrics that the last job wrote to an output folder."""
    return read_json_file(spark, f"{folder}/{METRICS_FILE}")


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
