"""Helpers for publishing results as JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_json(df: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 JSON Lines, including null fields, overwriting any existing output.

    Returns the output read back with the schema of ``df``, so callers see the same data as downstream consumers.
    """
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.schema(df.schema).option("mode", "FAILFAST").json(path)


def as_json(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON string, including null fields, for sinks that take a single ``value`` column."""
    return df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")
    )
