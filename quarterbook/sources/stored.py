"""Parquet table writers that let a job be rerun safely after a failure."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.functions.periods import period_key
from quarterbook.operators.columns import union_all
from quarterbook.operators.ordering import last_per_key
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint, with_observation
from quarterbook.sources import files


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table, overwriting all existing output at ``path``, and return the stored rows."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def set_aside(df: DataFrame, path: str) -> int:
    """Write rejected rows to a quarantine table and return the row count."""
    observed, observation = with_observation(df, rows=F.count("*"))
    observed.write.mode("overwrite").parquet(path)
    return observation.get["rows"]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


class QuarterTable:
    """A plain Parquet table partitioned by fiscal year and quarter."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Return all stored rows, or an empty DataFrame before the first write."""
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Schema columns missing from ``df`` are stored as null."""
        df.to(self.schema).write.mode("append").partitionBy(*QUARTER).parquet(self.path)

    def replace_quarters(self, df: DataFrame, periods: Iterable[int] = ()) -> int:
        """Dynamically overwrite the quarter partitions present in ``df`` and return the row count.

        Partitions whose period key is listed in ``periods`` are overwritten even if ``df`` has no rows for them.
        """
        observed, metrics = with_observation(
            df.to(self.schema), rows=F.count("*"), periods=F.collect_set(period_key())
        )
        writer = observed.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*QUARTER).parquet(self.path)
        for period in set(periods) - set(metrics.get["periods"]):
            folder = (
                f"{self.path}/fiscal_year={period // 10}/fiscal_quarter={period % 10}"
            )
            if files.exists(self.spark, folder):
                empty_table(self.spark, self.schema).drop(*QUARTER).write.mode(
                    "overwrite"
                ).parquet(folder)
        return metrics.get["rows"]


class KeyedTable:
    """A merge-on-read table with one row per key that adds upsert support to plain Parquet.

    An upsert writes only the changed rows to a new numbered version, which becomes visible once its commit marker
    exists. Committed data is immutable, so an interrupted write leaves the previous state readable, and replaying
    a committed version is a no-op. Every ``whole_every`` versions, the table is compacted into a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        whole_every: int = 10,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.whole_every = whole_every

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [version for version, _ in self._markers()]

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first commit."""
        reader = self.spark.read.schema(self.schema)
        version_dfs = [
            reader.parquet(f"{self.path}/v{version}")
            for version in self._live_versions()
        ]
        if not version_dfs:
            return empty_table(self.spark, self.schema)
        snapshot, *deltas = version_dfs
        if not deltas:
            return snapshot
        changes = union_all(
            *(
                delta.withColumn("_age", F.lit(index))
                for index, delta in enumerate(deltas)
            )
        )
        latest_changes = (
            last_per_key(changes, self.keys, ["_age"]) if len(deltas) > 1 else changes
        )
        return self._overlay(snapshot, latest_changes.drop("_age"))

    def upsert(self, changes: DataFrame, version: int | None = None) -> bool:
        """Insert or replace rows, one per key. Returns False without writing if the version is already committed."""
        live_versions = self._live_versions()
        if len(live_versions) >= self.whole_every:
            return self.replace(
                self._overlay(self.read(), changes.to(self.schema)), version
            )
        return self._commit(changes, version, "changes" if live_versions else "whole")

    def replace(self, df: DataFrame, version: int | None = None) -> bool:
        """Commit ``df`` as a full snapshot. Returns False without writing if the version is already committed."""
        return self._commit(df, version, "whole")

    def accumulate(
        self, df: DataFrame, agg_exprs: Sequence[Column], version: int | None = None
    ) -> bool:
        """Merge rows with the table's schema into the stored rows, aggregating by key with ``agg_exprs``."""
        partial_aggs = df.groupBy(*self.keys).agg(*agg_exprs).to(self.schema)
        if not self.versions():
            return self.upsert(partial_aggs, version)
        partial_aggs = checkpoint(partial_aggs)
        existing = self._compare(self.read(), partial_aggs, "left_semi")
        return self.upsert(
            existing.unionByName(partial_aggs).groupBy(*self.keys).agg(*agg_exprs),
            version,
        )

    def _commit(self, df: DataFrame, version: int | None, commit_type: str) -> bool:
        """Write a version's data, then its commit marker. ``version`` defaults to the next version number."""
        latest = max(self.versions(), default=None)
        if version is None:
            version = 0 if latest is None else latest + 1
        elif latest is not None and version <= latest:
            return False
        df.to(self.schema).write.mode("overwrite").parquet(f"{self.path}/v{version}")
        files.write_note(
            self.spark, f"{self.path}/_versions/{version}.{commit_type}", {}
        )
        return True

    def _markers(self) -> list[tuple[int, str]]:
        split_names = (
            name.split(".")
            for name in files.list_names(self.spark, f"{self.path}/_versions")
        )
        return sorted(
            (int(parts[0]), parts[1]) for parts in split_names if parts[0].isdigit()
        )

    def _live_versions(self) -> list[int]:
        """Return the latest snapshot version and all later versions."""
        markers = self._markers()
        snapshot_version = max(
            (version for version, commit_type in markers if commit_type == "whole"),
            default=0,
        )
        return [version for version, _ in markers if version >= snapshot_version]

    def _overlay(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into ``existing``, replacing rows with matching keys."""
        return self._compare(existing, changes, "left_anti").unionByName(changes)

    def _compare(self, df: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Filter ``df`` by the keys of ``other`` using a null-safe semi or anti join."""
        other_keys = other.selectExpr(
            *(f"`{key}` AS `_other_{key}`" for key in self.keys)
        )
        return df.join(
            other_keys,
            reduce(and_, (F.expr(f"`{key}` <=> `_other_{key}`") for key in self.keys)),
            how,
        )
