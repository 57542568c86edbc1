"""Repair duplicate quarter loads and missing insurer dimension rows left by append-only loads.

A repair stages the rows to remove and the rows to keep, writes a ``prepared`` marker, and only then overwrites the
affected quarters. The next run resumes an interrupted repair from the staged rows, so no data is lost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.money import total
from quarterbook.functions.periods import is_in_periods, period_key
from quarterbook.operators.columns import union_all
from quarterbook.operators.joins import Lookup
from quarterbook.plans.consolidate import with_placeholders
from quarterbook.plans.enrich import enrich, registry_lookup
from quarterbook.plans.load import build_insurer_dimension
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint_observed, output_folder
from quarterbook.sources import files
from quarterbook.sources.stored import KeyedTable, set_aside, write_and_read_back
from quarterbook.sources.tables import read_table, seed_warehouse
from quarterbook.sources.warehouse import FACT_SCHEMA, Warehouse, find_unmatched_ids

_INSURER_QUARTER = ["registry_id", *QUARTER]


class RepairLog:
    """Apply repairs to the warehouse in ``folder`` and track their changes. Repairs are numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.warehouse = Warehouse(spark, folder)
        self.added = KeyedTable(
            spark, f"{folder}/added_insurers", "registry_id BIGINT", ["registry_id"]
        )

    def remove_replaced_loads(self) -> int:
        """Keep only the latest load per insurer and quarter, and return the number of quarantined rows."""
        markers = self._notes()
        resumed_row_count = self._finish(len(markers), markers[-1]) if markers else 0
        marker = self._prepare(len(markers) + 1)
        return resumed_row_count + (
            self._finish(len(markers) + 1, marker) if marker else 0
        )

    def add_missing_insurers(self, registry: DataFrame) -> int:
        """Add a dimension row for each orphaned registry ID, from the registry or as a placeholder if unmatched."""
        missing_ids = find_unmatched_ids(
            self.warehouse.expenses.read(), self.warehouse.insurers.read()
        )
        missing_ids, metrics = checkpoint_observed(missing_ids, ids=F.count("*"))
        if metrics["ids"]:
            self.added.upsert(missing_ids)
            enriched = enrich(
                with_placeholders(missing_ids),
                registry_lookup(registry, first_only=True),
                spread_by=None,
            )
            self.warehouse.add_insurers(
                build_insurer_dimension(enriched, order=["registry_line_no"])
            )
        return metrics["ids"]

    def totals(self) -> DataFrame:
        """Return counts and totals of retained and removed rows per insurer and quarter, across all repairs."""
        repair_nos = range(1, len(self._notes()) + 1)
        removed_dfs = (
            self._read(self._quarantine(n)).withColumn("gone", F.lit(True))
            for n in repair_nos
        )
        return (
            union_all(
                self.warehouse.expenses.read().withColumn("gone", F.lit(False)),
                *removed_dfs,
            )
            .groupBy(_INSURER_QUARTER)
            .agg(
                F.expr("count_if(NOT gone) AS line_count"),
                total(F.expr("IF(gone, 0, amount)")).alias("total_amount"),
                F.expr("count_if(gone) AS removed_count"),
                total(F.expr("IF(gone, amount, 0)")).alias("removed_amount"),
            )
            .join(
                self.warehouse.insurers.read().drop("modality"), "registry_id", "left"
            )
            .join(
                self.added.read().withColumn("insurer_added", F.lit(True)),
                "registry_id",
                "left",
            )
            .fillna({"insurer_added": False})
        )

    def _prepare(self, repair_no: int) -> dict | None:
        """Stage the superseded and retained rows of reloaded quarters. Return None if no quarter was reloaded."""
        fact = self.warehouse.expenses.read()
        grouped = fact.dropna(subset=_INSURER_QUARTER).groupBy(_INSURER_QUARTER)
        bounds = grouped.agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        reloads = Lookup(
            bounds.filter("first_load < last_load"),
            _INSURER_QUARTER,
            periods=F.collect_set(period_key()),
        )
        periods = sorted(reloads.measured["periods"])
        if not periods:
            return None
        lines = reloads.join_to(
            fact.filter(is_in_periods(periods)), "left", spread_by="expense_id"
        )
        is_superseded = F.expr("(loaded_at < last_load) IS TRUE")
        removed_count = set_aside(
            lines.filter(is_superseded).select(fact.columns),
            self._quarantine(repair_no),
        )
        write_and_read_back(
            lines.filter(~is_superseded).select(fact.columns),
            f"{self._progress(repair_no)}/kept",
        )
        marker = {"periods": periods, "removed": removed_count}
        files.write_note(self.spark, f"{self._progress(repair_no)}/prepared", marker)
        return marker

    def _finish(self, repair_no: int, marker: dict) -> int:
        """Overwrite the quarters of a prepared repair. Return the removed row count, or 0 if already finished."""
        progress_dir = self._progress(repair_no)
        if files.exists(self.spark, f"{progress_dir}/finished"):
            return 0
        self.warehouse.expenses.replace_quarters(
            self._read(f"{progress_dir}/kept"), marker["periods"]
        )
        files.write_note(self.spark, f"{progress_dir}/finished", {})
        return marker["removed"]

    def _notes(self) -> list[dict]:
        markers = []
        while marker := files.read_json_file(
            self.spark, f"{self._progress(len(markers) + 1)}/prepared"
        ):
            markers.append(marker)
        return markers

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(FACT_SCHEMA).parquet(path)

    def _progress(self, repair_no: int) -> str:
        return f"{self.folder}/_progress/repairs/{repair_no}"

    def _quarantine(self, repair_no: int) -> str:
        return f"{self.folder}/quarantine/replaced_loads/repair_no={repair_no}"


def repair_warehouse(registry: DataFrame, folder: str) -> DataFrame:
    """Repair the warehouse in ``folder``, validate its foreign key, and return the retained and removed totals."""
    repair_log = RepairLog(registry.sparkSession, folder)
    removed_count = repair_log.remove_replaced_loads()
    added_count = repair_log.add_missing_insurers(registry)
    repair_log.warehouse.require_known_insurers(repair_log.warehouse.expenses.read())
    files.report_metrics(
        registry.sparkSession,
        folder,
        lines_removed=removed_count,
        insurers_added=added_count,
    )
    return repair_log.totals()


def run_repair_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove superseded loads and backfill missing insurers.

    Fixes the issues reported by ``find_double_loads`` and ``find_orphan_expenses``. The first run copies the input
    tables to ``warehouse``. Removed rows go to ``quarantine/replaced_loads``; unaffected quarters are not rewritten.
    """
    folder = output_folder(spark, "repair_warehouse", output_dir)
    seed_warehouse(spark, data_dir, folder)
    return repair_warehouse(read_table(spark, data_dir, "registry_rows"), folder)
