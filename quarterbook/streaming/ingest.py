"""Incremental warehouse loading as archives land.

A tracking table records the current download of each URL, and updating it is the last step of a batch. New
downloads are appended. A quarter is rewritten only if it contains lines from a download that the batch replaces
or reloads, regardless of which job loaded them.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.periods import is_in_periods, period_key
from quarterbook.operators.columns import union_all
from quarterbook.operators.joins import Lookup
from quarterbook.operators.quarters import period_keys
from quarterbook.plans.backfill import with_period_from_url, without_period_in_url
from quarterbook.plans.consolidate import drop_missing_ids, with_placeholders
from quarterbook.plans.enrich import enrich, registry_lookup
from quarterbook.plans.extract import RECORD_KEY, extract_claims
from quarterbook.plans.load import build_insurer_dimension, stored_quarter_totals
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint_observed, output_folder
from quarterbook.sources import files
from quarterbook.sources.archives import get_latest_downloads
from quarterbook.sources.stored import KeyedTable, set_aside, write_and_read_back
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.sources.warehouse import FACT_SCHEMA, Warehouse, build_expense_fact
from quarterbook.streaming.batches import process_available_now

log = logging.getLogger(__name__)

_LOADED_SCHEMA = "url STRING, landed_at TIMESTAMP_NTZ, archive_id BIGINT"


class ArchiveLoader:
    """Loads batches of downloads into the warehouse under a folder. Every step of a batch is safe to retry."""

    def __init__(self, registry: DataFrame, folder: str):
        self.spark = registry.sparkSession
        self.folder = folder
        self.registry = registry_lookup(registry, first_only=True)
        self.warehouse = Warehouse(self.spark, folder)
        self.loaded = KeyedTable(
            self.spark, f"{folder}/loaded_downloads", _LOADED_SCHEMA, ["url"]
        )
        self.counts = {
            "insurers_added": 0,
            "archive_faults": 0,
            "downloads_without_quarter": 0,
        }

    def load(self, downloads: DataFrame, batch_no: int) -> None:
        """Extract, enrich and load the downloads in a batch that are the latest seen for their URL."""
        if batch_no in self.loaded.versions():
            return
        new_downloads, metrics = checkpoint_observed(
            self._newer_than_loaded(downloads), periods=F.collect_set(period_key())
        )
        extract = extract_claims(downloads, new_downloads.drop("url", "replaces"))
        quarantine_dir = f"{self.folder}/quarantine"
        batch_partition = f"batch_no={batch_no}"
        self.counts["archive_faults"] += set_aside(
            extract.faults, f"{quarantine_dir}/ingest/{batch_partition}"
        )
        missing_period = without_period_in_url(downloads)
        self.counts["downloads_without_quarter"] += set_aside(
            missing_period, f"{quarantine_dir}/ingest_without_quarter/{batch_partition}"
        )

        lines = drop_missing_ids(extract.lines)
        enriched_insurers = enrich(
            with_placeholders(lines.select("registry_id").distinct()),
            self.registry,
            spread_by=None,
        )
        insurers = build_insurer_dimension(
            enriched_insurers, order=["registry_line_no"]
        )
        self.counts["insurers_added"] += self.warehouse.add_insurers(insurers)
        stale_ids = self._outdated(downloads, new_downloads)
        self._write_fact(
            build_expense_fact(lines, RECORD_KEY),
            stale_ids,
            batch_no,
            metrics["periods"],
        )
        self.loaded.upsert(new_downloads, version=batch_no)
        log.info(
            "Batch %d loaded the quarters %s.", batch_no, sorted(metrics["periods"])
        )

    def _newer_than_loaded(self, downloads: DataFrame) -> DataFrame:
        """Return metadata for the downloads to load, with the superseded archive id, if any, in ``replaces``."""
        loaded = self.loaded.read().selectExpr(
            "url", "struct(landed_at, archive_id) AS loaded"
        )
        return (
            with_period_from_url(get_latest_downloads(downloads))
            .join(loaded, "url", "left")
            .filter("loaded IS NULL OR struct(landed_at, archive_id) > loaded")
            .selectExpr("* EXCEPT (loaded)", "loaded.archive_id AS replaces")
        )

    def _outdated(self, downloads: DataFrame, new_downloads: DataFrame) -> DataFrame:
        """Return the archive ids whose lines must be deleted because the batch replaces, supersedes or reloads them."""
        batch_downloads = with_period_from_url(downloads).select("url", "archive_id")
        non_current_ids = batch_downloads.join(
            self.loaded.read(), ["url", "archive_id"], "left_anti"
        ).select("archive_id")
        return non_current_ids.union(new_downloads.select("replaces").dropna())

    def _write_fact(
        self,
        lines: DataFrame,
        stale_ids: DataFrame,
        batch_no: int,
        batch_periods: list[int],
    ) -> None:
        """Rewrite the quarters that contain lines from ``stale_ids``, and append to the other ``batch_periods``."""
        fact = self.warehouse.expenses
        attempt_dir = f"{self.folder}/_progress/ingest_attempts/{batch_no}"
        previous_attempt = files.read_json_file(self.spark, f"{attempt_dir}/started")
        if previous_attempt:
            corrected_periods = previous_attempt["corrected"]
        else:
            corrected_periods = self._save_lines_that_stay(
                stale_ids, f"{attempt_dir}/kept"
            )
            files.write_note(
                self.spark, f"{attempt_dir}/started", {"corrected": corrected_periods}
            )

        if corrected_periods:
            retained_lines = self.spark.read.schema(FACT_SCHEMA).parquet(
                f"{attempt_dir}/kept"
            )
            fact.replace_quarters(
                union_all(
                    retained_lines, lines.filter(is_in_periods(corrected_periods))
                ),
                corrected_periods,
            )
        new_lines = lines.filter(~is_in_periods(corrected_periods))
        if previous_attempt:
            # The interrupted attempt may have already appended some of these lines.
            new_lines = new_lines.join(
                fact.read().filter(is_in_periods(batch_periods)),
                "expense_id",
                "left_anti",
            )
        fact.append(new_lines)

    def _save_lines_that_stay(self, stale_ids: DataFrame, path: str) -> list[int]:
        """Return the quarters with stale lines, and back up their remaining lines, which have no other copy."""
        fact = self.warehouse.expenses.read()
        id_lookup = Lookup(
            stale_ids, "archive_id", low=F.min("archive_id"), high=F.max("archive_id")
        )
        in_range = fact.filter(
            F.col("archive_id").between(
                id_lookup.measured["low"], id_lookup.measured["high"]
            )
        )
        matched = id_lookup.join_to(
            in_range.select("archive_id", *QUARTER).distinct(), "inner", spread_by=None
        )
        corrected_periods = sorted(period_keys(matched))
        if corrected_periods:
            write_and_read_back(
                id_lookup.join_to(
                    fact.filter(is_in_periods(corrected_periods)),
                    "left_anti",
                    spread_by="expense_id",
                ),
                path,
            )
        return corrected_periods


def ingest_new_periods(
    downloads: DataFrame, registry: DataFrame, folder: str
) -> Warehouse:
    """Load every download in the stream that no earlier run has processed, and return the warehouse."""
    loader = ArchiveLoader(registry, folder)
    process_available_now(downloads, loader.load, f"{folder}/_progress/ingest")
    files.report_metrics(
        loader.spark,
        folder,
        **loader.counts,
        registry_entries=loader.registry.measured["rows"],
    )
    return loader.warehouse


def run_ingest_new_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archives that have landed since the last run directly into the warehouse.

    A corrected download replaces the earlier one's lines regardless of arrival order, even if the batch stages
    loaded them. Writes ``warehouse`` and ``quarantine``, and returns the totals per insurer and quarter.
    """
    warehouse = ingest_new_periods(
        stream_table(spark, data_dir, "ledger_archives"),
        read_table(spark, data_dir, "registry_rows"),
        output_folder(spark, "ingest_new_periods", output_dir),
    )
    return stored_quarter_totals(warehouse, "cnpj", "legal_name", "state_code")
