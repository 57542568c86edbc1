"""End-to-end pipeline from landed pages and files to the report and the warehouse, restartable by stage.

Stages pass data through typed Parquet tables and also write the exchange files. A completed stage writes a marker
with its settings, a fingerprint of its input files, and the upstream stage's run ID. The stage reruns when any of
these change, so the same command resumes an interrupted run or refreshes a completed one.
"""

import uuid
from collections.abc import Callable, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import MissingInputError
from quarterbook.operators.ordering import rank_rows
from quarterbook.plans.consolidate import drop_missing_ids
from quarterbook.plans.discovery import (
    REGISTRY_FOLDER,
    find_portals_without_dataset,
    pick_registry_files,
)
from quarterbook.plans.enrich import (
    enrich_and_validate,
    require_registry,
    write_enriched,
)
from quarterbook.plans.extract import RECORD_KEY, extract_latest_claims, write_extract
from quarterbook.plans.load import build_insurer_dimension, load_star_schema
from quarterbook.plans.report import expense_report, write_report
from quarterbook.schemas import INSURER_COLUMNS
from quarterbook.session import checkpoint, output_folder
from quarterbook.sources import files
from quarterbook.sources.archives import (
    select_errors,
    get_latest_downloads,
    select_valid_records,
    unpack_selected,
    unpack_registries,
)
from quarterbook.sources.stored import set_aside, write_and_read_back
from quarterbook.sources.tables import DOWNLOAD_KEYS, read_table
from quarterbook.sources.warehouse import Warehouse

_CONSOLIDATED = """
    portal_url STRING, archive_id BIGINT, member_no INT, record_no BIGINT, fiscal_year INT, fiscal_quarter INT,
    period_label STRING, registry_id BIGINT, cnpj STRING, legal_name STRING, amount DECIMAL(18,2)"""
STAGE_TABLES = {
    "consolidated": _CONSOLIDATED,
    "enriched": f"{_CONSOLIDATED}, registry_line_no BIGINT, modality STRING, state_code STRING, cnpj_valid BOOLEAN",
    "report": """
        legal_name STRING, state_code STRING, cnpj STRING, total_amount DECIMAL(28,2),
        quarterly_mean DECIMAL(28,2), quarterly_stddev DOUBLE, report_rank BIGINT""",
}


class Pipeline:
    """Run the pipeline stages and write their output to ``folder``.

    ``tables`` holds the file scans of ``listing_pages``, ``ledger_archives`` and ``registry_files``. ``start_path``
    is the path of each host's portal page, ``registry_folder`` names the portal's registry directory, and
    ``quarters`` is the number of most recent quarters to process per portal.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        folder: str,
        start_path: str = "/",
        registry_folder: str = REGISTRY_FOLDER,
        quarters: int = 3,
    ):
        self.spark = tables["listing_pages"].sparkSession
        self.tables, self.folder = tables, folder
        self.settings = {
            "start_path": start_path,
            "registry_folder": registry_folder,
            "quarters": quarters,
        }
        self._fingerprint = cache(lambda table: files.fingerprint(tables[table]))

    def execute(self, only: str | None = None) -> dict:
        """Run incomplete or stale stages in order, or force just the stage ``only``. Return row counts per stage."""
        counts = {}
        for stage_name in [only] if only else STAGES:
            marker = None if only else self.finished_run(stage_name)
            counts[stage_name] = (marker or self._execute_stage(stage_name))["counts"]
        return files.report_metrics(self.spark, self.folder, **counts)

    def finished_run(self, stage_name: str) -> dict | None:
        """Return the stage's completion marker, or None if the stage is incomplete or its inputs have changed."""
        marker = files.read_json_file(self.spark, self._marker_path(stage_name))
        return (
            marker if marker and marker["inputs"] == self._inputs(stage_name) else None
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a stage's output table from the output folder."""
        path = f"{self.folder}/{table_name}.parquet"
        if not files.exists(self.spark, path):
            raise MissingInputError(
                f"The {table_name} table is missing at {path}; run the stage that writes it first."
            )
        return self.spark.read.schema(STAGE_TABLES[table_name]).parquet(path)

    def _execute_stage(self, name: str) -> dict:
        stage, inputs = STAGES[name], self._inputs(name)
        if stage.after and not inputs[stage.after]:
            raise MissingInputError(
                f"The {name} stage reads the output of the {stage.after} stage; run that first."
            )
        # Clear the marker first so partial output from an interrupted run is not treated as complete.
        files.write_note(self.spark, self._marker_path(name), {})
        counts = stage.run(
            self,
            *map(self.tables.get, stage.tables),
            *map(self.settings.get, stage.settings),
        )
        marker = {"run_id": uuid.uuid4().hex, "inputs": inputs, "counts": counts}
        files.write_note(self.spark, self._marker_path(name), marker)
        return marker

    def _inputs(self, stage_name: str) -> dict:
        """Return the stage's current input table fingerprints, settings and upstream run ID."""
        stage = STAGES[stage_name]
        inputs = {table: self._fingerprint(table) for table in stage.tables}
        inputs |= {setting: self.settings[setting] for setting in stage.settings}
        if stage.after:
            upstream_marker = self.finished_run(stage.after)
            inputs[stage.after] = upstream_marker["run_id"] if upstream_marker else None
        return inputs

    def _marker_path(self, stage_name: str) -> str:
        return f"{self.folder}/_stages/{stage_name}.json"


class Stage(NamedTuple):
    """A pipeline stage and its dependencies.

    ``run`` takes the pipeline, followed by the input ``tables`` and ``settings`` named here, and returns row counts.
    ``after`` names the upstream stage whose output it reads.
    """

    run: Callable[..., dict]
    tables: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    after: str | None = None


def read_landed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the pipeline's three source tables from ``data_dir``."""
    return {name: read_table(spark, data_dir, name) for name in DOWNLOAD_KEYS}


def unpack_selected_registries(
    fetches: DataFrame, downloads: DataFrame, folder: str = REGISTRY_FOLDER
) -> DataFrame:
    """Unpack the latest download of each portal's registry file into records and errors."""
    urls = pick_registry_files(fetches, folder).selectExpr("file_url AS url").distinct()
    selected_downloads = (
        get_latest_downloads(downloads, "file_id").join(urls, "url").drop("url")
    )
    return unpack_selected(downloads, selected_downloads, unpack_registries, "file_id")


def _extract(
    chain: Pipeline,
    fetches: DataFrame,
    downloads: DataFrame,
    quarters: int,
    start_path: str,
) -> dict:
    skipped_count = set_aside(
        find_portals_without_dataset(fetches, start_path),
        f"{chain.folder}/quarantine/portals",
    )
    extract = extract_latest_claims(fetches, downloads, quarters, start_path)
    materialized = extract._replace(
        lines=write_and_read_back(extract.lines, f"{chain.folder}/consolidated.parquet")
    )
    return {
        **write_extract(materialized, chain.folder),
        "portals_without_dataset": skipped_count,
    }


def _enrich(
    chain: Pipeline, fetches: DataFrame, downloads: DataFrame, registry_folder: str
) -> dict:
    lines = chain.read("consolidated")
    unpacked = checkpoint(
        unpack_selected_registries(fetches, downloads, registry_folder)
    )
    error_count = set_aside(
        select_errors(unpacked, "file_id"), f"{chain.folder}/quarantine/registry_files"
    )
    registry = rank_rows(
        require_registry(select_valid_records(unpacked)),
        ["file_id", "record_no"],
        "line_no",
    )
    enriched = write_and_read_back(
        enrich_and_validate(lines, registry, spread_by=RECORD_KEY),
        f"{chain.folder}/enriched.parquet",
    )
    return {
        **write_enriched(lines, enriched, chain.folder),
        "registry_faults": error_count,
    }


def _report(chain: Pipeline) -> dict:
    report = expense_report(chain.read("enriched"))
    write_report(report, chain.folder)
    return {
        "report_rows": write_and_read_back(
            report, f"{chain.folder}/report.parquet"
        ).count()
    }


def _load(chain: Pipeline) -> dict:
    registry_entries = (
        chain.read("enriched").select(*INSURER_COLUMNS, "registry_line_no").distinct()
    )
    return load_star_schema(
        Warehouse(chain.spark, chain.folder),
        build_insurer_dimension(registry_entries, order=["registry_line_no"]),
        drop_missing_ids(chain.read("consolidated")),
        line_key=[*RECORD_KEY, "portal_url", "period_label"],
    )


STAGES = {
    "extract": Stage(
        _extract, ("listing_pages", "ledger_archives"), ("quarters", "start_path")
    ),
    "enrich": Stage(
        _enrich,
        ("listing_pages", "registry_files"),
        ("registry_folder",),
        after="extract",
    ),
    "report": Stage(_report, after="enrich"),
    "load": Stage(_load, after="enrich"),
}


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_path: str = "/",
    registry_folder: str = REGISTRY_FOLDER,
    quarters: int = 3,
) -> DataFrame:
    """Build the report and the warehouse from landed pages and files, and return the report.

    Runs the extract, enrich, report and load stages, skipping any whose output is up to date.
    """
    folder = output_folder(spark, "all_stages", output_dir)
    pipeline = Pipeline(
        read_landed_tables(spark, data_dir),
        folder,
        start_path,
        registry_folder,
        quarters,
    )
    pipeline.execute()
    return pipeline.read("report")
