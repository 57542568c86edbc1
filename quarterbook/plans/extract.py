"""Extract stage: read the latest quarters' claims using listing pages and downloaded archives."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.claims import is_claims_line
from quarterbook.functions.text import has_extension
from quarterbook.plans.consolidate import (
    parse_ledger,
    with_placeholders,
    write_consolidated,
)
from quarterbook.plans.discovery import build_period_manifest
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint_observed, output_folder
from quarterbook.sources.archives import (
    select_errors,
    get_latest_downloads,
    select_valid_records,
    unpack_selected,
    unpack_ledgers,
)
from quarterbook.sources.files import report_metrics
from quarterbook.sources.layouts import LEDGER_LAYOUT
from quarterbook.sources.stored import set_aside
from quarterbook.sources.tables import read_tables

log = logging.getLogger(__name__)

RECORD_KEY = ("archive_id", "member_no", "record_no")


class ExtractResult(NamedTuple):
    """Claims lines and errors from a single pass over a set of archives."""

    lines: DataFrame
    faults: DataFrame
    has_lines: bool


def extract_claims(downloads: DataFrame, selected_archives: DataFrame) -> ExtractResult:
    """Unpack the selected downloads once, keeping only the id and amount of each claims line, plus all errors.

    ``selected_archives`` has ``archive_id``, ``landed_at`` and any other columns to attach to the lines and errors.
    """
    records, metrics = checkpoint_observed(
        unpack_selected(downloads, selected_archives, _parse_claims_and_errors),
        lines=F.expr("count_if(error_kind IS NULL)"),
    )
    id_columns = selected_archives.drop("landed_at").columns
    return ExtractResult(
        select_valid_records(records).drop("url"),
        select_errors(records, *id_columns),
        metrics["lines"] > 0,
    )


def extract_latest_claims(
    fetches: DataFrame, downloads: DataFrame, quarters: int = 3, start_path: str = "/"
) -> ExtractResult:
    """Extract consolidated claims lines from the archives of each portal's latest quarters.

    Only the latest download of each URL is used, with no fallback to an older one if it is unreadable. Downloads
    are selected by metadata, so the others are neither unpacked nor shuffled.
    """
    links = build_period_manifest(fetches, quarters, start_path).filter(
        has_extension("url", "zip")
    )
    result = extract_claims(
        downloads, links.join(get_latest_downloads(downloads), "url").drop("url")
    )
    lines = with_placeholders(result.lines).select(
        "portal_url",
        *RECORD_KEY,
        *QUARTER,
        "period_label",
        "registry_id",
        "cnpj",
        "legal_name",
        "amount",
    )
    # Several links can point to the same download, so deduplicate its errors.
    return result._replace(
        lines=lines, faults=select_errors(result.faults, "archive_id").distinct()
    )


def write_extract(result: ExtractResult, folder: str) -> dict:
    """Quarantine archive errors, write the consolidated stage file if there are any lines, and return row counts."""
    error_count = set_aside(result.faults, f"{folder}/quarantine/archives")
    if not result.has_lines:
        log.warning("No claims line was found, so no consolidated file is written.")
        return {"lines": 0, "zero_lines": 0, "archive_faults": error_count}
    return {**write_consolidated(result.lines, folder), "archive_faults": error_count}


def run_extract_latest_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters: int = 3,
    start_path: str = "/",
) -> DataFrame:
    """Run the extract stage: read the latest quarters' claims using listing pages and archives.

    Returns one row per claims line, with its position in the source archive. Writes ``consolidated.csv`` (if there
    are any lines) and ``quarantine/archives``, and reports row counts.
    """
    folder = output_folder(spark, "extract_latest_claims", output_dir)
    fetches, downloads = read_tables(
        spark, data_dir, "listing_pages", "ledger_archives"
    )
    result = extract_latest_claims(fetches, downloads, quarters, start_path)
    report_metrics(spark, folder, **write_extract(result, folder))
    return result.lines


def _parse_claims_and_errors(downloads: DataFrame) -> DataFrame:
    is_error = F.col("error_kind").isNotNull()
    return (
        parse_ledger(unpack_ledgers(downloads).filter(is_error | is_claims_line()))
        .withColumn("url", F.when(is_error, F.col("url")))
        .drop(*LEDGER_LAYOUT.aliases, "has_description")
    )
