"""Backfill the full history of downloaded archives into a claims table partitioned by quarter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.money import total
from quarterbook.functions.periods import (
    is_in_periods,
    period_key,
    quarter_from_filename,
)
from quarterbook.plans.extract import extract_claims
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint, output_folder
from quarterbook.sources import files
from quarterbook.sources.archives import get_latest_downloads
from quarterbook.sources.stored import QuarterTable, set_aside
from quarterbook.sources.tables import read_table

CLAIMS_SCHEMA = """
    archive_id BIGINT, member_no INT, record_no BIGINT, registry_id BIGINT, period_label STRING,
    amount DECIMAL(18,2), fiscal_year INT, fiscal_quarter INT"""
ERRORS_SCHEMA = """
    archive_id BIGINT, member_no INT, record_no BIGINT, url STRING, error_kind STRING, detail STRING,
    fiscal_year INT, fiscal_quarter INT"""

_ARCHIVE_URL = r"(?i)/(\d{4})/([^/]*\.zip)\z"


def with_period_from_url(downloads: DataFrame) -> DataFrame:
    """Stamp downloads such as ``.../2025/1T2025.zip`` with year, quarter and label, and drop all others."""
    return _with_period_columns(downloads).filter("fiscal_quarter IS NOT NULL")


def without_period_in_url(downloads: DataFrame) -> DataFrame:
    """Return the downloads that :func:`with_period_from_url` drops."""
    return (
        _with_period_columns(downloads)
        .filter("fiscal_quarter IS NULL")
        .select("archive_id", "url")
    )


def backfill_archives(
    downloads: DataFrame, output_path: str, quarters_per_step: int = 12
) -> DataFrame:
    """Write the claim lines from the latest download of each URL, and return the stored table.

    Quarter partitions are overwritten in batches. After each batch, a progress file records a fingerprint of each
    quarter's downloads, so a rerun only rebuilds quarters that are incomplete or whose downloads changed.
    """
    spark = downloads.sparkSession
    claims_table = QuarterTable(spark, f"{output_path}/claims", CLAIMS_SCHEMA)
    errors_table = QuarterTable(
        spark, f"{output_path}/quarantine/backfill", ERRORS_SCHEMA
    )
    progress_file = f"{output_path}/_backfill_progress.json"
    progress = files.read_json_file(spark, progress_file) or {}

    latest_downloads = checkpoint(
        with_period_from_url(get_latest_downloads(downloads)).drop("url")
    )
    fingerprint_expr = F.expr("concat(count(*), ':', bit_xor(xxhash64(archive_id)))")
    fingerprints = dict(
        latest_downloads.groupBy(period_key()).agg(fingerprint_expr).collect()
    )
    pending_quarters = sorted(
        key for key in fingerprints if progress.get(str(key)) != fingerprints[key]
    )

    line_count = error_count = 0
    for start in range(0, len(pending_quarters), quarters_per_step):
        batch = pending_quarters[start : start + quarters_per_step]
        extracted = extract_claims(
            downloads, latest_downloads.filter(is_in_periods(batch))
        )
        line_count += claims_table.replace_quarters(extracted.lines, batch)
        error_count += errors_table.replace_quarters(extracted.faults, batch)
        progress |= {str(key): fingerprints[key] for key in batch}
        files.write_note(spark, progress_file, progress)

    missing_quarter_count = set_aside(
        without_period_in_url(downloads), f"{output_path}/quarantine/without_quarter"
    )
    metrics = {
        "lines": line_count,
        "archive_faults": error_count,
        "downloads_without_quarter": missing_quarter_count,
    }
    files.report_metrics(
        spark, output_path, quarters_loaded=len(pending_quarters), **metrics
    )
    return claims_table.read()


def run_backfill_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarters_per_step: int = 12,
) -> DataFrame:
    """Backfill the claims of every downloaded quarter, and return control totals per quarter.

    A full backfill is slow, so progress is saved and a rerun only processes incomplete or changed quarters. Writes
    the output to ``claims`` and skipped inputs to ``quarantine``.
    """
    output_path = output_folder(spark, "backfill_archives", output_dir)
    claims = backfill_archives(
        read_table(spark, data_dir, "ledger_archives"), output_path, quarters_per_step
    )
    return claims.groupBy(*QUARTER).agg(
        F.expr("count(DISTINCT archive_id) AS archive_count"),
        F.expr("count(*) AS line_count"),
        total().alias("total_amount"),
    )


def _with_period_columns(downloads: DataFrame) -> DataFrame:
    label = F.regexp_extract("url", _ARCHIVE_URL, 2)
    year = F.regexp_extract("url", _ARCHIVE_URL, 1).try_cast("int")
    return downloads.withColumns(
        {
            "period_label": label,
            "fiscal_year": year,
            "fiscal_quarter": quarter_from_filename(label),
        }
    )
