"""Incrementally maintain a summary table per insurer and quarter from newly loaded rows.

The fact table is tracked in parts. A part is the rows in one file for one quarter and one delivery (the calendar year
of ``loaded_at``). Each summary version has a manifest of the parts it includes. The manifest is written first and
takes effect once its version is committed, so rerunning after a failure neither loses nor double-counts rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.functions.money import total
from quarterbook.functions.periods import period_key
from quarterbook.operators.joins import Lookup
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint, checkpoint_observed, output_folder
from quarterbook.sources.files import (
    FILE_VERSION_COLUMNS,
    file_versions,
    report_metrics,
    with_file_version,
)
from quarterbook.sources.stored import KeyedTable, empty_table, write_and_read_back
from quarterbook.sources.tables import read_table

SUMMARY_KEY = ("registry_id", *QUARTER)
SUMMARY_SCHEMA = """
    registry_id BIGINT, fiscal_year INT, fiscal_quarter INT, line_count BIGINT, amount_count BIGINT,
    total_amount DECIMAL(28,2), min_amount DECIMAL(18,2), max_amount DECIMAL(18,2)"""

_PART_KEY = [*FILE_VERSION_COLUMNS, "delivery", "period"]
_PARTS_SCHEMA = """
    file_path STRING, file_size BIGINT, file_modification_time TIMESTAMP, delivery INT, period INT,
    is_applied BOOLEAN"""


def summarize_quarters(expenses: DataFrame) -> DataFrame:
    """Compute counts and the total, min and max amount per registry ID (including null) and quarter."""
    return expenses.groupBy(*SUMMARY_KEY).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(amount) AS amount_count"),
        total().alias("total_amount"),
        F.expr("min(amount) AS min_amount"),
        F.expr("max(amount) AS max_amount"),
    )


def refresh_quarter_summary(expenses: DataFrame, folder: str) -> DataFrame:
    """Merge unapplied parts of the fact table into the summary table, one delivery at a time.

    ``expenses`` must be a file scan. New files are processed regardless of their load timestamps. If a previously
    applied file has been replaced or deleted, its quarters are dropped and rebuilt; other quarters are not rebuilt.
    """
    spark = expenses.sparkSession
    summary = KeyedTable(
        spark, f"{folder}/quarter_summary", SUMMARY_SCHEMA, SUMMARY_KEY
    )
    merge_exprs = [
        F.expr("sum(line_count) AS line_count"),
        F.expr("sum(amount_count) AS amount_count"),
        total("total_amount").alias("total_amount"),
        F.expr("min(min_amount) AS min_amount"),
        F.expr("max(max_amount) AS max_amount"),
    ]
    period = F.zeroifnull(period_key())
    lines = with_file_version(expenses).withColumns(
        {"delivery": F.year("loaded_at"), "period": period}
    )
    parts, stale_periods = _current_parts(
        lines, checkpoint(file_versions(expenses)), _recorded_parts(summary)
    )
    parts, metrics = checkpoint_observed(
        parts, years=F.expr("collect_set(IF(is_applied, NULL, delivery))")
    )

    if stale_periods:
        summary.replace(
            summary.read().filter(~period.isin(stale_periods)),
            _record_parts(summary, parts),
        )
    pending_years = sorted(metrics["years"])
    for year in pending_years:
        batch = _filter_lines_by_files(
            lines,
            parts.filter(f"NOT is_applied AND delivery = {year}").select(_PART_KEY),
        )
        version = _record_parts(
            summary,
            parts.withColumn("is_applied", F.expr(f"is_applied OR delivery <= {year}")),
        )
        summary.accumulate(summarize_quarters(batch), merge_exprs, version)

    report_metrics(
        spark, folder, deliveries_applied=pending_years, quarters_rebuilt=stale_periods
    )
    return summary.read()


def run_refresh_quarter_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the rows loaded since the last run into a summary table per insurer and quarter.

    Reports can then read ``quarter_summary`` instead of the full fact table. Late-arriving rows update the quarter
    they belong to, and quarters overwritten by a load are recomputed.
    """
    folder = output_folder(spark, "refresh_quarter_summary", output_dir)
    return refresh_quarter_summary(read_table(spark, data_dir, "expenses"), folder)


def _current_parts(
    lines: DataFrame, current_files: DataFrame, manifest: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return the parts in ``current_files`` and the stale periods, where an applied part no longer exists."""
    join_key = list(FILE_VERSION_COLUMNS)
    removed = manifest.filter("is_applied").join(current_files, join_key, "left_anti")
    stale_periods = sorted(
        period for (period,) in removed.select("period").distinct().collect()
    )
    still_applied = F.col("is_applied") & ~F.col("period").isin(stale_periods)
    existing = manifest.join(current_files, join_key, "left_semi").withColumn(
        "is_applied", still_applied
    )
    new = (
        _filter_lines_by_files(
            lines, current_files.join(manifest, join_key, "left_anti")
        )
        .select(_PART_KEY)
        .distinct()
    )
    return (
        existing.unionByName(new.withColumn("is_applied", F.lit(False))),
        stale_periods,
    )


def _filter_lines_by_files(lines: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Filter rows to the files or parts in ``file_keys``. Files older than all of them are pruned from the scan."""
    lookup = Lookup(
        file_keys,
        file_keys.columns,
        oldest=F.unix_micros(F.min("file_modification_time")),
    )
    pruned = lines.filter(
        F.col("file_modification_time")
        >= F.timestamp_micros(F.lit(lookup.measured["oldest"]))
    )
    return lookup.join_to(pruned, "left_semi", spread_by="expense_id")


def _recorded_parts(summary: KeyedTable) -> DataFrame:
    versions = summary.versions()
    if not versions:
        return empty_table(summary.spark, StructType.fromDDL(_PARTS_SCHEMA))
    return summary.spark.read.schema(_PARTS_SCHEMA).parquet(
        f"{summary.path}/_parts/v{versions[-1]}"
    )


def _record_parts(summary: KeyedTable, parts: DataFrame) -> int:
    """Write the parts manifest for the next summary version, and return that version number."""
    version = max(summary.versions(), default=-1) + 1
    write_and_read_back(parts, f"{summary.path}/_parts/v{version}")
    return version
