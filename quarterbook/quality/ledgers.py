"""Profile raw ledgers to detect a bad delivery before extraction."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.functions.claims import is_expense_account, mentions_claims
from quarterbook.functions.text import fold_case_and_accents, trimmed
from quarterbook.plans.consolidate import drop_missing_ids, parse_ledger
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint_observed, output_folder
from quarterbook.sources.archives import scan_zip_members
from quarterbook.sources.files import report_metrics
from quarterbook.sources.layouts import LEDGER_LAYOUT
from quarterbook.sources.stored import set_aside, write_and_read_back
from quarterbook.sources.tables import read_table

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def find_unparseable_amounts(ledger: DataFrame) -> DataFrame:
    """Return the raw rows whose non-blank balance is not numeric or overflows the amount type."""
    return (
        parse_ledger(ledger)
        .filter(r"amount IS NULL AND balance_text RLIKE r'\S'")
        .select(*ledger.columns)
    )


def audit_ledger_amounts(ledger: DataFrame) -> DataFrame:
    """Count and sum each file's balances as ``missing``, ``unreadable``, ``zero``, ``negative`` or ``positive``."""
    outcome = r"""CASE WHEN amount > 0 THEN 'positive' WHEN amount < 0 THEN 'negative' WHEN amount = 0 THEN 'zero'
                       WHEN balance_text RLIKE r'\S' THEN 'unreadable' ELSE 'missing' END AS outcome"""
    return (
        parse_ledger(ledger)
        .groupBy("source_file", F.expr(outcome))
        .agg(F.expr("count(*) AS line_count"), F.expr("sum(amount) AS total_amount"))
    )


def profile_ledger_columns(ledger: DataFrame) -> DataFrame:
    """Compute null, whitespace-padded and exact distinct counts and max length per quarter and raw text column."""
    is_padded = trimmed("value") != F.col("value")
    return (
        ledger.unpivot(
            list(QUARTER), list(LEDGER_LAYOUT.aliases), "column_name", "value"
        )
        .groupBy(*QUARTER, "column_name", "value")
        .count()
        .groupBy(*QUARTER, "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.sum(F.when(is_padded, F.col("count")).otherwise(0)).alias("padded_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def ledger_layout_drift(downloads: DataFrame) -> DataFrame:
    """Return each distinct ledger header layout with its frequency, first-seen date and column presence flags."""
    normalized_header = F.translate(
        "header", string.ascii_lowercase + '"', string.ascii_uppercase
    )
    has_column = {
        col: F.arrays_overlap("names", F.lit(list(names)))
        for col, names in LEDGER_LAYOUT.aliases.items()
    }
    return (
        scan_zip_members(downloads.select("archive_id", "landed_at", "file_bytes"))
        .filter("header IS NOT NULL")
        .withColumn("names", F.transform(F.split(normalized_header, ";"), trimmed))
        .groupBy("names")
        .agg(
            F.expr("array_join(names, ';') AS layout"),
            F.expr("count(*) AS member_count"),
            F.expr("count(DISTINCT archive_id) AS archive_count"),
            F.expr("date(min(landed_at)) AS first_seen"),
            (has_column["account_code"] & has_column["balance_text"]).alias(
                "is_usable"
            ),
            has_column["registry_text"].alias("has_registry_id"),
            has_column["description"].alias("has_description"),
        )
        .drop("names")
    )


def frequent_descriptions(
    ledger: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return descriptions that make up at least ``1 / support_denominator`` of non-null expense descriptions.

    Descriptions have low cardinality, so raw values are counted first and only the distinct values are normalized.
    This makes exact counts cheap enough to compute.
    """
    description_counts, metrics = checkpoint_observed(
        ledger.filter(is_expense_account() & F.col("description").isNotNull())
        .groupBy("description")
        .count()
        .withColumn("description", trimmed("description"))
        .groupBy(fold_case_and_accents("description").alias("wording"))
        .agg(F.expr("sum(count) AS approx_count")),
        lines=F.sum("approx_count"),
    )
    frequent = description_counts.filter(
        F.col("approx_count") * support_denominator >= metrics["lines"]
    )
    return frequent.withColumn("has_keyword", mentions_claims("wording"))


def filer_sketches(ledger: DataFrame) -> DataFrame:
    """Compute per-quarter row counts and mergeable HyperLogLog sketches of insurers and insurer accounts."""
    return (
        drop_missing_ids(parse_ledger(ledger))
        .groupBy(*QUARTER)
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg("registry_id", _SKETCH_LG_CONFIG_K).alias("insurers"),
            F.hll_sketch_agg(
                F.expr("concat(registry_id, ';', account_code)"), _SKETCH_LG_CONFIG_K
            ).alias("accounts"),
        )
    )


def approx_distinct_filers(sketches: DataFrame) -> DataFrame:
    """Estimate quarterly and cumulative distinct counts from :func:`filer_sketches`.

    The unpartitioned window is safe because the input has only one row per quarter.
    """
    cumulative_window = Window.orderBy(*QUARTER)
    merged = {
        f"{name}_to_date": F.hll_union_agg(name).over(cumulative_window)
        for name in ("insurers", "accounts")
    }
    estimates = (
        F.hll_sketch_estimate(name).alias(f"approx_{name}")
        for name in ("insurers", "accounts", *merged)
    )
    return sketches.withColumns(merged).select(*QUARTER, "row_count", *estimates)


def run_audit_ledger_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report balance parsing outcomes for each ledger file.

    Unparseable balances are silently excluded from every total. The affected rows are written unchanged to
    ``quarantine/amounts``.
    """
    folder = output_folder(spark, "audit_ledger_amounts", output_dir)
    ledger = read_table(spark, data_dir, "ledger_lines")
    unparseable_count = set_aside(
        find_unparseable_amounts(ledger), f"{folder}/quarantine/amounts"
    )
    report_metrics(spark, folder, unreadable_lines=unparseable_count)
    return audit_ledger_amounts(ledger)


def run_profile_ledger_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ledger's text columns by quarter.

    A jump in nulls, padding, distinct values or length is the first sign that a publisher has changed its format.
    """
    return profile_ledger_columns(read_table(spark, data_dir, "ledger_lines"))


def run_ledger_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by listing the distinct headers of downloaded ledgers and when each first appeared.

    A layout without the account or balance column yields no rows, and one without a description column yields all
    expenses.
    """
    return ledger_layout_drift(read_table(spark, data_dir, "ledger_archives"))


def run_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List frequent expense account descriptions and whether each is classified as a claim.

    Claims are identified by two keywords, so use this to find abbreviations that the keyword match misses.
    """
    return frequent_descriptions(read_table(spark, data_dir, "ledger_lines"))


def run_approx_distinct_filers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct filing insurers and insurer accounts, per quarter and cumulatively.

    Distinct counts are not additive, but sketches can be merged. Writes per-quarter sketches to ``filer_sketches``
    and computes the estimates from those alone.
    """
    folder = output_folder(spark, "approx_distinct_filers", output_dir)
    sketches = filer_sketches(read_table(spark, data_dir, "ledger_lines"))
    return approx_distinct_filers(
        write_and_read_back(sketches, f"{folder}/filer_sketches")
    )
