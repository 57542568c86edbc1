"""Pre-load data quality checks for a staged delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.money import TOTAL_TYPE, total
from quarterbook.functions.periods import is_in_periods
from quarterbook.operators.quarters import period_keys
from quarterbook.plans.consolidate import drop_missing_ids, parse_staged
from quarterbook.registry.entries import registry_entries
from quarterbook.schemas import INSURER_ATTRIBUTES, QUARTER
from quarterbook.sources.tables import read_tables


def quality_summary(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row of control counts. Both inputs are pre-aggregated by ID to avoid row-level enrichment."""
    line_counts = lines.groupBy("registry_id").agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(amount = 0) AS zeros"),
        F.expr("count(amount) AS readable"),
    )
    registry_counts = (
        registry_entries(registry)
        .groupBy("registry_id")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count_if(NOT cnpj_valid) AS invalid_entries"),
        )
    )
    count_exprs = {
        "line_count": "lines",
        "zero_count": "zeros",
        "unreadable_count": "lines - readable",
        "usable_count": "IF(registry_id IS NULL, 0, lines)",
        "enriched_count": "IF(registry_id IS NULL, 0, lines * coalesce(entries, 1))",
        "unmatched_count": "IF(registry_id IS NULL OR entries IS NOT NULL, 0, lines)",
        "invalid_cnpj_count": "IF(registry_id IS NULL, 0, lines * coalesce(invalid_entries, 1))",
    }
    joined = line_counts.join(registry_counts, "registry_id", "left")
    return joined.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in count_exprs.items())
    )


def registry_fanout_audit(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the excess amount caused by enrichment join fan-out for each duplicated registry ID."""
    attributes = F.struct(*INSURER_ATTRIBUTES)
    duplicate_ids = (
        registry_entries(registry)
        .groupBy("registry_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(registry_line_no) AS first_line_no"),
            (F.min(attributes) != F.max(attributes)).alias("rows_conflict"),
        )
        .filter("row_count > 1")
    )
    totals_by_id = lines.groupBy("registry_id").agg(
        F.expr("count(*) AS line_count"), total().alias("true_total")
    )
    return (
        duplicate_ids.join(totals_by_id, "registry_id", "left")
        .fillna(0, ["line_count", "true_total"])
        .withColumn(
            "excess_amount", F.expr("true_total * (row_count - 1)").cast(TOTAL_TYPE)
        )
    )


def reconcile_restated_quarters(lines: DataFrame, expenses: DataFrame) -> DataFrame:
    """Compare staged and stored amounts as multisets per insurer, for the quarters present in both inputs."""
    key_cols = ["registry_id", *QUARTER]
    staged = drop_missing_ids(lines).selectExpr(
        *key_cols, "amount", "true AS is_staged"
    )
    stored = drop_missing_ids(expenses).selectExpr(
        *key_cols, "amount", "false AS is_staged"
    )
    stored = stored.filter(is_in_periods(period_keys(staged)))
    staged = staged.filter(is_in_periods(period_keys(stored)))
    return (
        staged.union(stored)
        .groupBy(*key_cols, "amount")
        .agg(
            F.expr("count_if(is_staged) AS staged"),
            F.expr("count_if(NOT is_staged) AS stored"),
        )
        .groupBy(*key_cols)
        .agg(
            total(F.expr("amount * stored")).alias("stored_total"),
            total(F.expr("amount * staged")).alias("staged_total"),
            total(F.expr("amount * (staged - stored)")).alias("difference"),
            F.expr("sum(greatest(staged - stored, 0)) AS added_count"),
            F.expr("sum(greatest(stored - staged, 0)) AS removed_count"),
            F.expr(
                """CASE WHEN sum(stored) = 0 THEN 'new' WHEN sum(staged) = 0 THEN 'withdrawn'
                        WHEN bool_and(staged = stored) THEN 'same' ELSE 'restated' END AS verdict"""
            ),
        )
    )


def run_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a staged delivery as one row of control counts.

    Run this before enrichment to see how many rows will be dropped, duplicated or flagged.
    """
    staged, registry = read_tables(spark, data_dir, "staged_expenses", "registry_rows")
    return quality_summary(parse_staged(staged), registry)


def run_registry_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join fan-out that makes the report total exceed the loaded total.

    Enrichment emits an expense row once per matching registry row. Returns one row per duplicated registry ID, with
    the excess amount it causes.
    """
    staged, registry = read_tables(spark, data_dir, "staged_expenses", "registry_rows")
    return registry_fanout_audit(parse_staged(staged), registry)


def run_reconcile_restated_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what a refresh would change in the quarters that are already loaded.

    Returns one row per insurer and quarter, with a ``verdict`` of ``same``, ``restated``, ``new`` or ``withdrawn``.
    """
    staged, expenses = read_tables(spark, data_dir, "staged_expenses", "expenses")
    return reconcile_restated_quarters(parse_staged(staged), expenses)
