"""Insurers whose expenses exceed the market mean in multiple quarters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.totals import (
    compute_insurer_quarter_totals,
    insurer_quarter_window,
)
from quarterbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint
from quarterbook.sources.tables import read_table, read_tables


def filter_lines_above_global_mean(expenses: DataFrame) -> DataFrame:
    """Return lines whose amount exceeds the exact global mean. The predicate is pushed down to the scan."""
    return expenses.filter(
        F.col("amount")
        > expenses.agg(_floored_mean("amount").cast(AMOUNT_TYPE)).scalar()
    )


def count_distinct_periods(lines: DataFrame, min_periods: int = 2) -> DataFrame:
    """Return registry ids with lines in at least ``min_periods`` distinct quarters, and their ``quarter_count``."""
    counts = lines.groupBy("registry_id").agg(
        F.count_distinct(*QUARTER).alias("quarter_count")
    )
    return counts.filter(F.col("quarter_count") >= min_periods)


def find_consistently_above_mean(
    expenses: DataFrame, insurers: DataFrame, min_periods: int = 2
) -> DataFrame:
    """Return insurers with a line above the global mean in at least ``min_periods`` quarters, highest count first."""
    return (
        count_distinct_periods(filter_lines_above_global_mean(expenses), min_periods)
        .join(insurers, "registry_id")
        .selectExpr(
            "registry_id", "legal_name", "state_code", "quarter_count AS quarters_above"
        )
        .orderBy(F.desc("quarters_above"), "registry_id")
    )


def find_above_mean_quarter_totals(
    expenses: DataFrame, insurers: DataFrame, min_periods: int = 2
) -> DataFrame:
    """Return insurers above the quarter's mean total in at least ``min_periods`` quarters, and their longest streak."""
    totals = checkpoint(
        compute_insurer_quarter_totals(expenses).select(
            "registry_id", "quarter_index", "total_amount"
        )
    )
    quarter_means = totals.groupBy("quarter_index").agg(
        _floored_mean("total_amount").alias("market_mean")
    )
    return (
        totals.join(F.broadcast(quarter_means), "quarter_index")
        .filter("total_amount > market_mean")
        .withColumn(
            "run",
            F.col("quarter_index") - F.row_number().over(insurer_quarter_window()),
        )
        .groupBy("registry_id", "run")
        .count()
        .groupBy("registry_id")
        .agg(
            F.expr("sum(count) AS quarters_above"), F.expr("max(count) AS longest_run")
        )
        .filter(F.col("quarters_above") >= min_periods)
        .join(insurers, "registry_id")
        .select("registry_id", "legal_name", "quarters_above", "longest_run")
    )


def run_lines_above_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expense lines above the global mean.

    These are the detail rows behind ``find_consistently_above_mean``.
    """
    lines = filter_lines_above_global_mean(read_table(spark, data_dir, "expenses"))
    return lines.select("expense_id", "registry_id", *QUARTER, "amount")


def run_consistently_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insurers with above-average expense lines in two or more quarters.

    Requiring multiple quarters excludes one-off large lines. Compares individual lines, not quarterly totals.
    """
    return find_consistently_above_mean(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )


def run_above_mean_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insurers whose quarterly total exceeds that quarter's market mean in two or more quarters.

    Unlike ``find_consistently_above_mean``, this does not depend on the granularity of an insurer's lines. Also
    returns the longest streak of consecutive above-mean quarters.
    """
    return find_above_mean_quarter_totals(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )


def _floored_mean(column: str) -> Column:
    """Return the exact mean floored to cents. An amount exceeds this if and only if it exceeds the unrounded mean."""
    cents = f"CAST(sum({column}) * 100 AS DECIMAL(32,0))"
    return F.expr(
        f"({cents} - pmod({cents}, count({column}))) / count({column}) / 100"
    ).cast(TOTAL_TYPE)
