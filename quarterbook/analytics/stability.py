"""Volatility, outlier and filing gap analysis per insurer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.totals import (
    compute_insurer_quarter_totals,
    insurer_quarter_window,
)
from quarterbook.functions.insurers import registry_id_from_text
from quarterbook.functions.money import TOTAL_TYPE, safe_mean, total
from quarterbook.functions.periods import period_key_from_index
from quarterbook.functions.statistics import array_median
from quarterbook.operators.quarters import last_quarter_index
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table, read_tables


def compute_nonzero_quarterly_stats(expenses: DataFrame) -> DataFrame:
    """Compute each insurer's quarterly mean and standard deviation, excluding zero lines and all-zero quarters."""
    quarterly_totals = (
        expenses.filter("registry_id IS NOT NULL")
        .groupBy("registry_id", *QUARTER)
        .agg(
            F.expr("count_if(NOT amount <=> 0) AS kept"),
            F.expr("count_if(amount = 0) AS removed"),
            total().alias("amount"),
        )
        .withColumn("amount", F.expr("IF(kept > 0, amount, NULL)"))
    )
    return (
        quarterly_totals.groupBy("registry_id")
        .agg(
            F.expr("sum(kept) AS kept_count"),
            F.expr("sum(removed) AS removed_count"),
            F.expr("count(amount) AS quarter_count"),
            total().alias("total_amount"),
            safe_mean(F.sum("amount"), F.count("amount")).alias("quarterly_mean"),
            F.zeroifnull(F.stddev_samp("amount")).alias("quarterly_stddev"),
        )
        .filter("kept_count > 0")
    )


def compute_rolling_volatility(expenses: DataFrame, span: int = 4) -> DataFrame:
    """Compute the rolling mean and standard deviation of each insurer's totals over ``span`` calendar quarters."""
    rolling_window = insurer_quarter_window().rangeBetween(1 - span, 0)
    quarter_count = F.count("*").over(rolling_window)
    span_total = F.sum("total_amount").over(rolling_window)
    return compute_insurer_quarter_totals(expenses).select(
        "registry_id",
        *QUARTER,
        quarter_count.alias("quarter_count"),
        span_total.cast(TOTAL_TYPE).alias("span_total"),
        safe_mean(span_total, quarter_count).alias("span_mean"),
        F.zeroifnull(F.stddev_samp("total_amount").over(rolling_window)).alias(
            "span_stddev"
        ),
    )


def find_outlier_quarters(
    expenses: DataFrame, mad_threshold: int = 5, min_quarters: int = 6
) -> DataFrame:
    """Find quarters more than ``mad_threshold`` median absolute deviations (MAD) from the insurer's median.

    Spark's ``median`` uses doubles, so the median is taken from the sorted quarterly totals to keep it exact.
    """
    abs_deviations = F.expr(
        "transform(quarters.total_amount, value -> abs(value - median))"
    )
    return (
        compute_insurer_quarter_totals(expenses)
        .groupBy("registry_id")
        .agg(F.collect_list(F.struct(*QUARTER, "total_amount")).alias("quarters"))
        .filter(F.size("quarters") >= min_quarters)
        .withColumn(
            "median", array_median(F.col("quarters.total_amount")).cast("decimal(29,3)")
        )
        .withColumn("deviation", array_median(abs_deviations).cast("decimal(31,4)"))
        .selectExpr("registry_id", "inline(quarters)", "median", "deviation")
        .filter(
            (F.col("deviation") > 0)
            & (
                F.expr("abs(total_amount - median)")
                > F.col("deviation") * mad_threshold
            )
        )
        .selectExpr(
            "registry_id",
            *QUARTER,
            "total_amount",
            "double(median) AS median_total",
            "double(deviation) AS median_deviation",
            "double(total_amount - median) / double(deviation) AS outlier_score",
        )
    )


def find_filing_gaps(expenses: DataFrame, registry: DataFrame) -> DataFrame:
    """Find gaps after each insurer's first filing, labelled ``paused`` if filing resumed and ``stopped`` if not."""
    registered = registry.select(
        registry_id_from_text().alias("registry_id"), F.lit(True).alias("listed")
    ).distinct()
    next_filing = F.lead("quarter_index").over(insurer_quarter_window())
    return (
        compute_insurer_quarter_totals(expenses)
        .select(
            "registry_id",
            F.expr("quarter_index + 1 AS gap_start"),
            next_filing.alias("next_filing"),
        )
        .withColumn(
            "gap_end",
            F.coalesce(F.expr("next_filing - 1"), F.lit(last_quarter_index(expenses))),
        )
        .filter("gap_start <= gap_end")
        .join(registered, "registry_id", "left")
        .select(
            "registry_id",
            period_key_from_index("gap_start").alias("from_period"),
            period_key_from_index("gap_end").alias("to_period"),
            F.expr("gap_end - gap_start + 1 AS quarter_count"),
            F.expr("IF(next_filing IS NULL, 'stopped', 'paused') AS gap_kind"),
            F.expr("listed IS NOT NULL AS is_registered"),
        )
    )


def run_nonzero_quarterly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's quarterly mean and standard deviation, excluding zero-amount lines.

    An all-zero filing is a formality, and including it would lower the mean and inflate the standard deviation.
    """
    return compute_nonzero_quarterly_stats(read_table(spark, data_dir, "expenses"))


def run_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's mean and standard deviation over a trailing four-quarter window.

    Unlike a single standard deviation over the full history, this shows when an insurer became volatile.
    """
    return compute_rolling_volatility(read_table(spark, data_dir, "expenses"))


def run_outlier_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quarters that are outliers relative to the insurer's own history.

    These are often filing errors. The threshold is median-based, so an outlier cannot mask itself by inflating it.
    """
    return find_outlier_quarters(read_table(spark, data_dir, "expenses"))


def run_filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing quarters after each insurer's first filing.

    Returns one row per gap. Insurers that stopped filing but are still registered need follow-up.
    """
    return find_filing_gaps(*read_tables(spark, data_dir, "expenses", "registry_rows"))
