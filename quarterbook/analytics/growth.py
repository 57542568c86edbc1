"""Growth and trend analysis of insurer expenses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.analytics.totals import (
    compute_insurer_quarter_totals,
    insurer_quarter_window,
)
from quarterbook.functions.money import TOTAL_TYPE, growth_percent, safe_mean, total
from quarterbook.functions.periods import is_in_periods, period_key, quarter_columns
from quarterbook.operators.ordering import rank_rows, top_k
from quarterbook.operators.quarters import fill_missing_quarters
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table, read_tables


def get_period_bounds(expenses: DataFrame) -> DataFrame:
    """Return a single row with the period keys of the first and last quarter in the fact table."""
    return expenses.agg(
        F.min(period_key()).alias("first_period"),
        F.max(period_key()).alias("last_period"),
    )


def tag_endpoint_periods(expenses: DataFrame) -> DataFrame:
    """Filter the fact table to its first and last quarter, and add ``is_first`` and ``is_last`` flags.

    The two period keys are collected first and used as literals, so the scan can prune all other quarters.
    """
    first_period, last_period = get_period_bounds(expenses).first()
    lines = expenses.filter(is_in_periods({first_period, last_period} - {None}))
    return lines.withColumns(
        {
            "is_first": period_key() == first_period,
            "is_last": period_key() == last_period,
        }
    )


def compute_endpoint_totals(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return each insurer's totals for the table's first and last quarter (0 if absent) and whether it filed both."""
    return (
        tag_endpoint_periods(expenses)
        .groupBy("registry_id")
        .agg(
            total(F.expr("IF(is_first, amount, NULL)")).alias("first_amount"),
            total(F.expr("IF(is_last, amount, NULL)")).alias("last_amount"),
            F.expr("bool_or(is_first) AND bool_or(is_last) AS filed_in_both"),
        )
        .join(insurers, "registry_id")
        .select(
            "registry_id", "legal_name", "first_amount", "last_amount", "filed_in_both"
        )
    )


def compute_endpoint_growth(
    expenses: DataFrame, insurers: DataFrame, require_both: bool = False
) -> DataFrame:
    """Compute growth from the first to the last quarter for insurers with a positive starting total.

    An insurer missing from the last quarter has -100% growth, or is excluded if ``require_both`` is set.
    """
    totals = compute_endpoint_totals(expenses, insurers).filter("first_amount > 0")
    if require_both:
        totals = totals.filter("filed_in_both")
    growth = growth_percent(F.col("first_amount"), F.col("last_amount"))
    return totals.drop("filed_in_both").withColumn("growth_percent", growth)


def top_growth(
    expenses: DataFrame, insurers: DataFrame, k: int = 5, require_both: bool = False
) -> DataFrame:
    """Return the top ``k`` insurers by :func:`compute_endpoint_growth`, breaking ties by registry id."""
    return top_k(
        compute_endpoint_growth(expenses, insurers, require_both),
        k,
        _growth_sort_order(),
        "growth_rank",
    )


def rank_growth_with_both_endpoints(
    expenses: DataFrame, insurers: DataFrame
) -> DataFrame:
    """Rank all insurers that filed in both the first and the last quarter by their growth."""
    return rank_rows(
        compute_endpoint_growth(expenses, insurers, require_both=True),
        _growth_sort_order(),
        "growth_rank",
    )


def compute_quarterly_growth(expenses: DataFrame) -> DataFrame:
    """Compute quarterly totals with QoQ and YoY growth. Growth is null if the comparison quarter is missing."""

    def growth_since(quarters_ago: int) -> Column:
        prior_total = F.max("total_amount").over(
            insurer_quarter_window().rangeBetween(-quarters_ago, -quarters_ago)
        )
        return growth_percent(prior_total, F.col("total_amount"))

    ytd_window = Window.partitionBy("registry_id", "fiscal_year").orderBy(
        "fiscal_quarter"
    )
    return (
        compute_insurer_quarter_totals(expenses)
        .withColumns(
            {
                "quarter_growth_percent": growth_since(1),
                "year_growth_percent": growth_since(4),
            }
        )
        .withColumn(
            "year_running_total",
            F.sum("total_amount").over(ytd_window).cast(TOTAL_TYPE),
        )
        .drop("line_count", "quarter_index")
    )


def compute_growth_bridge(expenses: DataFrame) -> DataFrame:
    """Break down each quarter's change in total expenses into insurer entries, exits, increases and decreases."""
    # Emit each total twice: as `current` for its own quarter and as `previous` for the next.
    quarter_pairs = (
        compute_insurer_quarter_totals(expenses)
        .selectExpr(
            "registry_id",
            """stack(2, quarter_index, total_amount, NULL, quarter_index + 1, NULL, total_amount)
               AS (quarter_index, current, previous)""",
        )
        .groupBy("registry_id", "quarter_index")
        .agg(F.expr("max(current) AS current"), F.expr("max(previous) AS previous"))
    )
    bridge = quarter_pairs.groupBy("quarter_index").agg(
        total("previous").alias("previous_total"),
        total("current").alias("current_total"),
        F.expr("count_if(previous IS NULL) AS entered_count"),
        total(F.expr("IF(previous IS NULL, current, 0)")).alias("entered_amount"),
        F.expr("count_if(current IS NULL) AS left_count"),
        total(F.expr("IF(current IS NULL, previous, 0)")).alias("left_amount"),
        total(F.expr("greatest(current - previous, 0)")).alias("increase_amount"),
        total(F.expr("greatest(previous - current, 0)")).alias("decrease_amount"),
    )
    return (
        fill_missing_quarters(bridge)
        .filter("NOT is_first AND NOT is_last")
        .withColumns(quarter_columns("quarter_index"))
        .select(*QUARTER, *bridge.drop("quarter_index").columns)
    )


def fit_expense_trends(expenses: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Fit a least-squares line to each insurer's quarterly totals. Missing quarters remain gaps on the time axis."""
    is_constant = "min(total_amount) = max(total_amount)"
    return (
        compute_insurer_quarter_totals(expenses)
        .groupBy("registry_id")
        .agg(
            F.expr("count(*) AS quarter_count"),
            safe_mean(F.sum("total_amount"), F.count("*")).alias("mean_total"),
            F.expr(
                f"IF({is_constant}, 0D, regr_slope(total_amount, quarter_index)) AS slope_per_quarter"
            ),
            F.expr(
                f"IF({is_constant}, NULL, regr_r2(total_amount, quarter_index)) AS r_squared"
            ),
        )
        .filter(F.col("quarter_count") >= min_quarters)
    )


def run_endpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each insurer's totals in the warehouse's first and last quarter.

    Includes insurers omitted from the growth rankings, such as new entrants, to show why they were excluded.
    """
    return compute_endpoint_totals(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )


def run_top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five fastest-growing insurers between the warehouse's first and last quarter.

    Growth is a percentage, so small and large insurers are comparable. Insurers without a positive total in the
    first quarter are excluded.
    """
    return top_growth(*read_tables(spark, data_dir, "expenses", "insurers"))


def run_growth_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all insurers that filed in both the first and the last quarter by their growth.

    Other insurers are excluded so that a missing filing is not reported as a 100% decrease.
    """
    return rank_growth_with_both_endpoints(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )


def run_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's quarter-over-quarter and year-over-year growth.

    The year-over-year comparison removes seasonality. Returns one row per insurer and quarter, including the
    year-to-date total.
    """
    return compute_quarterly_growth(read_table(spark, data_dir, "expenses"))


def run_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the quarter-over-quarter change in market expenses by cause.

    Separates the effect of insurers entering or exiting from spending changes among continuing insurers.
    The components sum exactly to the total change.
    """
    return compute_growth_bridge(read_table(spark, data_dir, "expenses"))


def run_expense_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each insurer's expenses per quarter.

    The regression uses all quarters, so it is less sensitive than the growth rankings to an outlier in the first or
    last quarter.
    """
    return fit_expense_trends(read_table(spark, data_dir, "expenses"))


def _growth_sort_order() -> list[Column]:
    return [F.desc("growth_percent"), F.asc("registry_id")]
