"""Pre-aggregation of the fact table to one row per insurer and quarter, the first step of most reports.

With map-side partial aggregation, even an insurer with a third of all lines shuffles only one row per quarter
and task. Downstream steps see at most one row per insurer and quarter, so windows partitioned by insurer and
joins to the dimension table have no hot key.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarterbook.functions.money import format_currency, safe_mean, total
from quarterbook.functions.periods import (
    period_key,
    quarter_columns,
    quarter_end,
    quarter_index,
    quarter_start,
)
from quarterbook.operators.quarters import fill_missing_quarters
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table


def compute_insurer_quarter_totals(expenses: DataFrame) -> DataFrame:
    """Compute ``total_amount``, ``line_count`` and ``quarter_index`` per insurer and quarter with expense lines."""
    return (
        expenses.filter("registry_id IS NOT NULL")
        .groupBy("registry_id", *QUARTER)
        .agg(total().alias("total_amount"), F.expr("count(*) AS line_count"))
        .withColumn("quarter_index", quarter_index())
    )


def insurer_quarter_window() -> WindowSpec:
    """Return a window partitioned by insurer and ordered by quarter."""
    return Window.partitionBy("registry_id").orderBy("quarter_index")


def insurer_totals(expenses: DataFrame) -> DataFrame:
    """Sum and count non-null amounts per registry id, including the null id. The sum is null if there are none."""
    return expenses.groupBy("registry_id").agg(
        F.expr("sum(amount) AS insurer_total"), F.expr("count(amount) AS amount_count")
    )


def compute_global_totals(totals: DataFrame) -> DataFrame:
    """Aggregate :func:`insurer_totals` to one row with the grand total and mean per line, both 0 for empty input.

    ``mean_text`` is rounded from the decimal quotient, since floating-point error can round a midpoint the wrong way.
    """
    grand_total = total("insurer_total")
    amount_count = F.sum("amount_count")
    return totals.agg(
        grand_total.alias("total_amount"),
        F.zeroifnull(safe_mean(grand_total, amount_count)).alias("mean_amount"),
        format_currency(F.zeroifnull(F.try_divide(grand_total, amount_count))).alias(
            "mean_text"
        ),
    )


def build_period_calendar(expenses: DataFrame) -> DataFrame:
    """Build one row per calendar quarter in the fact table's range, with keys, dates and control totals."""
    quarterly_totals = (
        expenses.groupBy(
            quarter_index().alias("quarter_index"), "registry_id", "period_label"
        )
        .agg(F.expr("count(*) AS lines"), F.expr("sum(amount) AS amount"))
        .groupBy("quarter_index")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count(DISTINCT registry_id) AS insurer_count"),
            F.expr("count(DISTINCT period_label) AS label_count"),
            total().alias("total_amount"),
        )
    )
    return (
        fill_missing_quarters(quarterly_totals)
        .withColumns(quarter_columns("quarter_index"))
        .select(
            period_key().alias("period_key"),
            *QUARTER,
            quarter_start().alias("start_date"),
            quarter_end().alias("end_date"),
            *quarterly_totals.drop("quarter_index").columns,
            "is_first",
            "is_last",
        )
    )


def run_period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly calendar dimension that reports join to for dates and sort keys.

    It covers the fact table's range without gaps, so a quarter that was never loaded appears as a row of zeros.
    """
    return build_period_calendar(read_table(spark, data_dir, "expenses"))
