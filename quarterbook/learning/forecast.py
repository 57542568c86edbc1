"""Forecast each insurer's total for the next quarter.

The model works in log space. Seasonal changes are estimated across all insurers and subtracted. A median-based
linear trend, which is robust to outliers, is then fitted to each insurer's seasonally adjusted history. The slope
is damped by a weight selected by validating on the last quarter of the history.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.totals import (
    compute_insurer_quarter_totals,
    insurer_quarter_window,
)
from quarterbook.functions.periods import quarter_index
from quarterbook.functions.statistics import array_median, rounded_median
from quarterbook.operators.quarters import last_quarter_index
from quarterbook.session import checkpoint, checkpoint_observed, output_folder
from quarterbook.sources.files import report_metrics
from quarterbook.sources.tables import read_table

MIN_QUARTERS = 4
SLOPE_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
# Keeps forecasts finite for highly volatile histories: no stored total can exceed e**60.
_MAX_LOG_AMOUNT = 60


def forecast_quarter(expenses: DataFrame, target: int) -> DataFrame:
    """Forecast the quarter with index ``target`` from earlier quarters only.

    Returns ``naive_amount`` (the latest positive total) and ``forecast_amount`` for each insurer with at least
    ``MIN_QUARTERS`` positive totals.
    """
    history = checkpoint(
        compute_insurer_quarter_totals(expenses.filter(quarter_index() < target))
        .filter("total_amount > 0")
        .selectExpr(
            "registry_id",
            "quarter_index",
            "total_amount",
            "ln(total_amount) AS log_total",
        )
    )
    changes = _estimate_seasonal_changes(history)
    adjusted = history.withColumn(
        "level",
        F.col("log_total")
        - _cumulative_seasonal_change(F.col("quarter_index"), changes),
    )
    log_forecast = F.least(
        _predict_level(target) + _cumulative_seasonal_change(F.lit(target), changes),
        F.lit(_MAX_LOG_AMOUNT),
    )
    return (
        _fit_theil_slopes(adjusted)
        .filter(F.size("points") >= MIN_QUARTERS)
        .withColumn("weight", F.lit(_select_slope_weight(adjusted, target - 1)))
        .select(
            "registry_id", "naive_amount", F.exp(log_forecast).alias("forecast_amount")
        )
    )


def forecast_quarter_totals(expenses: DataFrame) -> DataFrame:
    """Hold out the latest quarter and return its forecasts alongside ``actual_amount``."""
    target = last_quarter_index(expenses)
    actuals = compute_insurer_quarter_totals(expenses.filter(quarter_index() == target))
    return (
        forecast_quarter(expenses, target)
        .join(actuals, "registry_id", "left")
        .selectExpr(
            "registry_id",
            "naive_amount",
            "total_amount AS actual_amount",
            "forecast_amount",
        )
    )


def median_error(prediction_col: str) -> Column:
    """Return an aggregate expression for the median relative error over rows with a positive ``actual_amount``."""
    error = f"least(abs(double({prediction_col}) / double(actual_amount) - 1), 100)"
    return rounded_median(F.expr(f"IF(actual_amount > 0, {error}, NULL)"))


def run_forecast_quarter_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each insurer's total in the latest quarter from the preceding quarters.

    Forecasts are evaluated against the actual totals. The median errors of the model and of a naive last-value
    baseline are written to the job metrics.
    """
    forecasts, errors = checkpoint_observed(
        forecast_quarter_totals(read_table(spark, data_dir, "expenses")),
        median_forecast_error=median_error("forecast_amount"),
        median_naive_error=median_error("naive_amount"),
    )
    report_metrics(
        spark, output_folder(spark, "forecast_quarter_totals", output_dir), **errors
    )
    return forecasts


def _estimate_seasonal_changes(history: DataFrame) -> list[float]:
    """Return the median quarter-over-quarter change in the log total for Q1 through Q4."""
    change = F.col("log_total") - F.max("log_total").over(
        insurer_quarter_window().rangeBetween(-1, -1)
    )
    by_season = history.withColumn("step", change).groupBy(F.expr("quarter_index % 4"))
    medians = dict(by_season.agg(rounded_median(F.col("step"))).collect())
    return [medians.get(season) or 0.0 for season in range(4)]


def _cumulative_seasonal_change(index: Column, changes: list[float]) -> Column:
    """Return the cumulative sum of seasonal changes up to the given quarter index."""
    return F.floor(index / 4) * sum(changes) + F.get(
        F.lit(list(accumulate(changes))), index % 4
    )


def _fit_theil_slopes(adjusted: DataFrame) -> DataFrame:
    """Collect each insurer's points and fit Theil's slope: the median slope between points half the series apart."""
    half = "shiftright(size(points), 1)"
    slopes = f"""zip_with(slice(points, 1, {half}), slice(points, size(points) - {half} + 1, {half}),
                          (a, b) -> (b.level - a.level) / (b.quarter_index - a.quarter_index))"""
    return (
        adjusted.groupBy("registry_id")
        .agg(
            F.expr("sort_array(collect_list(struct(quarter_index, level))) AS points"),
            F.expr("max_by(total_amount, quarter_index) AS naive_amount"),
        )
        .withColumn("slope", F.zeroifnull(array_median(F.expr(slopes))))
    )


def _predict_level(index: int) -> Column:
    """Extrapolate each point to the given quarter index using ``weight * slope`` and return the median."""
    return array_median(
        F.expr(
            f"transform(points, p -> p.level + weight * slope * ({index} - p.quarter_index))"
        )
    )


def _select_slope_weight(adjusted: DataFrame, validation_index: int) -> float:
    """Return the slope weight with the lowest median absolute error on the validation quarter."""
    actuals = adjusted.filter(F.col("quarter_index") == validation_index).select(
        "registry_id", "level"
    )
    best = (
        _fit_theil_slopes(adjusted.filter(F.col("quarter_index") < validation_index))
        .join(actuals, "registry_id")
        .withColumn("weight", F.explode(F.lit(list(SLOPE_WEIGHTS))))
        .groupBy("weight")
        .agg(
            rounded_median(
                F.abs(_predict_level(validation_index) - F.col("level"))
            ).alias("error")
        )
        .orderBy("error", "weight")
        .first()
    )
    return best.weight if best else 0.0
