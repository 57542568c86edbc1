"""Predict which insurers are about to stop filing. Their expenses tend to decline beforehand."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.analytics.totals import (
    compute_insurer_quarter_totals,
    insurer_quarter_window,
)
from quarterbook.functions.periods import quarter_index
from quarterbook.operators.ordering import running_totals
from quarterbook.operators.quarters import last_quarter_index
from quarterbook.session import checkpoint, checkpoint_observed, output_folder
from quarterbook.sources.files import report_metrics
from quarterbook.sources.tables import read_table

# An insurer counts as stopped when it files nothing for this many quarters.
HORIZON = 2


def predict_stop_probabilities(expenses: DataFrame, as_of: int) -> DataFrame:
    """Predict the probability that each insurer's filing at quarter index ``as_of`` is its last.

    Trains a logistic regression on earlier quarters whose labels were known by ``as_of``. Later data is excluded.
    """
    next_filing = F.lead("quarter_index").over(insurer_quarter_window())
    has_stopped = F.coalesce(
        next_filing - F.col("quarter_index") > HORIZON, F.lit(True)
    )
    label = F.when(
        F.col("quarter_index") <= as_of - HORIZON, has_stopped.cast("double")
    )
    history = compute_insurer_quarter_totals(expenses.filter(quarter_index() <= as_of))
    examples, label_counts = checkpoint_observed(
        history.select(
            "registry_id",
            "quarter_index",
            _risk_features().alias("signs"),
            label.alias("label"),
        ),
        known=F.count("label"),
        stops=F.expr("count_if(label = 1)"),
    )
    current = examples.filter(F.col("quarter_index") == as_of)
    if label_counts["stops"] in (0, label_counts["known"]):
        smoothed_rate = (label_counts["stops"] + 1) / (label_counts["known"] + 2)
        return current.select(
            "registry_id", F.lit(smoothed_rate).alias("stop_probability")
        )

    training = examples.dropna(subset="label").withColumn(
        "features", array_to_vector(F.col("signs"))
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-5).fit(training)
    terms = (
        F.col("signs")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return current.select(
        "registry_id", (1 / (1 + F.exp(-log_odds))).alias("stop_probability")
    )


def predict_filing_stop(expenses: DataFrame) -> DataFrame:
    """Backtest on the latest quarter with a known outcome, returning predictions and the ``has_stopped`` label."""
    cutoff = last_quarter_index(expenses) - HORIZON
    continued = (
        expenses.filter(quarter_index() > cutoff)
        .selectExpr("registry_id", "true AS continued")
        .distinct()
    )
    return (
        predict_stop_probabilities(expenses, cutoff)
        .join(continued, "registry_id", "left")
        .selectExpr(
            "registry_id", "continued IS NULL AS has_stopped", "stop_probability"
        )
    )


def compute_auc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC from ranks, without enumerating every pair of stopped and continuing insurers."""
    class_counts = predictions.groupBy("stop_probability").agg(
        F.expr("count_if(has_stopped) AS stopped"),
        F.expr("count_if(NOT has_stopped) AS continuing"),
    )
    ranked = running_totals(
        class_counts, [], ["stop_probability"], lower=F.col("continuing")
    )
    concordant_pairs = "sum(stopped * (lower_so_far - continuing / 2))"
    return ranked.selectExpr(
        f"try_divide({concordant_pairs}, double(sum(stopped)) * sum(continuing))"
    ).first()[0]


def run_predict_filing_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each insurer's risk of ceasing to file, as an early warning of liquidation.

    Predictions are made as of two quarters ago so they can be evaluated against known outcomes. The ROC AUC is
    written to the job metrics.
    """
    predictions = checkpoint(
        predict_filing_stop(read_table(spark, data_dir, "expenses"))
    )
    folder = output_folder(spark, "predict_filing_stop", output_dir)
    report_metrics(spark, folder, correctly_ordered_pairs=compute_auc(predictions))
    return predictions


def _risk_features() -> Column:
    """Build each quarter's feature array from the insurer's history. Changes pass through tanh to dampen outliers."""
    window = insurer_quarter_window()
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    log_total = F.expr("ln(total_amount)")
    log_line_count = F.expr("ln(line_count)")
    changes = [
        log_total - F.percentile(log_total, 0.5).over(prior_window),
        log_total - F.lag(log_total).over(window),
        log_total - F.max(log_total).over(window.rangeBetween(-4, -4)),
        log_line_count - F.avg(log_line_count).over(prior_window),
    ]
    filing_count = F.row_number().over(window)
    age = F.col("quarter_index") - F.min("quarter_index").over(window) + 1
    is_first_filing = (filing_count == 1).cast("double")
    filing_rate = filing_count / age
    return F.array(
        *(F.tanh(F.zeroifnull(change) * 2) for change in changes),
        is_first_filing,
        filing_rate,
    )
