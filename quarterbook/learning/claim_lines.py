"""Classification of expense lines without a description as claims or other expenses, based on the account code.

The model is the claim rate among the labelled lines under each account code prefix. Estimates for sparse prefixes
are smoothed towards the parent prefix, so an unseen account inherits the estimate of its ancestors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.accounts.tree import explode_account_prefixes
from quarterbook.functions.claims import is_expense_account, mentions_claims
from quarterbook.functions.periods import quarter_index
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.quarters import last_quarter_index
from quarterbook.session import checkpoint, output_folder
from quarterbook.sources.files import report_metrics
from quarterbook.sources.tables import read_table

# Smoothing weight of the parent prefix's estimate, as a pseudo-count of lines.
_PARENT_PRIOR_WEIGHT = 2


def estimate_claim_probabilities(label_counts: DataFrame) -> DataFrame:
    """Estimate ``claim_probability`` for each row of ``label_counts(account_code, labelled, claims)``.

    The account's own counts are applied last, since a parent is often described differently from its sub-accounts.
    """
    prefixes = explode_account_prefixes(label_counts)
    prefix_counts = prefixes.groupBy("prefix").agg(
        F.expr("struct(sum(labelled) AS labelled, sum(claims) AS claims) AS seen")
    )
    smoothed_probability_sql = f"""aggregate(
        array_append(sort_array(collect_list(struct(length(prefix), seen))).seen, struct(labelled, claims)), 0.5D,
        (above, level) -> (level.claims + {_PARENT_PRIOR_WEIGHT} * above) / (level.labelled + {_PARENT_PRIOR_WEIGHT}))"""
    return (
        lookup_join(
            prefixes, prefix_counts, "prefix", "inner", spread_by="account_code"
        )
        .groupBy("account_code", "labelled", "claims")
        .agg(F.expr(f"{smoothed_probability_sql} AS claim_probability"))
        .select("account_code", "claim_probability")
    )


def classify_claim_lines(ledger: DataFrame) -> DataFrame:
    """Classify unlabelled expense lines and those in the latest quarter, which is held out from training."""
    lines = checkpoint(
        ledger.filter(is_expense_account())
        .select(
            "line_id",
            "account_code",
            F.when(F.col("has_description"), mentions_claims()).alias("keyword_label"),
            (quarter_index() == last_quarter_index(ledger)).alias("is_newest"),
        )
        .distinct()
    )
    label_counts = lines.groupBy("account_code").agg(
        F.expr("count_if(NOT is_newest AND keyword_label IS NOT NULL) AS labelled"),
        F.expr("count_if(NOT is_newest AND keyword_label) AS claims"),
    )
    model = estimate_claim_probabilities(checkpoint(label_counts))
    lines_to_score = lines.filter("is_newest OR keyword_label IS NULL").drop(
        "is_newest"
    )
    scored_lines = lookup_join(
        lines_to_score, model, "account_code", "inner", spread_by="line_id"
    )
    return scored_lines.withColumn(
        "predicted_claim", F.expr("claim_probability >= 0.5")
    )


def compute_holdout_accuracy(predictions: DataFrame) -> dict:
    """Return the number of labelled lines in ``predictions`` and the classification accuracy on them."""
    metric_exprs = [
        "count(keyword_label) AS tested_lines",
        "avg(int(predicted_claim = keyword_label)) AS accuracy",
    ]
    return predictions.selectExpr(*metric_exprs).first().asDict()


def run_classify_claim_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which expense lines without a description are claims.

    The extract step has to keep all such lines. The latest quarter is held out as a test set, and the holdout
    accuracy is written to the job metrics.
    """
    predictions = classify_claim_lines(read_table(spark, data_dir, "ledger_lines"))
    report_metrics(
        spark,
        output_folder(spark, "classify_claim_lines", output_dir),
        **compute_holdout_accuracy(predictions),
    )
    return predictions
