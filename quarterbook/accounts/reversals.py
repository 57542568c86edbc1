"""Match accounting reversals (negative lines) to the original lines that they cancel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.operators.columns import union_all
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table


def match_reversals(expenses: DataFrame) -> DataFrame:
    """Match the n-th negative line to the n-th positive line per insurer, quarter and absolute amount, in id order.

    Every negative line is returned; ``original_id`` is null if the line is unmatched or has no registry id.
    """
    filing_keys = ["registry_id", *QUARTER]
    keys = [*filing_keys, "size"]
    lines = expenses.selectExpr(
        "expense_id", *filing_keys, "abs(amount) AS size", "amount < 0 AS is_reversal"
    )
    reversals = lines.filter("is_reversal")
    # Most lines are never reversed, so filter to candidate matches before sorting.
    candidates = lookup_join(
        lines,
        reversals.select(*keys).distinct(),
        keys,
        "left_semi",
        spread_by="expense_id",
    )
    paired = (
        number_rows(candidates, [*keys, "is_reversal"], ["expense_id"], "turn")
        .groupBy(*keys, "turn")
        .agg(
            F.expr("max(IF(is_reversal, expense_id, NULL)) AS reversal_id"),
            F.expr("max(IF(is_reversal, NULL, expense_id)) AS original_id"),
        )
        .filter("reversal_id IS NOT NULL")
    )
    unattributed = reversals.filter("registry_id IS NULL").withColumnRenamed(
        "expense_id", "reversal_id"
    )
    return union_all(paired, unattributed).selectExpr(
        "reversal_id", *filing_keys, "-size AS amount", "original_id"
    )


def run_match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative line in the expense fact table to the line that it reverses.

    A matched pair nets to zero. An unmatched reversal is an unexplained reduction in the total.
    """
    return match_reversals(read_table(spark, data_dir, "expenses"))
