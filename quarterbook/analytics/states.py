"""Expense aggregates and insurer rankings by state and modality (business type)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.analytics.totals import compute_insurer_quarter_totals, insurer_totals
from quarterbook.functions.insurers import fill_not_available
from quarterbook.functions.money import TOTAL_TYPE, safe_mean, safe_ratio, total
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import running_totals, top_k
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint
from quarterbook.sources.tables import read_tables

STATE_QUARTER_KEYS = ("state_code", *QUARTER)


def compute_totals_by_state(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute each state's total and mean per insurer with expense lines. The total is null if all amounts are null."""
    return (
        insurer_totals(expenses)
        .join(insurers.filter("state_code IS NOT NULL"), "registry_id")
        .groupBy("state_code")
        .agg(
            F.sum("insurer_total").cast(TOTAL_TYPE).alias("total_amount"),
            F.expr("count(*) AS insurer_count"),
        )
        .withColumn(
            "mean_per_insurer", safe_mean(F.col("total_amount"), F.col("insurer_count"))
        )
    )


def top_states(expenses: DataFrame, insurers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by total expenses, breaking ties by state code."""
    return top_k(
        compute_totals_by_state(expenses, insurers),
        k,
        [F.desc("total_amount"), "state_code"],
        "state_rank",
    )


def build_state_modality_cube(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Build a cube of expense totals by state, modality and year, including all subtotals.

    The cube expands its input eightfold, so the lines are pre-aggregated to one row per insurer and year.
    """
    dimensions = ("state_code", "modality", "fiscal_year")
    return (
        expenses.groupBy("registry_id", "fiscal_year")
        .agg(F.expr("count(*) AS lines"), F.expr("sum(amount) AS amount"))
        .join(insurers, "registry_id", "left")
        .withColumns(
            {name: fill_not_available(name) for name in ("state_code", "modality")}
        )
        .cube(*dimensions)
        .agg(
            F.expr("int(grouping_id()) AS rollup_level"),
            F.expr("sum(lines) AS line_count"),
            F.expr("count(DISTINCT registry_id) AS insurer_count"),
            total().alias("total_amount"),
        )
        .select(
            "rollup_level", *dimensions, "line_count", "insurer_count", "total_amount"
        )
        .withColumn(
            "mean_per_insurer", safe_mean(F.col("total_amount"), F.col("insurer_count"))
        )
    )


def top_insurers_per_state(
    expenses: DataFrame, insurers: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` insurers per state and quarter, with their share of the state total if it is positive."""
    totals = checkpoint(_compute_state_quarter_totals(expenses, insurers))
    state_totals = totals.groupBy(*STATE_QUARTER_KEYS).agg(
        total("total_amount").alias("state_total")
    )
    # Spark applies the rank limit in each task before the shuffle, so a large state shuffles only k rows per task.
    rank_window = Window.partitionBy(*STATE_QUARTER_KEYS).orderBy(
        F.desc("total_amount"), "registry_id"
    )
    top_insurers = totals.withColumn(
        "state_rank", F.row_number().over(rank_window)
    ).filter(F.col("state_rank") <= k)
    share = F.when(
        F.col("state_total") > 0,
        safe_ratio(F.col("total_amount"), F.col("state_total")),
    )
    return top_insurers.join(state_totals, list(STATE_QUARTER_KEYS)).select(
        *STATE_QUARTER_KEYS,
        "state_rank",
        "registry_id",
        "legal_name",
        "total_amount",
        share.alias("state_share"),
    )


def compute_state_concentration(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute the exact median, shares and concentration of positive insurer totals per state and quarter."""
    totals = _compute_state_quarter_totals(expenses, insurers).filter(
        "total_amount > 0"
    )
    ranked = running_totals(
        totals.selectExpr(*STATE_QUARTER_KEYS, "registry_id", "total_amount AS amount"),
        STATE_QUARTER_KEYS,
        [F.desc("amount"), "registry_id"],
        rows=F.lit(1),
        spent=F.col("amount"),
    ).withColumn("share", safe_ratio(F.col("amount"), F.col("spent_in_group")))
    return ranked.groupBy(*STATE_QUARTER_KEYS).agg(
        F.expr("count(*) AS insurer_count"),
        total().alias("total_amount"),
        F.expr(
            "double(avg(amount) FILTER (WHERE 2 * rows_so_far - rows_in_group BETWEEN 0 AND 2)) AS median_total"
        ),
        F.expr("max(share) AS top_share"),
        F.expr("sum(share * share) AS concentration"),
        F.expr(
            "min(rows_so_far) FILTER (WHERE 5 * spent_so_far >= 4 * spent_in_group) AS insurers_for_80_percent"
        ),
    )


def compute_peer_percentiles(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute the rank and percentile of each insurer's yearly total within its modality. Ties share a rank."""
    peer_keys = ["fiscal_year", "modality"]
    join_keys = [*peer_keys, "total_amount"]
    totals = checkpoint(
        expenses.groupBy("registry_id", "fiscal_year")
        .agg(total().alias("total_amount"))
        .join(insurers, "registry_id")
        .select(
            "registry_id",
            "fiscal_year",
            fill_not_available("modality").alias("modality"),
            "total_amount",
        )
    )
    # Rank distinct totals rather than insurers, so any number of ties collapses to one row.
    distinct_totals = totals.groupBy(*join_keys).agg(
        F.expr("count(*) AS tied"), total("total_amount").alias("amount")
    )
    ranks = running_totals(
        distinct_totals,
        peer_keys,
        ["total_amount"],
        rows=F.col("tied"),
        spent=F.col("amount"),
    ).selectExpr(
        *join_keys,
        "rows_in_group AS peer_count",
        "rows_in_group - rows_so_far + 1 AS peer_rank",
        "rows_so_far / rows_in_group AS share_at_or_below",
        "double(spent_in_group) / rows_in_group AS peer_mean",
    )
    return lookup_join(totals, ranks, join_keys, "inner", spread_by="registry_id")


def run_totals_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total expenses and the mean per insurer for every state.

    ``top_states`` returns the highest-ranked rows of this table.
    """
    return compute_totals_by_state(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )


def run_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five states by total expenses.

    The mean per insurer distinguishes states with large insurers from states with many insurers.
    """
    return top_states(*read_tables(spark, data_dir, "expenses", "insurers"))


def run_state_modality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expenses by state, modality and year, and by every subset of those dimensions.

    Pivot tables can read any subtotal from the cube, including distinct insurer counts, which are
    non-additive.
    """
    return build_state_modality_cube(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )


def run_top_insurers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five insurers by expenses in each state and quarter.

    Includes each insurer's share of the state's expenses, to track changes in market leadership.
    """
    return top_insurers_per_state(*read_tables(spark, data_dir, "expenses", "insurers"))


def run_state_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration per state and quarter.

    Returns the median insurer total, the top share, the Herfindahl index and the number of insurers that make up 80%.
    """
    return compute_state_concentration(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )


def run_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each insurer's yearly total against insurers of the same modality.

    Modalities such as dental plans and hospital groups differ in size, so ranks are only meaningful among peers.
    """
    return compute_peer_percentiles(
        *read_tables(spark, data_dir, "expenses", "insurers")
    )


def _compute_state_quarter_totals(
    expenses: DataFrame, insurers: DataFrame
) -> DataFrame:
    enriched = compute_insurer_quarter_totals(expenses).join(
        insurers.filter("state_code IS NOT NULL"), "registry_id"
    )
    return enriched.select(
        *STATE_QUARTER_KEYS, "registry_id", "legal_name", "total_amount"
    )
