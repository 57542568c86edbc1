"""Report stage: total expenses, quarterly mean and volatility per insurer, sorted by descending total."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.money import TOTAL_TYPE, total
from quarterbook.operators.ordering import rank_rows
from quarterbook.plans.consolidate import parse_staged
from quarterbook.plans.enrich import enrich_and_validate
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint, output_folder
from quarterbook.sources.layouts import REPORT_HEADER
from quarterbook.sources.stage_files import write_stage_file
from quarterbook.sources.tables import read_tables

NAME_AND_STATE = ("legal_name", "state_code")
REPORT_KEY = (*NAME_AND_STATE, "cnpj")


def total_by_insurer(enriched: DataFrame) -> DataFrame:
    """Sum amounts by legal name, state and tax ID, without normalizing the grouping keys."""
    return enriched.groupBy(*REPORT_KEY).agg(total().alias("total_amount"))


def quarterly_totals(enriched: DataFrame) -> DataFrame:
    """Sum amounts by legal name, state and quarter. Insurers with the same name and state are combined."""
    return enriched.groupBy(*NAME_AND_STATE, *QUARTER).agg(
        total().alias("quarter_total")
    )


def quarterly_stats(quarter_totals: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of quarterly totals, rounded half-even to cents."""
    return quarter_totals.groupBy(*NAME_AND_STATE).agg(
        F.bround(total("quarter_total") / F.count("*"), 2)
        .cast(TOTAL_TYPE)
        .alias("quarterly_mean"),
        F.bround(F.zeroifnull(F.stddev_samp("quarter_total")), 2).alias(
            "quarterly_stddev"
        ),
    )


def expense_report(enriched: DataFrame) -> DataFrame:
    """Return one row per legal name, state and tax ID, sorted by ``report_rank`` (largest total first).

    The quarterly mean and standard deviation are omitted if the input lacks the quarter columns.
    """
    if set(QUARTER) <= set(enriched.columns):
        subtotals = checkpoint(
            enriched.groupBy(*REPORT_KEY, *QUARTER).agg(total().alias("amount"))
        )
        stats = quarterly_stats(quarterly_totals(subtotals))
        report = total_by_insurer(subtotals).join(stats, list(NAME_AND_STATE), "left")
    else:
        report = total_by_insurer(enriched)
    return rank_rows(report, [F.desc("total_amount"), *REPORT_KEY], "report_rank")


def enriched_quarters(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Pre-aggregate by insurer and quarter before joining the registry, for jobs that only need totals."""
    subtotals = (
        parse_staged(staged)
        .groupBy("registry_id", "legal_name", *QUARTER)
        .agg(total().alias("amount"))
    )
    return enrich_and_validate(subtotals, registry, spread_by=["legal_name", *QUARTER])


def write_report(report: DataFrame, folder: str) -> None:
    """Write the result of :func:`expense_report` as a stage file whose part file names sort in rank order."""
    write_stage_file(report, f"{folder}/report.csv", REPORT_HEADER)


def run_expense_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the report stage: rank the insurers in a staged delivery by total expenses.

    Each total includes the quarterly mean and standard deviation to show spending volatility. Writes
    ``report.csv``.
    """
    report = expense_report(
        enriched_quarters(
            *read_tables(spark, data_dir, "staged_expenses", "registry_rows")
        )
    )
    write_report(report, output_folder(spark, "expense_report", output_dir))
    return report


def run_quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly totals by legal name and state used for the report's mean and standard deviation.

    Use this to find which quarter drives an insurer's volatility.
    """
    return quarterly_totals(
        enriched_quarters(
            *read_tables(spark, data_dir, "staged_expenses", "registry_rows")
        )
    )
