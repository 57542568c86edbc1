"""Transform raw ledger lines into the consolidated claims expenses table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.claims import is_claims_line
from quarterbook.functions.insurers import (
    registry_id_from_name,
    registry_id_from_text,
    placeholder_name,
)
from quarterbook.functions.money import brazilian_amount, plain_amount
from quarterbook.schemas import NOT_AVAILABLE, QUARTER
from quarterbook.session import with_observation, output_folder
from quarterbook.sources.files import report_metrics
from quarterbook.sources.layouts import CONSOLIDATED_HEADER
from quarterbook.sources.stage_files import write_stage_file
from quarterbook.sources.tables import read_table


def parse_ledger(ledger: DataFrame) -> DataFrame:
    """Add ``registry_id`` and ``amount`` to raw ledger lines. Unparseable values become null."""
    return ledger.withColumns(
        {
            "registry_id": registry_id_from_text(),
            "amount": brazilian_amount("balance_text"),
        }
    )


def parse_staged(staged: DataFrame) -> DataFrame:
    """Add ``registry_id`` and ``amount`` to the lines of a consolidated stage file. Unparseable values become null."""
    return staged.withColumns(
        {"registry_id": registry_id_from_name(), "amount": plain_amount("amount_text")}
    )


def first_line_per_name(lines: DataFrame) -> DataFrame:
    """Return the minimum ``line_no`` per registry id and staged name. Later lines add no insurer information."""
    return lines.groupBy("registry_id", "legal_name").agg(
        F.min("line_no").alias("line_no")
    )


def drop_missing_ids(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``registry_id``, which cannot be attributed to an insurer."""
    return lines.filter("registry_id IS NOT NULL")


def drop_zero_amounts(lines: DataFrame) -> DataFrame:
    """Drop lines with a zero amount. Negative amounts (reversals) and nulls are kept."""
    return lines.filter("NOT amount <=> 0")


def with_placeholders(lines: DataFrame) -> DataFrame:
    """Add ``cnpj`` and ``legal_name`` placeholders for use until enrichment, since ledgers have neither column."""
    return lines.withColumns(
        {"cnpj": F.lit(NOT_AVAILABLE), "legal_name": placeholder_name()}
    )


def consolidate_expenses(ledger: DataFrame, drop_zeros: bool = False) -> DataFrame:
    """Filter to claims lines and replace their raw fields with id, placeholder name and amount, without a shuffle.

    Accounts at every hierarchy level are kept and balances are used as filed, so totals include parent accounts
    and are year-to-date. See :mod:`quarterbook.accounts` for the jobs that correct for both.
    """
    lines = with_placeholders(parse_ledger(ledger.filter(is_claims_line())))
    lines = lines.drop(
        "registry_text",
        "account_code",
        "description",
        "balance_text",
        "has_description",
    )
    return drop_zero_amounts(lines) if drop_zeros else lines


def write_consolidated(lines: DataFrame, folder: str, drop_zeros: bool = False) -> dict:
    """Write the consolidated stage file and return the total and zero-amount line counts, taken before filtering."""
    observed_lines, observation = with_observation(
        lines, lines=F.count("*"), zero_lines=F.expr("count_if(amount = 0)")
    )
    output_lines = drop_zero_amounts(observed_lines) if drop_zeros else observed_lines
    write_stage_file(output_lines, f"{folder}/consolidated.csv", CONSOLIDATED_HEADER)
    return observation.get


def run_consolidate_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_zeros: bool = False,
) -> DataFrame:
    """Filter the raw ledger to claims expenses and parse their ids and amounts.

    Use this job when the ledgers are already unpacked; ``extract_latest_claims`` starts from archives. Writes
    ``consolidated.csv`` and reports the total and zero-amount line counts.
    """
    folder = output_folder(spark, "consolidate_expenses", output_dir)
    ledger = read_table(spark, data_dir, "ledger_lines")
    lines = consolidate_expenses(ledger)
    report_metrics(spark, folder, **write_consolidated(lines, folder, drop_zeros))
    output_lines = drop_zero_amounts(lines) if drop_zeros else lines
    return output_lines.select(
        "line_id",
        "registry_id",
        "cnpj",
        "legal_name",
        "period_label",
        *QUARTER,
        "amount",
    )
