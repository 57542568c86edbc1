"""Streaming jobs over raw ledger lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.claims import is_claims_line
from quarterbook.functions.money import total
from quarterbook.functions.periods import quarter_end
from quarterbook.operators.joins import lookup_join
from quarterbook.plans.consolidate import (
    consolidate_expenses,
    drop_missing_ids,
    parse_ledger,
)
from quarterbook.schemas import QUARTER
from quarterbook.session import checkpoint, output_folder
from quarterbook.sources.stored import KeyedTable
from quarterbook.sources.tables import stream_table
from quarterbook.streaming.batches import (
    DeduplicatedLedgerTable,
    process_available_now,
    upsert_updates,
)

# A filing is late when it lands more than this many days after its quarter closed.
FILING_DEADLINE_DAYS = 90

_INSURER_QUARTER = ("registry_id", *QUARTER)
_LANDINGS_SCHEMA = """
    landing_date DATE, fiscal_year INT, fiscal_quarter INT, row_count BIGINT, no_id_count BIGINT,
    days_after_close INT, is_late BOOLEAN"""
_FILINGS_SCHEMA = """
    registry_id BIGINT, fiscal_year INT, fiscal_quarter INT, landed_at TIMESTAMP_NTZ, claims_count BIGINT,
    claims_total DECIMAL(28,2)"""
_LATEST_SCHEMA = """
    registry_id BIGINT, fiscal_year INT, fiscal_quarter INT, filing_count BIGINT, claims_count BIGINT,
    claims_total DECIMAL(28,2)"""


def stream_consolidate_expenses(ledger: DataFrame, folder: str) -> DataFrame:
    """Append claims lines to a stored table and return it, dropping duplicates however late they arrive."""
    lines = consolidate_expenses(ledger).select(
        "line_id", "registry_id", "period_label", *QUARTER, "amount"
    )
    table = DeduplicatedLedgerTable(
        ledger.sparkSession, f"{folder}/claims_lines", lines.schema
    )
    process_available_now(lines, table.add, f"{folder}/_progress/claims_lines")
    return table.read()


def daily_landings(ledger: DataFrame) -> DataFrame:
    """Count all rows and rows without a valid id per landing date and quarter. Accepts batch or streaming input."""
    return (
        parse_ledger(ledger)
        .groupBy(F.window("landed_at", "1 day"), *QUARTER)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(registry_id IS NULL) AS no_id_count"),
        )
        .selectExpr(
            "date(window.start) AS landing_date", *QUARTER, "row_count", "no_id_count"
        )
        .withColumn("days_after_close", F.datediff("landing_date", quarter_end()))
        .withColumn("is_late", F.col("days_after_close") > FILING_DEADLINE_DAYS)
    )


def stream_landing_monitor(ledger: DataFrame, folder: str) -> DataFrame:
    """Upsert :func:`daily_landings` into a stored table and return it. The state is one row per day and quarter."""
    table = KeyedTable(
        ledger.sparkSession,
        f"{folder}/daily_landings",
        _LANDINGS_SCHEMA,
        ["landing_date", *QUARTER],
    )
    process_available_now(
        daily_landings(ledger),
        partial(upsert_updates, table),
        f"{folder}/_progress/daily_landings",
        "update",
    )
    return table.read()


def stream_latest_filing_totals(ledger: DataFrame, folder: str) -> DataFrame:
    """Update and return the stored claims totals of the latest filing per insurer and quarter.

    Totals of superseded filings are also retained, because filings can span batches and arrive out of order.
    """
    spark = ledger.sparkSession
    lines = (
        drop_missing_ids(parse_ledger(ledger))
        .withColumn("is_claim", is_claims_line())
        .selectExpr(
            "line_id",
            *_INSURER_QUARTER,
            "landed_at",
            "is_claim",
            "IF(is_claim, amount, NULL) AS amount",
        )
    )
    lines_table = DeduplicatedLedgerTable(spark, f"{folder}/filed_lines", lines.schema)
    filings_table = KeyedTable(
        spark,
        f"{folder}/filing_totals",
        _FILINGS_SCHEMA,
        [*_INSURER_QUARTER, "landed_at"],
    )
    latest_table = KeyedTable(
        spark, f"{folder}/latest_filing_totals", _LATEST_SCHEMA, _INSURER_QUARTER
    )
    agg_exprs = [
        F.expr("sum(claims_count) AS claims_count"),
        total("claims_total").alias("claims_total"),
    ]

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        batch_totals = checkpoint(
            lines_table.add(batch, batch_no)
            .groupBy(*filings_table.keys)
            .agg(
                F.expr("count_if(is_claim) AS claims_count"),
                total().alias("claims_total"),
            )
        )
        filings_table.accumulate(batch_totals, agg_exprs, version=batch_no)
        affected_keys = batch_totals.select(*latest_table.keys).distinct()
        updates = (
            lookup_join(
                filings_table.read(),
                affected_keys,
                latest_table.keys,
                "left_semi",
                spread_by="landed_at",
            )
            .groupBy(*latest_table.keys)
            .agg(
                F.expr("count(*) AS filing_count"),
                F.expr("max_by(claims_count, landed_at) AS claims_count"),
                F.expr("max_by(claims_total, landed_at) AS claims_total"),
            )
        )
        latest_table.upsert(updates, version=batch_no)

    process_available_now(
        lines, process_batch, f"{folder}/_progress/latest_filing_totals"
    )
    return latest_table.read()


def run_stream_consolidate_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the claims from newly arrived ledger lines to a stored table.

    Redelivered lines are deduplicated, however late they arrive. Writes ``claims_lines``.
    """
    folder = output_folder(spark, "stream_consolidate_expenses", output_dir)
    return stream_consolidate_expenses(
        stream_table(spark, data_dir, "ledger_lines"), folder
    )


def run_stream_landing_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming ledger lines by landing date and fiscal quarter.

    This reveals late filings and deliveries without valid ids in time to follow up on them. Writes
    ``daily_landings``.
    """
    folder = output_folder(spark, "stream_landing_monitor", output_dir)
    return stream_landing_monitor(stream_table(spark, data_dir, "ledger_lines"), folder)


def run_stream_latest_filing_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the claims total per insurer and quarter as filings arrive.

    A refiling replaces the earlier totals instead of adding to them. Writes ``latest_filing_totals``.
    """
    folder = output_folder(spark, "stream_latest_filing_totals", output_dir)
    return stream_latest_filing_totals(
        stream_table(spark, data_dir, "ledger_lines"), folder
    )
