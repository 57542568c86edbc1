"""Dashboard aggregates that are updated incrementally as lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.totals import compute_global_totals, insurer_totals
from quarterbook.functions.money import total
from quarterbook.operators.ordering import top_k
from quarterbook.plans.consolidate import parse_staged
from quarterbook.plans.enrich import enrich, registry_lookup
from quarterbook.schemas import QUARTER
from quarterbook.session import output_folder
from quarterbook.sources.stored import KeyedTable
from quarterbook.sources.tables import read_table, read_tables, stream_table
from quarterbook.streaming.batches import (
    process_available_now,
    input_generation,
    upsert_updates,
)

_STATE_TOTALS_SCHEMA = """
    state_code STRING, fiscal_year INT, fiscal_quarter INT, line_count BIGINT, total_amount DECIMAL(28,2),
    invalid_cnpj_count BIGINT"""
_INSURER_TOTALS_SCHEMA = (
    "registry_id BIGINT, insurer_total DECIMAL(28,2), amount_count BIGINT"
)
_OVERVIEW_SCHEMA = """
    top_rank INT, registry_id BIGINT, legal_name STRING, insurer_total DECIMAL(28,2), total_amount DECIMAL(28,2),
    mean_amount DOUBLE"""


def stream_state_totals(
    staged: DataFrame, registry: DataFrame, folder: str
) -> DataFrame:
    """Update and return the stored table of totals per state and quarter.

    Each batch is pre-aggregated per insurer before the registry join, so large insurers do not skew the join.
    """
    table = KeyedTable(
        staged.sparkSession,
        f"{folder}/state_totals",
        _STATE_TOTALS_SCHEMA,
        ["state_code", *QUARTER],
    )
    registry_entries = registry_lookup(registry, first_only=True)
    agg_exprs = [
        F.expr("sum(line_count) AS line_count"),
        total("total_amount").alias("total_amount"),
        F.expr("sum(invalid_cnpj_count) AS invalid_cnpj_count"),
    ]
    group_keys = ["registry_id", "legal_name", *QUARTER]

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        batch_totals = batch.groupBy(*group_keys).agg(
            F.expr("count(*) AS line_count"), total().alias("total_amount")
        )
        enriched = enrich(batch_totals, registry_entries, spread_by=group_keys)
        increments = enriched.withColumn(
            "invalid_cnpj_count", F.expr("IF(cnpj_valid, 0, line_count)")
        )
        table.accumulate(increments, agg_exprs, version=batch_no)

    process_available_now(
        parse_staged(staged).select(*group_keys, "amount"),
        process_batch,
        f"{folder}/_progress/state_totals",
    )
    return table.read()


def stream_top_insurers(
    expenses: DataFrame,
    insurers: DataFrame,
    folder: str,
    k: int = 5,
    generation: int = 0,
) -> DataFrame:
    """Publish the global totals and the top ``k`` insurers after each batch, and return the latest result.

    Reversals can lower a total, so the streaming state holds every insurer's total, not just the top ``k``. Each
    ``generation`` of the input is aggregated from scratch.
    """
    spark = expenses.sparkSession
    totals = KeyedTable(
        spark,
        f"{folder}/insurer_totals/{generation}",
        _INSURER_TOTALS_SCHEMA,
        ["registry_id"],
    )
    overview = KeyedTable(spark, f"{folder}/overview", _OVERVIEW_SCHEMA, ["top_rank"])

    def process_batch(updates: DataFrame, batch_no: int) -> None:
        upsert_updates(totals, updates, batch_no)
        current_totals = totals.read()
        matched = current_totals.join(insurers, "registry_id").withColumn(
            "insurer_total", F.zeroifnull("insurer_total")
        )
        top_insurers = top_k(
            matched, k, [F.desc("insurer_total"), "registry_id"], "top_rank"
        )
        global_totals = (
            compute_global_totals(current_totals)
            .select(F.struct("total_amount", "mean_amount"))
            .scalar()
        )
        overview.replace(
            top_insurers.withColumn("overall", global_totals).select("*", "overall.*")
        )

    process_available_now(
        insurer_totals(expenses),
        process_batch,
        f"{folder}/_progress/overview/{generation}",
        "update",
    )
    return overview.read()


def run_stream_state_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add newly staged lines to the stored totals per state and quarter.

    This keeps the regional view up to date between loads. Writes ``state_totals``.
    """
    folder = output_folder(spark, "stream_state_totals", output_dir)
    registry = read_table(spark, data_dir, "registry_rows")
    return stream_state_totals(
        stream_table(spark, data_dir, "staged_expenses"), registry, folder
    )


def run_stream_top_insurers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the global totals and the top five insurers from newly loaded lines.

    This keeps the dashboard up to date without a full scan of the fact table. Publishes ``overview`` after each
    batch. The fact table is fully rescanned only after a load has replaced quarters.
    """
    folder = output_folder(spark, "stream_top_insurers", output_dir)
    expenses, insurers = read_tables(spark, data_dir, "expenses", "insurers")
    generation = input_generation(expenses, f"{folder}/_progress/overview_input")
    return stream_top_insurers(
        stream_table(spark, data_dir, "expenses"),
        insurers,
        folder,
        generation=generation,
    )
