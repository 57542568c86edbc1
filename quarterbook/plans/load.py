"""Load stage: write consolidated lines to the star schema.

Parquet has no multi-table transactions, so loads insert insurers first and then overwrite whole quarter partitions
of the fact table. This preserves referential integrity and keeps reruns idempotent after a failure at any point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.insurers import clean_state_code
from quarterbook.functions.money import total
from quarterbook.functions.periods import is_in_periods
from quarterbook.operators.columns import require_columns, union_all
from quarterbook.operators.joins import Lookup, lookup_join
from quarterbook.operators.ordering import first_per_key
from quarterbook.operators.quarters import latest_periods, period_keys
from quarterbook.plans.consolidate import (
    drop_missing_ids,
    first_line_per_name,
    parse_staged,
)
from quarterbook.plans.enrich import enrich, registry_lookup
from quarterbook.quality.constraints import mark_orphans, warehouse_size_violations
from quarterbook.schemas import INSURER_ATTRIBUTES, INSURER_COLUMNS, QUARTER
from quarterbook.session import checkpoint, materialize, output_folder
from quarterbook.sources.files import list_names, report_metrics
from quarterbook.sources.stored import set_aside, write_and_read_back
from quarterbook.sources.tables import read_table, read_tables, seed_warehouse
from quarterbook.sources.warehouse import Warehouse, build_expense_fact


def build_insurer_dimension(
    enriched: DataFrame, order: Sequence[str] = ("line_no", "registry_line_no")
) -> DataFrame:
    """Return one row per registry id, with the attributes of its first enriched row and a cleaned state code.

    The dimension is derived from the lines, so it includes unregistered insurers and excludes those that never filed.
    """
    require_columns(enriched, ["registry_id"], "enriched input")
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in INSURER_ATTRIBUTES
        if name not in enriched.columns
    }
    deduplicated = first_per_key(
        enriched.withColumns(missing_columns).select(*INSURER_COLUMNS, *order),
        ["registry_id"],
        order,
    )
    return deduplicated.select(*INSURER_COLUMNS).withColumn(
        "state_code", clean_state_code()
    )


def build_staged_insurer_dimension(lines: DataFrame, registry: Lookup) -> DataFrame:
    """Build the dimension from staged lines, joining only the first line per id and name to the registry."""
    return build_insurer_dimension(enrich(first_line_per_name(lines), registry))


def load_star_schema(
    warehouse: Warehouse,
    insurers: DataFrame,
    lines: DataFrame,
    line_key: Sequence[str] = ("line_no",),
) -> dict:
    """Insert new ``insurers``, overwrite the quarter partitions present in ``lines``, and return row counts.

    ``lines`` is not enriched, so duplicate registry ids cannot fan out the fact table. Values that exceed the
    declared column sizes are recorded in the ``size_violations`` table and loaded without truncation.
    """
    insurers = checkpoint(insurers)
    fact = build_expense_fact(lines, line_key)
    oversized_count = set_aside(
        warehouse_size_violations(insurers, fact), f"{warehouse.path}/size_violations"
    )
    added_count = warehouse.add_insurers(insurers)
    warehouse.require_known_insurers(fact)
    loaded_count = warehouse.expenses.replace_quarters(fact)
    return {
        "insurers_added": added_count,
        "lines_loaded": loaded_count,
        "oversized_values": oversized_count,
    }


def load_staged(staged: DataFrame, registry: DataFrame, folder: str) -> Warehouse:
    """Load a staged batch into the warehouse in ``folder``, quarantining lines without an id.

    The batch is scanned and parsed once, then materialized so that later steps read only the columns they need.
    """
    spark = staged.sparkSession
    warehouse = Warehouse(spark, folder)
    lookup = registry_lookup(registry, first_only=True)
    # Only quarantined lines need the raw amount text.
    lines = materialize(
        parse_staged(staged).withColumn(
            "amount_text", F.expr("nvl2(registry_id, NULL, amount_text)")
        )
    )
    missing_id_count = set_aside(
        lines.filter("registry_id IS NULL").select(*staged.columns),
        f"{folder}/quarantine/staged",
    )
    metrics = load_star_schema(
        warehouse,
        build_staged_insurer_dimension(lines, lookup),
        drop_missing_ids(lines),
    )
    report_metrics(
        spark,
        folder,
        **metrics,
        lines_without_id=missing_id_count,
        registry_entries=lookup.measured["rows"],
    )
    return warehouse


def append_new_quarters(staged: DataFrame, folder: str) -> DataFrame:
    """Append staged lines for quarters missing from the fact table, and count each quarter's lines by outcome.

    Lines without a known insurer are quarantined. Each new quarter partition is committed atomically, so a
    partially loaded quarter is never mistaken for a complete one.
    """
    spark = staged.sparkSession
    warehouse = Warehouse(spark, folder)
    is_loaded = is_in_periods(period_keys(warehouse.expenses.read()))
    lacks_insurer = F.expr("registry_id IS NULL OR is_orphan")
    lines = mark_orphans(
        parse_staged(staged), warehouse.insurers.read(), "line_no"
    ).withColumn(
        "outcome",
        F.when(is_loaded, "skipped")
        .when(lacks_insurer, "rejected")
        .otherwise("appended"),
    )

    reason = F.expr(
        "IF(registry_id IS NULL, 'missing_id', 'unknown_insurer') AS reason"
    )
    rejected_lines = lines.filter("outcome = 'rejected'").select(
        *staged.columns, reason
    )
    rejected_count = set_aside(rejected_lines, _new_quarantine_path(spark, folder))
    appended_count = warehouse.expenses.replace_quarters(
        build_expense_fact(lines.filter("outcome = 'appended'"))
    )
    report_metrics(
        spark, folder, lines_appended=appended_count, lines_rejected=rejected_count
    )

    outcomes = ("skipped", "rejected", "appended")
    stored_lines = warehouse.expenses.read().selectExpr(
        *QUARTER, "'stored' AS outcome", "amount"
    )
    return (
        union_all(lines.select(*QUARTER, "outcome"), stored_lines)
        .groupBy(*QUARTER)
        .agg(
            *(
                F.expr(f"count_if(outcome = '{outcome}') AS {outcome}_count")
                for outcome in outcomes
            ),
            F.expr("count_if(outcome = 'stored') AS line_count"),
            total().alias("total_amount"),
        )
    )


def stored_quarter_totals(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Return the fact table's line count and total amount per id and quarter, with the given insurer attributes."""
    return (
        warehouse.expenses.read()
        .groupBy("registry_id", *QUARTER)
        .agg(F.expr("count(*) AS line_count"), total().alias("total_amount"))
        .join(warehouse.insurers.read(), "registry_id", "left")
        .select("registry_id", *QUARTER, *attributes, "line_count", "total_amount")
    )


def run_build_insurer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the candidate insurer dimension rows for the staged lines.

    This is a dry run: nothing is written, so the cleaned attributes can be checked before they are stored permanently.
    """
    staged, registry = read_tables(spark, data_dir, "staged_expenses", "registry_rows")
    return build_staged_insurer_dimension(
        parse_staged(staged), registry_lookup(registry, first_only=True)
    )


def run_load_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the load stage: build the insurer dimension and the expense fact table from a staged batch.

    Returns the stored fact rows joined to the dimension. Writes ``warehouse``, which all reports can then read, and
    ``quarantine/staged``.
    """
    folder = output_folder(spark, "load_star_schema", output_dir)
    warehouse = load_staged(
        *read_tables(spark, data_dir, "staged_expenses", "registry_rows"), folder
    )
    fact = warehouse.expenses.read().select(
        "line_no", "expense_id", "registry_id", "period_label", *QUARTER, "amount"
    )
    return lookup_join(
        fact, warehouse.insurers.read(), "registry_id", "inner", spread_by="line_no"
    )


def run_refresh_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh an existing warehouse from a staged batch that may restate quarters.

    Each quarter in the batch overwrites its stored partition, and existing insurers keep their attributes. The first
    run seeds ``warehouse`` from the input tables. Returns the warehouse totals per insurer and quarter.
    """
    folder = output_folder(spark, "refresh_warehouse", output_dir)
    seed_warehouse(spark, data_dir, folder)
    warehouse = load_staged(
        *read_tables(spark, data_dir, "staged_expenses", "registry_rows"), folder
    )
    return stored_quarter_totals(warehouse, "legal_name", "state_code")


def run_append_new_quarters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the quarters of a staged batch that are not yet in the warehouse.

    An append-only alternative to ``refresh_warehouse`` that never modifies stored rows or adds insurers. Lines
    without a known insurer are written to ``quarantine/rejected``. Returns row counts per quarter.
    """
    folder = output_folder(spark, "append_new_quarters", output_dir)
    seed_warehouse(spark, data_dir, folder)
    return append_new_quarters(read_table(spark, data_dir, "staged_expenses"), folder)


def run_keep_latest_quarters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, quarters: int = 3
) -> DataFrame:
    """Copy the latest quarters of the fact table to a small table for day-to-day analysis.

    Each run fully overwrites ``working_set``, so it holds a rolling window of quarters.
    """
    lines = read_table(spark, data_dir, "expenses").select(
        "expense_id", "registry_id", *QUARTER, "amount"
    )
    folder = output_folder(spark, "keep_latest_quarters", output_dir)
    return write_and_read_back(
        latest_periods(lines, quarters), f"{folder}/working_set", partition_by=QUARTER
    )


def _new_quarantine_path(spark: SparkSession, folder: str) -> str:
    """Return a per-run path for rejected lines, since later runs skip their quarters and would not reproduce them."""
    previous_runs = list_names(spark, f"{folder}/quarantine/rejected")
    return f"{folder}/quarantine/rejected/run={len(previous_runs) + 1}"
