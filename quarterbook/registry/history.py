"""Registry change history. Windows are partitioned by insurer, with at most one row per snapshot."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quarterbook.functions.periods import quarter_end
from quarterbook.operators.joins import lookup_join
from quarterbook.registry.entries import deduplicate_snapshots
from quarterbook.schemas import INSURER_ATTRIBUTES, QUARTER
from quarterbook.session import output_folder
from quarterbook.sources.stored import write_and_read_back
from quarterbook.sources.tables import read_table, read_tables


def registry_changes(snapshots: DataFrame) -> DataFrame:
    """Diff consecutive snapshots, labelling each change ``added``, ``removed`` or with the attribute's name."""
    fields = "applies, changed_on, change_kind, old_value, new_value"
    change_exprs = [
        "previous_edition IS NOT NULL AND earlier IS NULL, snapshot_date, 'added', NULL, NULL",
        "NOT next_listing <=> next_edition, next_edition, 'removed', NULL, NULL",
        *(
            f"earlier IS NOT NULL AND NOT earlier.{name} <=> {name}, snapshot_date, '{name}', earlier.{name}, {name}"
            for name in INSURER_ATTRIBUTES
        ),
    ]
    return (
        _with_previous_entry(snapshots)
        .withColumn("next_listing", F.lead("snapshot_date").over(_snapshot_window()))
        .selectExpr(
            "registry_id",
            f"stack({len(change_exprs)}, {', '.join(change_exprs)}) AS ({fields})",
        )
        .filter("applies")
        .selectExpr(
            "registry_id",
            "changed_on AS snapshot_date",
            "change_kind",
            "old_value",
            "new_value",
        )
    )


def registry_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension: one row per insurer and run of consecutive snapshots with equal attributes."""
    is_new_version = ~F.col("earlier").eqNullSafe(F.struct(*INSURER_ATTRIBUTES))
    return (
        _with_previous_entry(snapshots)
        .withColumn(
            "version_no",
            F.count_if(is_new_version).over(_snapshot_window()).cast("int"),
        )
        .groupBy("registry_id", "version_no", *INSURER_ATTRIBUTES)
        .agg(
            F.expr("min(snapshot_date) AS valid_from"),
            F.expr("max_by(next_edition, snapshot_date) AS valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def enrich_as_of_quarter(expenses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each line to its insurer's latest registry entry on or before the end of the line's quarter.

    Each entry is valid until the insurer's next one, so a line matches at most one entry and needs no ranking.
    Entries superseded within the same quarter can never match and are filtered out before the join.
    """
    entries = (
        deduplicate_snapshots(snapshots)
        .withColumn("replaced_on", F.lead("snapshot_date").over(_snapshot_window()))
        .filter("NOT trunc(replaced_on, 'quarter') <=> trunc(snapshot_date, 'quarter')")
        .drop("modality")
    )
    is_effective = F.expr(
        "snapshot_date <= closed_on AND (replaced_on IS NULL OR closed_on < replaced_on)"
    )
    lines = expenses.withColumn("closed_on", quarter_end())
    joined = lookup_join(
        lines,
        entries,
        "registry_id",
        "left",
        spread_by="expense_id",
        condition=is_effective,
    )
    return joined.drop("closed_on", "replaced_on")


def run_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's changes between consecutive registry snapshots.

    The registry is published as full snapshots; this gives downstream systems just the deltas, with old and new values.
    """
    return registry_changes(read_table(spark, data_dir, "registry_snapshots"))


def run_registry_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an insurer history table with validity dates from the registry snapshots.

    Supports point-in-time lookups of an insurer's name or location. Writes ``insurer_history``.
    """
    versions = registry_versions(read_table(spark, data_dir, "registry_snapshots"))
    return write_and_read_back(
        versions,
        f"{output_folder(spark, 'registry_versions', output_dir)}/insurer_history",
    )


def run_enrich_as_of_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored expense line with its insurer's attributes as of the quarter end.

    Closed insurers and former names are missing from the current registry but remain in earlier snapshots.
    """
    expenses, snapshots = read_tables(spark, data_dir, "expenses", "registry_snapshots")
    return enrich_as_of_quarter(
        expenses.select("expense_id", "registry_id", *QUARTER, "amount"), snapshots
    )


def _snapshot_window() -> WindowSpec:
    return Window.partitionBy("registry_id").orderBy("snapshot_date")


def _with_previous_entry(snapshots: DataFrame) -> DataFrame:
    """Add the adjacent snapshot dates and ``earlier``, the insurer's attributes in the previous snapshot, if any."""
    # There is one element per distinct date, so the collected array stays small.
    snapshot_dates = (
        snapshots.selectExpr("sort_array(collect_set(snapshot_date)) AS days")
        .selectExpr(
            "inline(transform(days, (day, place) -> struct(day, get(days, place - 1), get(days, place + 1))))"
        )
        .toDF("snapshot_date", "previous_edition", "next_edition")
    )
    was_listed = F.lag("snapshot_date").over(_snapshot_window()) == F.col(
        "previous_edition"
    )
    return (
        deduplicate_snapshots(snapshots)
        .join(F.broadcast(snapshot_dates), "snapshot_date")
        .withColumn(
            "earlier",
            F.when(
                was_listed,
                F.lag(F.struct(*INSURER_ATTRIBUTES)).over(_snapshot_window()),
            ),
        )
    )
