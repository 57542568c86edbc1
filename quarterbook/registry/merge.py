"""Upsert the current registry into the stored insurer dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.insurers import (
    clean_state_code,
    registry_id_from_text,
    placeholder_name,
)
from quarterbook.registry.entries import registry_entries
from quarterbook.schemas import INSURER_ATTRIBUTES, NOT_AVAILABLE
from quarterbook.session import checkpoint_observed, output_folder
from quarterbook.sources.files import report_metrics
from quarterbook.sources.stored import set_aside
from quarterbook.sources.tables import read_table, seed_dimension
from quarterbook.sources.warehouse import Warehouse, require_unique_ids

MERGE_ACTIONS = ("inserted", "updated", "unchanged", "retained")


def merge_registry(insurers: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the merged dimension with each row's ``merge_action`` and source ``registry_line_no``.

    Uses the first registry row per id. Nulls never overwrite values, and insurers not in the registry are retained.
    """
    target = insurers.select(
        "registry_id", F.struct(*INSURER_ATTRIBUTES).alias("stored")
    )
    source = registry_entries(registry, first_only=True).withColumn(
        "state_code", clean_state_code()
    )
    is_new = F.col("stored").isNull()
    defaults = {
        "cnpj": NOT_AVAILABLE,
        "legal_name": placeholder_name(),
        "modality": NOT_AVAILABLE,
        "state_code": None,
    }
    merged = {
        name: F.coalesce(name, f"stored.{name}", F.when(is_new, value))
        for name, value in defaults.items()
    }
    action = (
        F.when(is_new, "inserted")
        .when(F.col("registry_line_no").isNull(), "retained")
        .when(F.struct(*INSURER_ATTRIBUTES) == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    return (
        target.join(source, "registry_id", "full")
        .withColumns(merged)
        .select(
            "registry_id",
            *INSURER_ATTRIBUTES,
            action.alias("merge_action"),
            "registry_line_no",
        )
    )


def upsert_insurers(registry: DataFrame, folder: str) -> DataFrame:
    """Merge the registry into the warehouse in ``folder`` and return the stored dimension with its merge actions.

    Only changed rows are written, in a single commit, so an interrupted run leaves the previous version readable.
    """
    dimension = Warehouse(registry.sparkSession, folder).insurers
    merged, counts = checkpoint_observed(
        merge_registry(dimension.read(), registry),
        **{
            action: F.expr(f"count_if(merge_action = '{action}')")
            for action in MERGE_ACTIONS
        },
    )
    require_unique_ids(merged)
    rejected = registry.join(
        merged.selectExpr("registry_line_no AS line_no"), "line_no", "left_anti"
    )
    reason = F.when(registry_id_from_text().isNull(), "missing_id").otherwise(
        "repeated_id"
    )
    rejected_count = set_aside(
        rejected.withColumn("reason", reason), f"{folder}/quarantine/registry_rows"
    )
    if counts["inserted"] or counts["updated"]:
        dimension.upsert(merged.filter("merge_action IN ('inserted', 'updated')"))
    report_metrics(
        registry.sparkSession, folder, **counts, rows_set_aside=rejected_count
    )
    return dimension.read().join(
        merged.select("registry_id", "merge_action"), "registry_id"
    )


def run_upsert_insurers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update existing insurers and insert new ones from the current registry.

    Loads never update an existing insurer, so attributes go stale without this job. Writes ``warehouse`` and
    ``quarantine/registry_rows``, and returns each insurer with its merge action.
    """
    folder = output_folder(spark, "upsert_insurers", output_dir)
    seed_dimension(spark, data_dir, folder)
    return upsert_insurers(read_table(spark, data_dir, "registry_rows"), folder)
