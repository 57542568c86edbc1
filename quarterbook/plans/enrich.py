"""Enrichment stage: add registry attributes and a tax id validity flag to each consolidated line."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.errors import MissingInputError
from quarterbook.functions.insurers import fill_not_available
from quarterbook.operators.joins import Lookup, ColumnNames
from quarterbook.plans.consolidate import drop_missing_ids, parse_staged
from quarterbook.registry.entries import registry_entries
from quarterbook.schemas import INSURER_COLUMNS, QUARTER
from quarterbook.session import with_observation, output_folder
from quarterbook.sources.files import report_metrics
from quarterbook.sources.layouts import ENRICHED_HEADER
from quarterbook.sources.stage_files import write_stage_file
from quarterbook.sources.tables import read_tables

log = logging.getLogger(__name__)


def registry_lookup(registry: DataFrame, first_only: bool = False) -> Lookup:
    """Build the registry lookup for :func:`enrich`. Duplicate ids fan out the join unless ``first_only`` is set."""
    entries = registry_entries(registry, first_only).withColumnRenamed(
        "legal_name", "registered_name"
    )
    lookup = Lookup(entries, "registry_id")
    if not lookup.measured["rows"]:
        log.warning(
            "The registry has no usable entry, so every insurer gets N/D attributes."
        )
    return lookup


def enrich(
    lines: DataFrame, registry: Lookup, spread_by: ColumnNames | None = "line_no"
) -> DataFrame:
    """Left join registry attributes and ``cnpj_valid`` onto the lines, dropping lines without an id.

    Closed insurers are no longer in the registry, but their expenses still count, so unmatched lines are kept
    with their original name and ``N/D`` attributes. Lines with an invalid tax id are flagged, not dropped.
    ``spread_by`` names columns whose values vary across the lines of one insurer.
    """
    return (
        registry.join_to(
            drop_missing_ids(lines).drop("cnpj"), "left", spread_by=spread_by
        )
        .withColumns(
            {
                column: fill_not_available(column)
                for column in ("cnpj", "modality", "state_code")
            }
        )
        .withColumn("legal_name", F.coalesce("registered_name", "legal_name"))
        .fillna({"cnpj_valid": False})
        .drop("registered_name")
    )


def enrich_and_validate(
    lines: DataFrame,
    registry: DataFrame,
    first_only: bool = False,
    spread_by: ColumnNames = "line_no",
) -> DataFrame:
    """Apply :func:`enrich` using raw registry rows and replace null amounts with 0."""
    return enrich(lines, registry_lookup(registry, first_only), spread_by).withColumn(
        "amount", F.zeroifnull("amount")
    )


def require_registry(registry: DataFrame) -> DataFrame:
    """Raise on an empty registry, which indicates a failed download, instead of marking every line ``N/D``."""
    if registry.isEmpty():
        raise MissingInputError(
            "The registry of insurers is empty, so no line can be enriched."
        )
    return registry


def write_enriched(lines: DataFrame, enriched: DataFrame, folder: str) -> dict:
    """Write the enriched stage file and return the counts of usable, enriched, and invalid or unmatched lines."""
    observed_lines, observation = with_observation(
        enriched,
        enriched_lines=F.count("*"),
        invalid_or_unmatched_lines=F.expr("count_if(NOT cnpj_valid)"),
    )
    write_stage_file(observed_lines, f"{folder}/enriched.csv", ENRICHED_HEADER)
    return {"usable_lines": drop_missing_ids(lines).count(), **observation.get}


def run_enrich_and_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_only: bool = False,
) -> DataFrame:
    """Run the enrichment stage: add the insurer's name, tax id, business type and state to each staged line.

    Ledgers identify insurers by id only. Returns one row per line and matching registry row, or one row per line
    if ``first_only`` is set. Writes ``enriched.csv`` and reports row counts.
    """
    folder = output_folder(spark, "enrich_and_validate", output_dir)
    staged, registry = read_tables(spark, data_dir, "staged_expenses", "registry_rows")
    lines = parse_staged(staged)
    enriched = enrich_and_validate(lines, require_registry(registry), first_only)
    report_metrics(spark, folder, **write_enriched(lines, enriched, folder))
    return enriched.select(
        "line_no",
        "registry_line_no",
        *INSURER_COLUMNS,
        "period_label",
        *QUARTER,
        "amount",
        "cnpj_valid",
    )
