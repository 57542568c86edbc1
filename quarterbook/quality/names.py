"""Detect legal name variants that split one company across several report rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.insurers import NAME_PREFIX
from quarterbook.functions.text import fold_case_and_accents, trimmed
from quarterbook.operators.edit_distance import find_similar_pairs
from quarterbook.operators.joins import lookup_join
from quarterbook.plans.consolidate import first_line_per_name, parse_staged
from quarterbook.plans.enrich import enrich, registry_lookup
from quarterbook.schemas import NOT_AVAILABLE
from quarterbook.sources.tables import read_table, read_tables


def find_conflicting_names(
    enriched: DataFrame, order_by: Sequence[str] = ("line_no", "registry_line_no")
) -> DataFrame:
    """Return tax ids with multiple legal names, using the first by ``order_by`` as the ``canonical_name``.

    ``N/D`` and empty tax ids are excluded because they do not identify a company.
    """
    return (
        enriched.filter(~F.col("cnpj").isin(NOT_AVAILABLE, ""))
        .groupBy("cnpj")
        .agg(
            F.min_by("legal_name", F.struct(*order_by)).alias("canonical_name"),
            F.expr("min(legal_name) <> max(legal_name) AS name_conflict"),
        )
        .filter("name_conflict")
    )


def canonicalize_names(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich the lines and add each tax id's ``canonical_name`` and ``name_conflict`` flag.

    Conflicts are detected on each insurer's first line, so the full dataset is joined to the registry only once.
    """
    entries = registry_lookup(registry)
    conflicts = find_conflicting_names(enrich(first_line_per_name(lines), entries))
    return (
        lookup_join(
            enrich(lines, entries),
            conflicts,
            "cnpj",
            "left",
            spread_by=["line_no", "registry_line_no"],
        )
        .withColumn("canonical_name", F.coalesce("canonical_name", "legal_name"))
        .fillna({"name_conflict": False})
    )


def similar_insurer_names(insurers: DataFrame) -> DataFrame:
    """Return all pairs of normalized names at edit distance 1 or 2, with each name's minimum registry id."""
    names = (
        insurers.filter(~F.col("legal_name").startswith(NAME_PREFIX))
        .withColumn("legal_name", trimmed("legal_name"))
        .groupBy(fold_case_and_accents("legal_name").alias("text"))
        .agg(F.expr("min(registry_id) AS id"))
    )
    return find_similar_pairs(names).selectExpr(
        "text_a AS name_a",
        "text_b AS name_b",
        "edit_distance",
        "id_a AS registry_id_a",
        "id_b AS registry_id_b",
    )


def run_canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the first legal name seen for each tax id to all of its enriched lines.

    Reports group by name, so a company with two spellings would otherwise be split. The row count is preserved.
    """
    staged, registry = read_tables(spark, data_dir, "staged_expenses", "registry_rows")
    lines = canonicalize_names(parse_staged(staged), registry)
    return lines.select(
        "line_no",
        "registry_line_no",
        "cnpj",
        "legal_name",
        "canonical_name",
        "name_conflict",
    )


def run_similar_insurer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of insurer names that differ by one or two characters.

    These are likely duplicates caused by typos, which matching on tax id would miss.
    """
    return similar_insurer_names(read_table(spark, data_dir, "insurers"))
