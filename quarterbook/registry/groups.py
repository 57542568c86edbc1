"""Identify corporate groups. An acquired insurer takes its acquirer's tax id root, and acquisitions are transitive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.totals import insurer_totals
from quarterbook.functions.money import total
from quarterbook.functions.tax_ids import ROOT_LENGTH, is_valid_tax_id
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.joins import lookup_join
from quarterbook.registry.entries import with_registry_id
from quarterbook.session import checkpoint
from quarterbook.sources.tables import read_tables


def corporate_groups(snapshots: DataFrame) -> DataFrame:
    """Assign each insurer the minimum id in its connected component, linking on shared roots of valid tax ids."""
    root = F.when(is_valid_tax_id("cnpj"), F.substring("cnpj", 1, ROOT_LENGTH))
    tax_ids = (
        with_registry_id(snapshots)
        .select("registry_id", "cnpj")
        .dropna(subset="registry_id")
        .distinct()
    )
    insurer_roots = checkpoint(tax_ids.select("registry_id", root.alias("root")))
    # Linking each insurer to the minimum id for its root connects them all without generating every pair.
    hubs = (
        insurer_roots.dropna()
        .groupBy("root")
        .agg(F.expr("min(registry_id) AS hub"), F.expr("max(registry_id) AS last"))
        .filter("hub < last")
    )
    edges = lookup_join(insurer_roots, hubs, "root", "inner", spread_by="registry_id")
    components = connected_components(edges.selectExpr("registry_id AS a", "hub AS b"))
    return (
        insurer_roots.select("registry_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "registry_id"), "registry_id", "left"
        )
        .selectExpr("registry_id", "coalesce(component, registry_id) AS group_id")
    )


def link_corporate_groups(snapshots: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each insurer with its group's id, size and total expenses."""
    members = checkpoint(
        corporate_groups(snapshots).join(
            insurer_totals(expenses), "registry_id", "left"
        )
    )
    groups = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"), total("insurer_total").alias("group_total")
    )
    return lookup_join(
        members.select("registry_id", "group_id"),
        groups,
        "group_id",
        "inner",
        spread_by="registry_id",
    )


def run_link_corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group insurers that belong to the same company and sum each group's expenses.

    Rankings by insurer understate a company that files under several registrations. Returns one row per insurer.
    """
    return link_corporate_groups(
        *read_tables(spark, data_dir, "registry_snapshots", "expenses")
    )
