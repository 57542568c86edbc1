"""Parse registry ids, validate tax ids and deduplicate registry rows."""

from pyspark.sql import DataFrame

from quarterbook.functions.insurers import registry_id_from_text
from quarterbook.functions.tax_ids import is_valid_tax_id
from quarterbook.functions.text import digits_only
from quarterbook.operators.ordering import first_per_key
from quarterbook.schemas import INSURER_COLUMNS


def with_registry_id(df: DataFrame) -> DataFrame:
    """Add ``registry_id`` (null if it cannot be parsed) and strip non-digits from ``cnpj``."""
    return df.withColumns(
        {"registry_id": registry_id_from_text(), "cnpj": digits_only("cnpj")}
    )


def registry_entries(registry: DataFrame, first_only: bool = False) -> DataFrame:
    """Return current registry rows with a non-null id, keeping only the first per id if ``first_only`` is set.

    Tax ids are validated here, once per entry, so jobs do not have to validate them on every expense line.
    """
    entries = with_registry_id(registry).filter("registry_id IS NOT NULL")
    entries = entries.selectExpr("line_no AS registry_line_no", *INSURER_COLUMNS)
    if first_only:
        entries = first_per_key(entries, ["registry_id"], ["registry_line_no"])
    return entries.withColumn("cnpj_valid", is_valid_tax_id("cnpj"))


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the first row per registry id in each snapshot."""
    entries = (
        with_registry_id(snapshots)
        .filter("registry_id IS NOT NULL")
        .drop("registry_text")
    )
    return first_per_key(entries, ["registry_id", "snapshot_date"], ["entry_id"]).drop(
        "entry_id"
    )
