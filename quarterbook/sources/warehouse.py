"""Storage for the star schema: one insurer dimension table and one expense fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quarterbook.errors import IntegrityError
from quarterbook.functions.periods import period_key
from quarterbook.schemas import TABLE_SCHEMAS
from quarterbook.session import checkpoint_observed
from quarterbook.sources.stored import KeyedTable, QuarterTable

WAREHOUSE_FOLDER = "warehouse"

# line_no and archive_id are lineage columns that identify a row's staged line or download, where applicable.
FACT_SCHEMA = """
    expense_id STRING, registry_id BIGINT, period_label STRING, fiscal_year INT, fiscal_quarter INT,
    amount DECIMAL(18,2), loaded_at TIMESTAMP_NTZ, line_no BIGINT, archive_id BIGINT"""


class Warehouse:
    """The dimension and fact tables in the ``warehouse`` subfolder of an output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/{WAREHOUSE_FOLDER}"
        self.insurers = KeyedTable(
            spark, f"{self.path}/insurers", TABLE_SCHEMAS["insurers"], ["registry_id"]
        )
        self.expenses = QuarterTable(spark, f"{self.path}/expenses", FACT_SCHEMA)

    def add_insurers(self, candidates: DataFrame) -> int:
        """Insert the candidates with a new id and return the inserted row count. Existing insurers are not updated."""
        unmatched = candidates.join(
            self.insurers.read().select("registry_id"), "registry_id", "left_anti"
        )
        new_insurers, metrics = checkpoint_observed(unmatched, rows=F.count("*"))
        if metrics["rows"]:
            require_unique_ids(new_insurers)
            self.insurers.upsert(new_insurers)
        return metrics["rows"]

    def require_known_insurers(self, lines: DataFrame) -> None:
        """Raise ``IntegrityError`` if a non-null registry id in ``lines`` is missing from the dimension."""
        orphan = find_unmatched_ids(lines, self.insurers.read()).first()
        if orphan:
            raise IntegrityError(
                f"Insurer {orphan.registry_id} has expense lines but no row in the dimension."
            )


def find_unmatched_ids(lines: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return the distinct non-null registry ids in ``lines`` that are missing from the dimension."""
    ids = lines.select("registry_id").dropna().distinct()
    # Use an outer join, because Spark would push an anti-join below the distinct and shuffle every line by its id.
    joined = ids.join(
        insurers.selectExpr("registry_id", "true AS is_known"), "registry_id", "left"
    )
    return joined.filter("is_known IS NULL").select("registry_id")


def require_unique_ids(insurers: DataFrame) -> None:
    """Raise ``IntegrityError`` if a registry id is null or duplicated."""
    violation = (
        insurers.groupBy("registry_id")
        .count()
        .filter("count > 1 OR registry_id IS NULL")
        .first()
    )
    if violation:
        raise IntegrityError(
            f"The dimension has {violation['count']} row(s) with the registry id {violation.registry_id}."
        )


def build_expense_fact(
    lines: DataFrame, key_columns: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Add a load timestamp and a surrogate key built from each line's quarter and ``key_columns``.

    The key needs no counter or shuffle and is deterministic, so a reloaded line gets the same key.
    """
    key = F.concat_ws(
        "-", period_key(), *(format_key_part(lines, column) for column in key_columns)
    )
    loaded_at = F.expr("convert_timezone('UTC', localtimestamp())")
    return lines.withColumns({"expense_id": key, "loaded_at": loaded_at})


def format_key_part(df: DataFrame, column: str) -> Column:
    """Zero-pad non-negative integers so that the lexicographic order of keys matches their numeric order."""
    if not isinstance(df.schema[column].dataType, IntegralType):
        return F.col(column)
    return F.expr(
        f"IF(`{column}` < 0, string(`{column}`), lpad(string(`{column}`), 19, '0'))"
    )
