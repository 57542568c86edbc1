"""Validate tax ids and measure the expense amounts affected by invalid ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.functions.money import safe_ratio, total
from quarterbook.functions.tax_ids import VALID, tax_id_validation_status
from quarterbook.functions.text import digits_only
from quarterbook.plans.consolidate import parse_staged
from quarterbook.registry.entries import registry_entries
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table, read_tables


def validate_tax_ids(df: DataFrame, column: str = "cnpj") -> DataFrame:
    """Add ``cnpj_digits``, ``cnpj_valid`` and the validation status ``finding``, without dropping any rows."""
    validated = df.withColumn("cnpj_digits", digits_only(column)).withColumn(
        "finding", tax_id_validation_status("cnpj_digits")
    )
    return validated.select(
        *df.columns,
        "cnpj_digits",
        (F.col("finding") == VALID).alias("cnpj_valid"),
        "finding"
    )


def tax_id_exposure(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate lines by quarter and tax id status: ``no_id``, ``unregistered``, ``invalid_cnpj`` or ``valid``."""
    status_sql = """CASE WHEN registry_id IS NULL THEN 'no_id' WHEN cnpj_valid IS NULL THEN 'unregistered'
                       WHEN cnpj_valid THEN 'valid' ELSE 'invalid_cnpj' END AS standing"""
    quarter_total = F.sum("total_amount").over(Window.partitionBy(*QUARTER))
    return (
        lines.groupBy("registry_id", *QUARTER)
        .agg(F.expr("count(*) AS lines"), F.expr("sum(amount) AS amount"))
        .join(registry_entries(registry, first_only=True), "registry_id", "left")
        .groupBy(*QUARTER, F.expr(status_sql))
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count(registry_id) AS insurer_count"),
            total().alias("total_amount"),
        )
        .withColumn("amount_share", safe_ratio(F.col("total_amount"), quarter_total))
    )


def run_validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tax id check digits in every row of every registry snapshot.

    ``finding`` reports the first failed check, which distinguishes a typo from a missing value.
    """
    return validate_tax_ids(
        read_table(spark, data_dir, "registry_snapshots").select("entry_id", "cnpj")
    ).drop("cnpj")


def run_tax_id_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the financial impact of registry data quality issues.

    For each staged quarter, returns the share of expenses with no id, no registry entry, an invalid tax id or a
    valid one.
    """
    staged, registry = read_tables(spark, data_dir, "staged_expenses", "registry_rows")
    return tax_id_exposure(parse_staged(staged), registry)
