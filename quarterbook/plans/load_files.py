"""Load the warehouse from stage files produced by another run or an external tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.functions.insurers import registry_id_from_name, registry_id_from_text
from quarterbook.functions.money import brazilian_amount, plain_amount
from quarterbook.functions.periods import quarter_from_filename
from quarterbook.operators.ordering import rank_rows
from quarterbook.plans.consolidate import drop_missing_ids
from quarterbook.plans.load import build_insurer_dimension, load_star_schema
from quarterbook.schemas import INSURER_COLUMNS
from quarterbook.session import materialize_observed
from quarterbook.sources.files import report_metrics
from quarterbook.sources.layouts import CONSOLIDATED_HEADER, ENRICHED_HEADER
from quarterbook.sources.stage_files import read_by_header
from quarterbook.sources.warehouse import Warehouse

_LINE_NUMBERS = ("line_no", "registry_line_no")
DIMENSION_HEADER = {name: ENRICHED_HEADER[name] for name in INSURER_COLUMNS} | {
    name: name for name in _LINE_NUMBERS
}
FACT_HEADER = CONSOLIDATED_HEADER | {
    "registry_id": ENRICHED_HEADER["registry_id"],
    "line_no": "line_no",
}


def read_insurers(spark: SparkSession, enriched_path: str) -> DataFrame:
    """Build the dimension from enriched files, keeping the first row per id by line numbers, then file order."""
    raw_df = read_by_header(
        spark, enriched_path, DIMENSION_HEADER, required=["registry_id"]
    )
    line_numbers = {
        name: F.coalesce(F.col(name).try_cast("bigint"), F.lit(2**63 - 1))
        for name in _LINE_NUMBERS
    }
    parsed_df = raw_df.withColumns(
        {"registry_id": registry_id_from_text("registry_id"), **line_numbers}
    )
    return build_insurer_dimension(
        drop_missing_ids(parsed_df), order=[*_LINE_NUMBERS, "file_order"]
    )


def read_lines(
    spark: SparkSession, consolidated_path: str, brazilian_amounts: bool = False
) -> DataFrame:
    """Read fact lines from consolidated files, each with a unique ``row_no``.

    If a file has an id column, lines with a null id are kept. Otherwise the id is parsed from the legal name, and
    lines without one are dropped. The quarter is null if it cannot be parsed from the period label. A missing
    ``line_no`` defaults to the line's position in file order.
    """
    raw_df = read_by_header(spark, consolidated_path, FACT_HEADER)
    has_id_column = F.col("has_registry_id")
    registry_id = F.when(has_id_column, registry_id_from_text("registry_id")).otherwise(
        registry_id_from_name()
    )
    parsed_df = raw_df.select(
        F.col("line_no").try_cast("bigint").alias("line_no"),
        registry_id.alias("registry_id"),
        "period_label",
        F.col("fiscal_year").try_cast("int").alias("fiscal_year"),
        quarter_from_filename("period_label").alias("fiscal_quarter"),
        (brazilian_amount if brazilian_amounts else plain_amount)("amount").alias(
            "amount"
        ),
        has_id_column,
        "file_order",
        "file_order.row_no",
    )
    lines, metrics = materialize_observed(
        parsed_df, unnumbered=F.expr("count_if(line_no IS NULL)")
    )
    if metrics["unnumbered"]:
        lines = rank_rows(lines, ["file_order"], "place").withColumn(
            "line_no", F.coalesce("line_no", "place")
        )
    return lines.filter(has_id_column | F.isnotnull("registry_id")).drop(
        "has_registry_id", "file_order", "place"
    )


def load_stage_files(
    spark: SparkSession,
    enriched_path: str,
    consolidated_path: str,
    folder: str,
    brazilian_amounts: bool = False,
) -> dict:
    """Load the dimension from enriched files, then the fact table from consolidated files, and return row counts.

    Columns are resolved from each file's header, so their order, padding and presence may vary. As in every load,
    existing insurers are unchanged and the incoming quarters are overwritten, so reruns are idempotent.
    """
    insurers = read_insurers(spark, enriched_path)
    lines = read_lines(spark, consolidated_path, brazilian_amounts)
    metrics = load_star_schema(
        Warehouse(spark, folder), insurers, lines, line_key=["line_no", "row_no"]
    )
    return report_metrics(spark, folder, **metrics)
