"""Summary metrics for the dashboard's overview page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.totals import compute_global_totals, insurer_totals
from quarterbook.functions.money import TOTAL_TYPE
from quarterbook.functions.text import fold_case_and_accents
from quarterbook.operators.ordering import top_k
from quarterbook.session import checkpoint, output_folder
from quarterbook.sources.json_files import publish_json
from quarterbook.sources.tables import read_tables


def top_insurers(totals: DataFrame, insurers: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` legal names by total expenses, given per-insurer totals.

    Names that differ only in case or accents are grouped under the spelling that sorts first.
    """
    name_totals = (
        totals.join(
            insurers.withColumn("folded_name", fold_case_and_accents("legal_name")),
            "registry_id",
        )
        .groupBy("folded_name")
        .agg(
            F.expr("min(legal_name) AS legal_name"),
            F.sum("insurer_total").cast(TOTAL_TYPE).alias("name_total"),
        )
    )
    return top_k(
        name_totals.drop("folded_name"),
        k,
        [F.desc("name_total"), F.asc_nulls_last("legal_name")],
        "top_rank",
    )


def expense_overview(expenses: DataFrame, insurers: DataFrame, k: int = 5) -> DataFrame:
    """Return one row with the total, mean per line and array of top insurers, scanning the fact table once."""
    totals = checkpoint(insurer_totals(expenses))
    ranked_array = F.sort_array(
        F.collect_list(F.struct("top_rank", "legal_name", "name_total"))
    )
    top_names = top_insurers(totals, insurers, k).agg(ranked_array)
    return compute_global_totals(totals).withColumn("top_insurers", top_names.scalar())


def run_expense_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the summary metrics: the total, the mean per line and the top five legal names by expenses.

    Writes one record to ``overview.json`` for the dashboard's overview page, and returns one row per name.
    """
    overview = expense_overview(*read_tables(spark, data_dir, "expenses", "insurers"))
    published = publish_json(
        overview,
        f"{output_folder(spark, 'expense_overview', output_dir)}/overview.json",
    )
    rows = published.selectExpr(
        "inline_outer(top_insurers)", "total_amount", "mean_amount", "mean_text"
    )
    return rows.fillna({"top_rank": 0})
