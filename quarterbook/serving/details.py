"""Look up insurer details and expense history by tax id.

Tax ids are matched exactly, without normalization. They are not unique: all unregistered insurers share ``N/D``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.totals import compute_insurer_quarter_totals
from quarterbook.functions.money import format_currency
from quarterbook.operators.columns import union_all
from quarterbook.operators.joins import Lookup, lookup_join
from quarterbook.operators.ordering import number_rows
from quarterbook.schemas import INSURER_COLUMNS, QUARTER
from quarterbook.session import output_folder
from quarterbook.sources.json_files import publish_json
from quarterbook.sources.tables import read_table, read_tables


def requested_tax_ids(requests: DataFrame, endpoint: str) -> DataFrame:
    """Return each ``cnpj`` requested from an endpoint, with its ``request_count``."""
    endpoint_requests = requests.filter(
        (F.col("endpoint") == endpoint) & F.col("cnpj").isNotNull()
    )
    return endpoint_requests.groupBy("cnpj").agg(F.expr("count(*) AS request_count"))


def lookup_insurers(tax_ids: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return the insurers for each distinct ``cnpj``, with an outcome of ``found``, ``ambiguous`` or ``not_found``."""
    match_counts = insurers.groupBy("cnpj").agg(F.expr("count(*) AS match_count"))
    with_counts = tax_ids.join(match_counts, "cnpj", "left").fillna({"match_count": 0})
    outcome = F.expr(
        "CASE match_count WHEN 0 THEN 'not_found' WHEN 1 THEN 'found' ELSE 'ambiguous' END"
    )
    outcomes = Lookup(with_counts.withColumn("outcome", outcome), "cnpj")
    matched = outcomes.join_to(insurers, "inner", spread_by="registry_id")
    return union_all(matched, outcomes.table.filter("match_count = 0")).select(
        "cnpj", *matched.drop("cnpj").columns
    )


def expense_history(
    tax_ids: DataFrame, insurers: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return the unaggregated lines for each distinct ``cnpj``, numbered by ``history_no``, latest quarter first."""
    insurer_keys = insurers.select("cnpj", "registry_id")
    requested_insurers = lookup_join(
        insurer_keys, tax_ids, "cnpj", "left_semi", spread_by="registry_id"
    )
    lines = lookup_join(
        expenses, requested_insurers, "registry_id", "inner", spread_by="expense_id"
    ).select("cnpj", "expense_id", "registry_id", *QUARTER, "period_label", "amount")
    return number_rows(
        lines, ["cnpj"], [*map(F.desc, QUARTER), "expense_id"], "history_no"
    )


def insurer_documents(insurers: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each insurer with a ``history`` array of its quarterly totals, latest first."""
    entry = F.struct(*QUARTER, "line_count", "total_amount")
    histories = (
        compute_insurer_quarter_totals(expenses)
        .groupBy("registry_id")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("history"))
    )
    documents = insurers.join(histories, "registry_id", "left")
    return documents.selectExpr(
        *INSURER_COLUMNS, "coalesce(history, array()) AS history"
    )


def format_expense_lines(expenses: DataFrame) -> DataFrame:
    """Add ``period_text`` and ``amount_text``, formatted for display on the dashboard."""
    return expenses.withColumns(
        {
            "period_text": F.expr("concat(period_label, '/', fiscal_year)"),
            "amount_text": format_currency("amount"),
        }
    )


def run_lookup_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every tax id in the logged detail requests.

    Returns one row per tax id and insurer. ``outcome`` shows which requests had no match or matched multiple
    insurers.
    """
    requests, insurers = read_tables(spark, data_dir, "api_requests", "insurers")
    return lookup_insurers(requested_tax_ids(requests, "detail"), insurers)


def run_expense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the expense lines for every tax id in the logged history requests.

    ``history_no`` orders each tax id's lines, latest quarter first, so that clients can paginate them.
    """
    requests, insurers, expenses = read_tables(
        spark, data_dir, "api_requests", "insurers", "expenses"
    )
    return expense_history(requested_tax_ids(requests, "history"), insurers, expenses)


def run_export_insurer_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each insurer with its quarterly totals as one JSON document.

    A document store or a static site can serve these without a query. Writes ``insurers.json``, reads it back and
    returns one row per insurer and quarter.
    """
    folder = output_folder(spark, "export_insurer_documents", output_dir)
    documents = insurer_documents(*read_tables(spark, data_dir, "insurers", "expenses"))
    return (
        publish_json(documents, f"{folder}/insurers.json")
        .selectExpr("*", "posexplode_outer(history) AS (place, entry)")
        .selectExpr(
            "registry_id",
            "coalesce(place + 1, 0) AS entry_no",
            "cnpj",
            "legal_name",
            "entry.*",
        )
    )


def run_format_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each expense line's period and amount using Brazilian conventions.

    Amounts are formatted as ``R$ 1.234,50`` regardless of the cluster's locale.
    """
    lines = format_expense_lines(read_table(spark, data_dir, "expenses"))
    return lines.select("expense_id", "period_text", "amount_text")
