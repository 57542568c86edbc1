"""Single-request queries for interactive and dashboard use.

Query arguments become literal filters on the scan. To process a whole request log in batch, use
:mod:`quarterbook.serving.search` and :mod:`quarterbook.serving.details`, which join the requests instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.functions.text import fold_case_and_accents
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import paginate
from quarterbook.operators.substring_search import matches_wildcards
from quarterbook.schemas import QUARTER
from quarterbook.serving.search import DEFAULT_PAGE_SIZE, collect_insurers


def search_insurers(
    insurers: DataFrame, search: str = "", wildcards: bool = False
) -> DataFrame:
    """Return insurers whose name contains the search term, ignoring case and accents.

    An empty search returns all insurers, including those with a null name. With ``wildcards``, ``%`` matches any
    sequence of characters and ``_`` matches exactly one.
    """
    if not search:
        return insurers
    is_match = (
        matches_wildcards("_name", "_search")
        if wildcards
        else F.contains("_name", "_search")
    )
    return (
        insurers.withColumn("_search", F.lit(search))
        .withColumns(
            {
                "_name": fold_case_and_accents("legal_name"),
                "_search": fold_case_and_accents("_search"),
            }
        )
        .filter(is_match)
        .drop("_name", "_search")
    )


def count_insurers(
    insurers: DataFrame, search: str = "", wildcards: bool = False
) -> DataFrame:
    """Return one row with the ``total`` number of matches from :func:`search_insurers`."""
    return search_insurers(insurers, search, wildcards).selectExpr("count(*) AS total")


def insurer_page(
    insurers: DataFrame,
    search: str = "",
    page: int = 1,
    limit: int = DEFAULT_PAGE_SIZE,
    wildcards: bool = False,
) -> DataFrame:
    """Return a response with one page of matches ordered by id. A page past the end still reports the ``total``."""
    page_rows = paginate(
        search_insurers(insurers, search, wildcards), ["registry_id"], page, limit
    )
    return page_rows.agg(collect_insurers().alias("data")).withColumns(
        {
            "total": count_insurers(insurers, search, wildcards).scalar(),
            "page": F.lit(page),
            "limit": F.lit(limit),
        }
    )


def lookup_insurer(insurers: DataFrame, cnpj: str) -> DataFrame:
    """Return the insurers with exactly this tax id. There may be zero, one or several matches."""
    return insurers.filter(F.col("cnpj") == cnpj)


def insurer_history(expenses: DataFrame, insurers: DataFrame, cnpj: str) -> DataFrame:
    """Return the unaggregated expense lines for a tax id, latest quarter first."""
    registry_ids = lookup_insurer(insurers, cnpj).select("registry_id")
    return (
        lookup_join(
            expenses, registry_ids, "registry_id", "left_semi", spread_by="expense_id"
        )
        .orderBy(*map(F.desc, QUARTER), "expense_id")
        .select("registry_id", *QUARTER, "period_label", "amount")
    )
