"""Refilings and year-to-date balances.

A resubmitted line is an exact duplicate row, and a refiled quarter supersedes the earlier filing.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.functions.claims import is_expense_account
from quarterbook.functions.money import TOTAL_TYPE
from quarterbook.operators.joins import Lookup, ColumnNames
from quarterbook.operators.skew import hot_keys, sample_keys, with_salt_count
from quarterbook.plans.consolidate import drop_missing_ids, parse_ledger
from quarterbook.schemas import QUARTER
from quarterbook.session import output_folder
from quarterbook.sources.stored import write_and_read_back
from quarterbook.sources.tables import read_table

_ACCOUNT_YEAR_KEYS = ("registry_id", "account_code", "fiscal_year")


def find_refiled_quarters(ledger: DataFrame) -> Lookup:
    """Return a lookup of insurer quarters filed more than once, with their first and last landing timestamps."""
    keys = ["registry_id", *QUARTER]
    landing_times = (
        drop_missing_ids(parse_ledger(ledger))
        .groupBy(*keys)
        .agg(
            F.expr("min(landed_at) AS first_landing"),
            F.expr("max(landed_at) AS last_landing"),
        )
    )
    return Lookup(landing_times.filter("first_landing < last_landing"), keys)


def is_superseded() -> Column:
    """Check whether a line joined to :func:`find_refiled_quarters` landed before the latest filing."""
    return F.expr("landed_at < last_landing")


def drop_superseded_filings(
    lines: DataFrame, refiled: Lookup, within: ColumnNames = ()
) -> DataFrame:
    """Deduplicate lines and drop those that landed before the latest filing for their insurer and quarter.

    Lines with no registry id are kept. For ``within``, see :meth:`Lookup.join_distinct`.
    """
    return refiled.join_distinct(
        lines,
        "left_anti",
        spread_by="line_id",
        condition=is_superseded(),
        within=within,
    )


def keep_latest_filings(ledger: DataFrame) -> DataFrame:
    """Return the deduplicated ledger with ``registry_id`` added and superseded filings dropped."""
    return drop_superseded_filings(
        parse_ledger(ledger).drop("amount"), find_refiled_quarters(ledger)
    )


def compute_refiling_changes(ledger: DataFrame) -> DataFrame:
    """Return accounts whose balance differs between the first and last filing for an insurer and quarter.

    ``change_kind`` is ``added``, ``removed`` or ``restated``. Unparseable balances are treated as 0.
    """
    account_keys = ["registry_id", *QUARTER, "account_code"]
    lines = parse_ledger(ledger.dropna(subset="account_code")).select(
        "line_id", *account_keys, "landed_at", "amount"
    )
    is_first = F.expr("landed_at = first_landing")
    is_last = F.expr("landed_at = last_landing")
    kind_sql = "CASE WHEN first_amount IS NULL THEN 'added' WHEN last_amount IS NULL THEN 'removed' ELSE 'restated' END"
    return (
        find_refiled_quarters(ledger)
        .join_distinct(
            lines, "inner", spread_by="line_id", condition=is_first | is_last
        )
        .groupBy(*account_keys)
        .agg(
            F.sum(F.when(is_first, F.zeroifnull("amount"))).alias("first_amount"),
            F.sum(F.when(is_last, F.zeroifnull("amount"))).alias("last_amount"),
        )
        .filter("NOT first_amount <=> last_amount")
        .withColumn(
            "difference",
            (F.zeroifnull("last_amount") - F.zeroifnull("first_amount")).cast(
                TOTAL_TYPE
            ),
        )
        .withColumn("change_kind", F.expr(kind_sql))
    )


def year_to_date_to_quarter(ledger: DataFrame) -> DataFrame:
    """Compute the closing balance and its quarter-over-quarter change per insurer, expense account and quarter.

    Balances reset each year. The change is null if the immediately preceding quarter has no parseable balance.
    """
    lines = drop_missing_ids(parse_ledger(ledger.filter(is_expense_account())))
    lines = lines.select(
        *_ACCOUNT_YEAR_KEYS, "fiscal_quarter", "line_id", "landed_at", "amount"
    )
    refiled = find_refiled_quarters(ledger)
    sample = sample_keys(lines, _ACCOUNT_YEAR_KEYS)
    skewed_keys = hot_keys(lines, _ACCOUNT_YEAR_KEYS, sample, sample.tasks)
    if skewed_keys is None:
        return _compute_quarter_amounts(
            drop_superseded_filings(lines, refiled, within=_ACCOUNT_YEAR_KEYS)
        )

    # Pre-aggregate hot keys across tasks, since their lines would otherwise overload a single task.
    tagged = with_salt_count(lines, _ACCOUNT_YEAR_KEYS, skewed_keys)
    non_skewed = drop_superseded_filings(
        tagged.filter("_ways = 1").drop("_ways"), refiled, within=_ACCOUNT_YEAR_KEYS
    )
    skewed = drop_superseded_filings(tagged.filter("_ways > 1").drop("_ways"), refiled)
    skewed_totals = skewed.groupBy(*_ACCOUNT_YEAR_KEYS, "fiscal_quarter").agg(
        F.expr("sum(amount) AS amount")
    )
    return _compute_quarter_amounts(non_skewed).unionByName(
        _compute_quarter_amounts(skewed_totals)
    )


def run_keep_latest_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated ledger to ``latest_filings``, keeping the latest filing per insurer and quarter.

    Totals over the raw ledger double-count resubmitted lines and refiled quarters.
    """
    folder = output_folder(spark, "keep_latest_filings", output_dir)
    latest = write_and_read_back(
        keep_latest_filings(read_table(spark, data_dir, "ledger_lines")),
        f"{folder}/latest_filings",
    )
    return latest.select(
        "line_id",
        "registry_id",
        *QUARTER,
        "source_file",
        "account_code",
        "balance_text",
    )


def run_refiling_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account-level changes that insurers made when refiling a quarter.

    Helps distinguish typo corrections from restatements that need review.
    """
    return compute_refiling_changes(read_table(spark, data_dir, "ledger_lines"))


def run_year_to_date_to_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each expense account's year-to-date balances to quarterly amounts.

    Ledger balances are cumulative within a year, so summing quarters as filed counts January four times.
    """
    return year_to_date_to_quarter(read_table(spark, data_dir, "ledger_lines"))


def _compute_quarter_amounts(lines: DataFrame) -> DataFrame:
    """Compute quarterly closing balances and changes per account. Unlike groupBy, windows reuse the sort order."""
    window = Window.partitionBy(*_ACCOUNT_YEAR_KEYS).orderBy("fiscal_quarter")
    closing, prev_closing = (
        F.sum("amount").over(window.rangeBetween(i, i)).cast(TOTAL_TYPE)
        for i in (0, -1)
    )
    is_first = F.row_number().over(window) == F.rank().over(window)
    opening = F.when(F.col("fiscal_quarter") == 1, 0).otherwise(F.col("closing_before"))
    return (
        lines.withColumns(
            {
                "closing_amount": closing,
                "closing_before": prev_closing,
                "is_first": is_first,
            }
        )
        .filter("is_first")
        .withColumn(
            "quarter_amount", (F.col("closing_amount") - opening).cast(TOTAL_TYPE)
        )
        .select(
            "registry_id", "account_code", *QUARTER, "closing_amount", "quarter_amount"
        )
    )
