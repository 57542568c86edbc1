"""Loss ratio: an insurer's claims as a fraction of its plan revenue.

Expenses alone mostly reflect insurer size. Comparing them to revenue shows which insurers pay out more than they earn.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.accounts.filings import is_superseded, find_refiled_quarters
from quarterbook.accounts.tree import get_parseable_balances
from quarterbook.functions.money import TOTAL_TYPE, safe_ratio
from quarterbook.plans.consolidate import parse_ledger
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table

# Account code prefixes for plan revenue and claims in the regulator's chart of accounts.
REVENUE_GROUP = "31"
CLAIMS_GROUP = "41"


def compute_loss_ratios(ledger: DataFrame) -> DataFrame:
    """Compute year-to-date revenue, claims and loss ratio from the latest filing per insurer and quarter.

    Parent balances include their sub-accounts, so only the topmost parseable account of each branch is summed to
    avoid double counting. The ratio is null unless both totals are non-null and revenue is positive.
    """
    keys = ["registry_id", *QUARTER]
    is_revenue, is_claims = (
        F.col("account_code").startswith(group)
        for group in (REVENUE_GROUP, CLAIMS_GROUP)
    )
    lines = parse_ledger(ledger.filter(is_revenue | is_claims))
    lines = lines.select(
        "line_id", *keys, "account_code", "landed_at", "amount"
    ).dropna()
    latest = find_refiled_quarters(ledger).join_to(
        lines, "left_anti", spread_by="line_id", condition=is_superseded()
    )
    revenue = F.col("revenue_amount")
    claims = F.col("claims_amount")

    def compute_ratios(balances: DataFrame) -> DataFrame:
        return (
            balances.filter("parent_digits = 0")
            .groupBy(*keys)
            .agg(
                F.sum(F.when(is_revenue, F.col("balance")))
                .cast(TOTAL_TYPE)
                .alias("revenue_amount"),
                F.sum(F.when(is_claims, F.col("balance")))
                .cast(TOTAL_TYPE)
                .alias("claims_amount"),
            )
            .withColumn("loss_ratio", F.when(revenue > 0, safe_ratio(claims, revenue)))
        )

    return get_parseable_balances(latest.drop("landed_at"), keys, compute_ratios)


def run_loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of claims to plan revenue per insurer and quarter.

    A ratio above 1 means that claims alone exceed plan revenue.
    """
    return compute_loss_ratios(read_table(spark, data_dir, "ledger_lines"))
