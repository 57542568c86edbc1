"""Rank filings by how far their account mix deviates from the average, to flag anomalies for auditors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.accounts.tree import FILING_KEYS, filed_lines, get_parseable_balances
from quarterbook.functions.money import safe_ratio, total
from quarterbook.operators.ordering import last_per_key, rank_rows
from quarterbook.session import checkpoint
from quarterbook.sources.tables import read_table

# Accounts are grouped by their first one, two and three digits, so there are at most 1,110 groups.
GROUP_DIGITS = 3

_IS_NUMERIC = r"account_code RLIKE r'\A\d+\z'"


def compute_account_mix(ledger: DataFrame) -> DataFrame:
    """Compute each account group's ``share`` of a filing's absolute balances, per prefix length (``digits``).

    Uses the group's own line if the filing has one, and otherwise its topmost descendants, so the mix is the same
    whether or not a filer omits a level of the account hierarchy.
    """
    level_window = Window.partitionBy(*FILING_KEYS, "digits")

    def compute_shares(balances: DataFrame) -> DataFrame:
        return (
            balances.withColumn(
                "digits", F.explode(F.sequence(F.lit(1), F.lit(GROUP_DIGITS)))
            )
            .filter("parent_digits < digits AND digits <= length(account_code)")
            .groupBy(
                *FILING_KEYS,
                "digits",
                F.expr("left(account_code, digits) AS account_group"),
            )
            .agg(F.abs(total("balance")).alias("volume"))
            .filter("volume > 0")
            .withColumn(
                "share", safe_ratio(F.col("volume"), F.sum("volume").over(level_window))
            )
        )

    return get_parseable_balances(
        filed_lines(ledger.filter(_IS_NUMERIC)), FILING_KEYS, compute_shares
    )


def score_unusual_filings(ledger: DataFrame) -> DataFrame:
    """Score and rank filings by the Hellinger distance between their account mix and the mean mix of all filings.

    The score is 0 for the mean mix and approaches 1 for accounts that no other filing uses. Each filing is scored
    at its most granular level, ``scored_digits``. ``lead_account`` is its most overweighted group, reported with
    its actual and mean shares. Filings without a mix rank last and have an ``unscored_reason``.
    """
    mix = checkpoint(compute_account_mix(ledger))
    # At each level, the shares sum to the number of filings with that level.
    mean_mix = mix.groupBy("digits", "account_group").agg(
        F.sum("share").alias("shares")
    )
    mean_mix = mean_mix.selectExpr(
        "account_group",
        "shares / sum(shares) OVER (PARTITION BY digits) AS usual_share",
    )
    top_group = """max_by(struct(account_group AS lead_account, share AS lead_share, usual_share AS lead_usual_share),
                     struct(sqrt(share) - sqrt(usual_share), account_group))"""
    level_scores = (
        mix.join(F.broadcast(mean_mix), "account_group")
        .groupBy(*FILING_KEYS, F.col("digits").alias("scored_digits"))
        .agg(
            F.expr("count(*) AS group_count"),
            total("volume").alias("filed_volume"),
            F.expr(
                "round(sqrt(greatest(1 - sum(sqrt(share * usual_share)), 0)), 6) AS unusual_score"
            ),
            F.expr(f"{top_group} AS lead"),
        )
        .select("*", "lead.*")
        .drop("lead")
    )
    filings = (
        filed_lines(ledger)
        .groupBy(*FILING_KEYS)
        .agg(F.expr(f"count_if({_IS_NUMERIC}) > 0 AS has_accounts"))
    )
    reason = "CASE WHEN NOT has_accounts THEN 'no_numeric_account' WHEN unusual_score IS NULL THEN 'no_amount' END"
    scored = filings.join(
        last_per_key(level_scores, FILING_KEYS, ["scored_digits"]),
        list(FILING_KEYS),
        "left",
    )
    with_reason = scored.withColumn("unscored_reason", F.expr(reason)).drop(
        "has_accounts"
    )
    return rank_rows(
        with_reason, [F.desc_nulls_last("unusual_score"), *FILING_KEYS], "unusual_rank"
    )


def run_score_unusual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all filings by how unusual their account mix is.

    Auditors can start with the top filings and their most overweighted groups. Scores do not depend on filing size.
    """
    return score_unusual_filings(read_table(spark, data_dir, "ledger_lines"))
