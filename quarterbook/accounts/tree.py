"""The account tree of a filing, in which a code's prefixes are its ancestors: 4, 41, 411, 411101."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.functions.claims import is_claims_line, is_expense_account
from quarterbook.functions.money import TOTAL_TYPE, total
from quarterbook.operators.joins import Lookup, lookup_join
from quarterbook.operators.skew import Transform, apply_in_bounded_tasks, apply_by_key
from quarterbook.plans.consolidate import drop_missing_ids, parse_ledger
from quarterbook.schemas import QUARTER
from quarterbook.sources.tables import read_table

FILING_KEYS = ("registry_id", "source_file", *QUARTER)


def filed_lines(ledger: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return parsed lines that have an id, including duplicates. Omits long raw text columns to reduce shuffle size."""
    return drop_missing_ids(parse_ledger(ledger)).select(
        "line_id", *FILING_KEYS, "account_code", "amount", *extra_cols
    )


def explode_account_prefixes(accounts: DataFrame) -> DataFrame:
    """Return one row per ``prefix`` of ``account_code`` (full code included) for each code length in the table."""
    levels = accounts.selectExpr("length(account_code) AS level").distinct()
    exploded = accounts.withColumn(
        "level", F.expr("explode(sequence(0, length(account_code)))")
    )
    matched = lookup_join(
        exploded, levels, "level", "left_semi", spread_by=accounts.columns
    )
    return matched.withColumn("prefix", F.expr("left(account_code, level)")).drop(
        "level"
    )


def build_account_trees(
    lines: DataFrame,
    keys: Sequence[str],
    summarize: Transform = lambda df: df,
    **measures: Column
) -> DataFrame:
    """Aggregate distinct lines per account and find each account's parent in the tree identified by ``keys``.

    Returns the keys plus ``account`` and ``parent``, each a struct of ``account_code`` and the measures.
    Filings may skip levels, so the parent is the nearest ancestor present in the tree, or null for a root account.
    Parents are found by sorting, except for hot keys, which use a join that scales to any number of tasks.

    Pass downstream steps that group by at least ``keys`` as ``summarize``. They then run in the same bounded-size
    tasks that build the trees, avoiding another shuffle into partitions that grow with the table.
    """

    def aggregate_accounts(df: DataFrame) -> DataFrame:
        account = F.struct(
            "account_code", *(value.alias(name) for name, value in measures.items())
        )
        return (
            df.distinct().groupBy(*keys, "account_code").agg(account.alias("account"))
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        return summarize(_find_parents_by_join(aggregate_accounts(df), keys))

    return apply_by_key(
        lines,
        keys,
        work=lambda df: summarize(_find_parents_by_sort(aggregate_accounts(df), keys)),
        hot_work=lambda df: apply_in_bounded_tasks(df, process_hot_keys),
    )


def get_parseable_balances(
    lines: DataFrame, keys: Sequence[str], summarize: Transform = lambda df: df
) -> DataFrame:
    """Return each account with a parseable ``balance``, plus the code length of its nearest parseable ancestor.

    Parent balances include their sub-accounts. Filtering on ``parent_digits < n <= length(account_code)`` counts
    each amount in the n-digit groups exactly once, regardless of which levels were filed. ``summarize`` is applied
    to these rows as in :func:`build_account_trees`.
    """

    def summarize_balances(trees: DataFrame) -> DataFrame:
        parent_digits_sql = "coalesce(length(parent.account_code), 0) AS parent_digits"
        return summarize(trees.selectExpr(*keys, "account.*", parent_digits_sql))

    return build_account_trees(
        lines.filter("amount IS NOT NULL"),
        keys,
        summarize_balances,
        balance=F.sum("amount"),
    )


def leaf_account_claims(ledger: DataFrame) -> DataFrame:
    """Sum claims per filing over all accounts and over leaf accounts (those with no sub-account in that filing)."""
    lines = filed_lines(
        ledger.filter(is_expense_account()), is_claims_line().alias("is_claim")
    )
    measures = {
        "claims": F.count_if("is_claim"),
        "amount": total(F.expr("IF(is_claim, amount, 0)")),
    }

    def aggregate_claims(trees: DataFrame) -> DataFrame:
        # Stacking emits each account once for itself and once per child, so a leaf has only its own row.
        claim_accounts = (
            trees.selectExpr(
                *FILING_KEYS,
                "stack(2, account, true, parent, false) AS (account, by_itself)"
            )
            .filter("account.claims > 0")
            .groupBy(*FILING_KEYS, "account")
            .agg(F.bool_and("by_itself").alias("is_leaf"))
            .select(*FILING_KEYS, "account.*", "is_leaf")
        )
        return claim_accounts.groupBy(*FILING_KEYS).agg(
            F.expr("sum(claims) AS claims_count"),
            total().alias("claims_total"),
            F.expr("sum(IF(is_leaf, claims, 0)) AS leaf_count"),
            total(F.expr("IF(is_leaf, amount, 0)")).alias("leaf_total"),
            total(F.expr("IF(is_leaf, 0, amount)")).alias("overstated_amount"),
        )

    return build_account_trees(lines, FILING_KEYS, aggregate_claims, **measures)


def account_rollup_check(ledger: DataFrame) -> DataFrame:
    """Return accounts whose balance differs from the sum of their direct children in the same filing."""
    lines = filed_lines(ledger.filter(F.col("account_code").rlike(r"\A\d+\z")))
    parent_cols = F.expr("parent.account_code AS account_code"), F.expr(
        "parent.balance AS parent_amount"
    )

    def find_mismatches(trees: DataFrame) -> DataFrame:
        return (
            trees.filter("parent IS NOT NULL")
            .groupBy(*FILING_KEYS, *parent_cols)
            .agg(
                total("account.balance").alias("children_amount"),
                F.expr("count(*) AS child_count"),
            )
            .withColumn(
                "difference", F.expr("parent_amount - children_amount").cast(TOTAL_TYPE)
            )
            .filter("difference <> 0")
        )

    return build_account_trees(lines, FILING_KEYS, find_mismatches, balance=total())


def run_leaf_account_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each filing's claims without double counting.

    The extract includes accounts at every level, so parent balances duplicate their sub-accounts. The result shows
    how much this overstates claims.
    """
    return leaf_account_claims(read_table(spark, data_dir, "ledger_lines"))


def run_account_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that balances roll up correctly in each filing's account tree.

    Returns one row per parent account that differs from the sum of its sub-accounts, which indicates a missing line
    or an incorrect balance.
    """
    return account_rollup_check(read_table(spark, data_dir, "ledger_lines"))


def _find_parents_by_sort(accounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find parents by treating accounts as nested intervals, each running from its code to its code followed by 0xFF.

    An account's depth is the number of intervals open at its code, and its parent is the nearest preceding account
    one level up.
    """
    bounds_sql = "stack(2, binary(account_code), 1, concat(binary(account_code), X'FF'), -1) AS (place, step)"
    window = Window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    child_and_parent_sql = "stack(2, depth, account, NULL, depth + 1, NULL, account) AS (level, account, offered)"
    return (
        accounts.selectExpr(*keys, "account", bounds_sql)
        .withColumn("depth", F.sum("step").over(window.partitionBy(*keys)))
        .filter("step = 1")
        .selectExpr(*keys, "place", child_and_parent_sql)
        .select(
            *keys,
            "account",
            F.last("offered", True)
            .over(window.partitionBy(*keys, "level"))
            .alias("parent")
        )
        .filter("account IS NOT NULL")
    )


def _find_parents_by_join(accounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find parents by self-joining accounts on their code prefixes and keeping the longest proper prefix match."""
    lookup = Lookup(accounts.toDF(*keys, "prefix", "found"), [*keys, "prefix"])
    prefixes = explode_account_prefixes(
        lookup.table.toDF(*keys, "account_code", "account")
    )
    return (
        lookup.join_to(prefixes, "inner", spread_by="account_code")
        .groupBy(*keys, "account")
        .agg(F.expr("max(found) FILTER (WHERE prefix <> account_code) AS parent"))
    )
