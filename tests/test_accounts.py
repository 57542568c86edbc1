"""Test account hierarchy jobs against hand-computed results."""

import re
from collections import Counter
from datetime import datetime

import pytest

from quarterbook.accounts import tree
from quarterbook.accounts.filings import year_to_date_to_quarter
from quarterbook.accounts.loss_ratio import compute_loss_ratios
from quarterbook.learning.unusual_filings import (
    compute_account_mix,
    score_unusual_filings,
)
from tests.support.plans import get_plan
from tests.support.tables import assert_same_rows, collect_sorted_rows, table

INSURERS = range(1, 1001)


def ledger(spark, *filings):
    """Build a ledger DataFrame with one filing per mapping of account codes to balances. Insurer IDs start at 1."""
    lines = [
        (str(n), code, "EVENTOS", str(filing[code]))
        for n, filing in enumerate(filings, 1)
        for code in filing
    ]
    metadata = (True, 2025, 1, "1T", "a.csv", datetime(2025, 5, 1))
    return table(
        spark,
        "ledger_lines",
        [(line_id, *line, *metadata) for line_id, line in enumerate(lines)],
    )


@pytest.fixture
def long_ledger(spark, monkeypatch):
    """Return identical filings spanning about 30 tasks. The first is duplicated 250 times to create a hot key."""
    monkeypatch.setattr("quarterbook.operators.skew._ROWS_PER_TASK", 250)
    filing = {"311": 30, "41": 10, "411": 6, "411101": 6, "412": 3, "412101": 3}
    ledger_df = ledger(spark, *[filing] * len(INSURERS))
    return ledger_df.union(
        ledger_df.filter("registry_text = '1'").crossJoin(spark.range(250)).drop("id")
    )


def assert_insurer_values_without_skew(result_df, **expected):
    """Assert that each insurer has one row with the expected values and no partition holds over 10% of the rows."""
    rows = result_df.selectExpr(
        "spark_partition_id()", "registry_id", *expected
    ).collect()
    assert_same_rows(
        [row[1:] for row in rows],
        [(insurer, *expected.values()) for insurer in INSURERS],
    )
    assert max(Counter(row[0] for row in rows).values()) <= len(INSURERS) / 10


def test_quarter_amounts_use_one_shuffle_and_one_sort(spark):
    ledger_df = ledger(spark, {"41": 5}).crossJoin(spark.range(50_000))
    ledger_df = ledger_df.withColumns(
        {"line_id": ledger_df["id"], "registry_text": ledger_df["id"].cast("string")}
    )
    plan = get_plan(year_to_date_to_quarter(ledger_df))
    assert [
        plan.count(f") {operator}\n")
        for operator in ("Exchange", "Sort", "HashAggregate")
    ] == [1, 1, 0]


@pytest.mark.parametrize("hot_account", [None, "41"])
def test_quarter_amounts_handle_duplicate_restated_and_malformed_lines(
    spark, large_scale, monkeypatch, hot_account
):
    hot_keys_df = hot_account and spark.sql(
        f"SELECT xxhash64(1L, '{hot_account}', 2025) AS _key, 2L AS _ways"
    )
    monkeypatch.setattr("quarterbook.accounts.filings.hot_keys", lambda *_: hot_keys_df)

    def make_line(line_id, quarter, balance, code="41", insurer="1", day=2):
        return (
            line_id,
            insurer,
            code,
            None,
            balance,
            False,
            2025,
            quarter,
            "T",
            "a.csv",
            datetime(2026, 1, day),
        )

    # The malformed values are synthetic test data.
    lines = [
        make_line(1, 1, "10"),
        make_line(1, 1, "10"),
        make_line(2, 1, "10"),
        make_line(3, 2, "99", day=1),
        make_line(4, 2, "15"),
    ]
    lines += [
        make_line(5, 2, None),
        make_line(6, 4, "40"),
        make_line(7, 1, "n/a", "42"),
        make_line(8, 2, "7", "42"),
    ]
    lines += [
        make_line(9, 1, "1", None),
        make_line(10, 1, "1", insurer=None),
        make_line(11, 3, "5", day=1),
        make_line(12, 3, "5", "31"),
    ]
    amounts_df = year_to_date_to_quarter(table(spark, "ledger_lines", lines)).drop(
        "registry_id", "fiscal_year"
    )
    expected = [
        ("41", 1, 20, 20),
        ("41", 2, 15, -5),
        ("41", 4, 40, None),
        ("42", 1, None, None),
        ("42", 2, 7, None),
    ]
    assert_same_rows(amounts_df, expected)


def test_loss_ratio_counts_topmost_account_of_each_branch_once(spark):
    ragged_hierarchy = {
        "31": 1000,
        "311": 1000,
        "411": 100,
        "411101": 100,
        "412101": 700,
    }
    malformed_parent = {
        "3111": 50,
        "312": 150,
        "41": "n/a",
        "411": 30,
        "4121": 20,
        "412101": 20,
    }
    ratios_df = compute_loss_ratios(
        ledger(spark, ragged_hierarchy, malformed_parent, {"41": 5})
    ).drop("fiscal_year", "fiscal_quarter")
    assert collect_sorted_rows(ratios_df) == [
        (1, 1000, 800, 0.8),
        (2, 200, 50, 0.25),
        (3, None, 5, None),
    ]


def test_account_mix_does_not_double_count_when_group_line_is_missing(spark):
    mix_df = compute_account_mix(
        ledger(spark, {"311": 50, "4111": 50, "411101": 50})
    ).filter("digits = 3")
    assert collect_sorted_rows(mix_df.select("account_group", "share")) == [
        ("311", 0.5),
        ("411", 0.5),
    ]


def test_each_filing_is_scored_at_its_account_depth_or_has_unscored_reason(spark):
    filings = [
        {"311": 1, "411": 1},
        {"3": 7, "41": 7},
        {"3": 2, "4": 2},
        {"311": 0, "411": "x"},
        {"total": 9, None: 1},
    ]
    scores_df = score_unusual_filings(ledger(spark, *filings))
    assert collect_sorted_rows(
        scores_df.select(
            "registry_id", "scored_digits", "unscored_reason", "unusual_rank"
        )
    ) == [
        (1, 3, None, 2),
        (2, 2, None, 1),
        (3, 1, None, 3),
        (4, None, "no_amount", 4),
        (5, None, "no_numeric_account", 5),
    ]


@pytest.mark.parametrize(
    "find_parents", [tree._find_parents_by_sort, tree._find_parents_by_join]
)
def test_parent_is_longest_proper_prefix_in_same_tree(spark, find_parents):
    codes = [
        "4",
        "41",
        "4111",
        "41110",
        "412",
        "42\U0010ffff",
        "42\U0010ffff\x00",
        "4é",
        "51",
        "4" + "9" * 5000,
    ]
    accounts_df = table(
        spark,
        "tree INT, account_code STRING",
        [*((1, code) for code in codes), (2, "411"), (2, "5")],
    )
    result_df = find_parents(
        accounts_df.selectExpr("*", "struct(account_code) AS account"), ["tree"]
    )
    expected = [
        (
            code,
            max((c for c in codes if c != code and code.startswith(c)), default=None),
        )
        for code in codes
    ]
    expected += [("411", None), ("5", None)]
    assert_same_rows(
        result_df.select("account.account_code", "parent.account_code"), expected
    )


@pytest.mark.parametrize("job", [tree.account_rollup_check, tree.leaf_account_claims])
def test_plan_is_independent_of_number_of_code_lengths(spark, monkeypatch, job):
    monkeypatch.setattr("quarterbook.operators.skew.hot_keys", lambda *_: None)
    plans = (
        get_plan(
            job(ledger(spark, {"4" * length: 1 for length in range(1, max_length + 1)}))
        )
        for max_length in (4, 300)
    )
    shallow_plan, deep_plan = (re.sub(r"\d+", "", plan) for plan in plans)
    assert shallow_plan == deep_plan and shallow_plan.count(") Exchange") == 1


def test_rollup_check_has_bounded_partition_size(long_ledger):
    assert_insurer_values_without_skew(
        tree.account_rollup_check(long_ledger),
        account_code="41",
        child_count=2,
        difference=1,
    )


def test_account_mix_has_bounded_partition_size(long_ledger):
    assert_insurer_values_without_skew(
        compute_account_mix(long_ledger).filter("account_group = '41'"),
        volume=10,
        share=0.25,
    )


def test_leaf_claims_have_bounded_partition_size(long_ledger):
    assert_insurer_values_without_skew(
        tree.leaf_account_claims(long_ledger),
        claims_total=28,
        leaf_count=2,
        leaf_total=9,
    )


def test_loss_ratios_have_bounded_partition_size(long_ledger):
    assert_insurer_values_without_skew(
        compute_loss_ratios(long_ledger),
        revenue_amount=30,
        claims_amount=10,
        loss_ratio=1 / 3,
    )


def test_filing_with_many_accounts_has_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr("quarterbook.operators.skew._ROWS_PER_TASK", 400)
    leaves = {f"41{number:04}": 1 for number in range(3000)}
    ledger_df = ledger(spark, {"41": 3000} | leaves)
    trees_df = tree.build_account_trees(
        tree.filed_lines(ledger_df),
        tree.FILING_KEYS,
        lambda df: df.selectExpr("*", "spark_partition_id() AS task"),
    )
    rows = trees_df.select(
        "task", "account.account_code", "parent.account_code"
    ).collect()
    assert_same_rows(
        [row[1:] for row in rows], [("41", None), *((code, "41") for code in leaves)]
    )
    assert max(Counter(row.task for row in rows).values()) <= 200
    assert collect_sorted_rows(
        tree.leaf_account_claims(ledger_df).drop(*tree.FILING_KEYS)
    ) == [(3001, 6000, 3000, 3000, 3000)]
