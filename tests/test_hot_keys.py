"""Tests for job correctness under skew, where one filing, duplicated line or amount makes up a third of a table."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from quarterbook.catalog import jobs
from tests.support.expected import assert_expected_result
from tests.support.tables import read_rows, write_tables

JOBS = jobs()


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory):
    rng = random.Random(2)
    sample_dir = str(data_root / "sf0.001")
    ledger = read_rows(sample_dir, "ledger_lines")
    expenses = read_rows(sample_dir, "expenses")

    def make_account_code():
        return "4" + "".join(rng.choices("123", k=rng.choice([1, 3, 5, 6, 8, 8, 8])))

    hot_filing_rows = [
        ledger[0] | {"line_id": -1 - n, "account_code": make_account_code()}
        for n in range(len(ledger))
    ]
    hot_filing_rows = [line | {"description": "EVENTOS"} for line in hot_filing_rows]
    duplicate_rows = [ledger[len(ledger) // 2]] * len(ledger)
    hot_amount_rows = [
        expenses[0] | {"expense_id": -1 - n, "amount": Decimal(rng.choice([-5, 5]))}
        for n in range(len(expenses))
    ]
    reloaded_rows = [
        expenses[1]
        | {
            "expense_id": 10**9 + n,
            "loaded_at": expenses[1]["loaded_at"] + timedelta(seconds=n // 2),
        }
        for n in range(len(expenses) // 10)
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        ledger_lines=ledger + hot_filing_rows + duplicate_rows,
        expenses=expenses + hot_amount_rows + reloaded_rows,
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_rollup_check",
        "leaf_account_claims",
        "keep_latest_filings",
        "year_to_date_to_quarter",
        "match_reversals",
        "find_double_loads",
        "audit_sample",
    ],
)
def test_on_skewed_tables_without_broadcasts(spark, large_scale, skewed_dir, name):
    assert_expected_result(name, JOBS[name](spark, skewed_dir), skewed_dir)
