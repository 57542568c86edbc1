"""Tests for batch job options and side outputs (files and metrics)."""

import json
from datetime import datetime

from quarterbook.accounts.filings import keep_latest_filings
from quarterbook.plans.consolidate import run_consolidate_expenses
from quarterbook.plans.enrich import run_enrich_and_validate
from quarterbook.quality.deliveries import run_quality_summary
from quarterbook.quality.fact import first_digit_audit
from quarterbook.quality.ledgers import run_audit_ledger_amounts
from quarterbook.serving.search import run_list_insurers
from quarterbook.sources.files import read_metrics
from quarterbook.sources.stage_files import read_consolidated_file
from quarterbook.sources.tables import read_table
from tests.support.expected import assert_expected_result
from tests.support.tables import assert_same_rows, write_tables


def test_drop_zeros_still_reports_zero_line_count(spark, awkward_dir, tmp_path):
    all_df = run_consolidate_expenses(spark, awkward_dir)
    nonzero_df = run_consolidate_expenses(
        spark, awkward_dir, str(tmp_path), drop_zeros=True
    )
    zero_df = all_df.filter("amount = 0")
    assert read_metrics(spark, str(tmp_path)) == {
        "lines": all_df.count(),
        "zero_lines": zero_df.count(),
    }
    assert_same_rows(nonzero_df, all_df.exceptAll(zero_df))
    written_df = read_consolidated_file(spark, f"{tmp_path}/consolidated.csv")
    assert_same_rows(
        written_df.select("registry_id", "amount"),
        nonzero_df.select("registry_id", "amount"),
    )


def test_enrichment_reports_control_counts_and_first_only_prevents_join_fanout(
    spark, awkward_dir, tmp_path
):
    counts = run_quality_summary(spark, awkward_dir).first()
    run_enrich_and_validate(spark, awkward_dir, str(tmp_path))
    assert read_metrics(spark, str(tmp_path)) == {
        "usable_lines": counts.usable_count,
        "enriched_lines": counts.enriched_count,
        "invalid_or_unmatched_lines": counts.invalid_cnpj_count,
    }
    first_match_df = run_enrich_and_validate(spark, awkward_dir, first_only=True)
    assert first_match_df.count() == counts.usable_count < counts.enriched_count


def test_unparseable_balances_are_quarantined_verbatim(spark, awkward_dir, tmp_path):
    outcomes = run_audit_ledger_amounts(spark, awkward_dir, str(tmp_path)).collect()
    raw_balances = [
        row.balance_text
        for row in spark.read.parquet(f"{tmp_path}/quarantine/amounts").collect()
    ]
    assert set(raw_balances) == {
        "R$ 5,00",
        "5,00-",
        "1,0,0",
        "99.999.999.999.999.999,00",
    }
    assert len(raw_balances) == sum(
        row.line_count for row in outcomes if row.outcome == "unreadable"
    )


def test_keep_latest_filings_is_idempotent(spark, awkward_dir):
    latest_df = keep_latest_filings(read_table(spark, awkward_dir, "ledger_lines"))
    assert_same_rows(keep_latest_filings(latest_df), latest_df)


def test_first_digit_audit_flags_amounts_capped_below_threshold(spark):
    benford_df = spark.range(1000).selectExpr(
        "1 AS registry_id", "pow(10, 2 + id / 250) AS amount"
    )
    capped_df = spark.range(1000).selectExpr(
        "2 AS registry_id", "least(pow(10, 2 + id / 250), 49999) AS amount"
    )
    small_df = spark.range(109).selectExpr("3 AS registry_id", "7D AS amount")
    df = (
        benford_df.union(capped_df)
        .union(small_df)
        .selectExpr("registry_id", "CAST(amount AS DECIMAL(18,2)) AS amount")
    )
    findings = {row.registry_id: row for row in first_digit_audit(df).collect()}
    assert {key: row.is_suspect for key, row in findings.items()} == {
        1: False,
        2: True,
        3: None,
    }
    assert (findings[3].amount_count, findings[3].is_testable) == (109, False)
    assert findings[2].excess_digit == 4


def test_list_responses_preserve_nulls_and_do_not_split_large_pages(spark, tmp_path):
    count, now = 2001, datetime(2025, 1, 1)
    requests = [
        (1, now, "list", None, 2, 1),
        (2, now, "list", None, 1, 10**9),
        (3, now, "list", None, 0, 5),
    ]
    data_dir = write_tables(
        tmp_path, insurers=[(key,) for key in range(count)], api_requests=requests
    )
    assert_expected_result(
        "list_insurers", run_list_insurers(spark, data_dir, f"{tmp_path}/out"), data_dir
    )

    part_files = (tmp_path / "out" / "answers.json").glob("part-*")
    responses = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    small_page, large_page = sorted(
        responses, key=lambda response: response["request_id"]
    )
    insurer = {
        "registry_id": 1,
        "cnpj": None,
        "legal_name": None,
        "modality": None,
        "state_code": None,
    }
    assert small_page == {
        "request_id": 1,
        "data": [insurer],
        "total": count,
        "page": 2,
        "limit": 1,
    }
    assert [record["registry_id"] for record in large_page["data"]] == list(
        range(count)
    )
    assert read_metrics(spark, f"{tmp_path}/out") == {"rejected_requests": 1}
