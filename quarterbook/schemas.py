"""Explicit schemas for the input tables. The library never uses schema inference."""

TABLE_SCHEMAS = {
    "listing_pages": "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, html STRING",
    "ledger_archives": "archive_id BIGINT, url STRING, landed_at TIMESTAMP_NTZ, file_bytes BINARY",
    "registry_files": "file_id BIGINT, url STRING, landed_at TIMESTAMP_NTZ, file_bytes BINARY",
    "ledger_lines": """
        line_id BIGINT, registry_text STRING, account_code STRING, description STRING, balance_text STRING,
        has_description BOOLEAN, fiscal_year INT, fiscal_quarter INT, period_label STRING, source_file STRING,
        landed_at TIMESTAMP_NTZ""",
    "registry_rows": """
        line_no BIGINT, registry_text STRING, cnpj STRING, legal_name STRING, modality STRING, state_code STRING""",
    "registry_snapshots": """
        entry_id BIGINT, snapshot_date DATE, registry_text STRING, cnpj STRING, legal_name STRING,
        modality STRING, state_code STRING""",
    "staged_expenses": """
        line_no BIGINT, cnpj STRING, legal_name STRING, period_label STRING, fiscal_year INT, fiscal_quarter INT,
        amount_text STRING""",
    "insurers": "registry_id BIGINT, cnpj STRING, legal_name STRING, modality STRING, state_code STRING",
    "expenses": """
        expense_id BIGINT, registry_id BIGINT, period_label STRING, fiscal_year INT, fiscal_quarter INT,
        amount DECIMAL(18,2), loaded_at TIMESTAMP_NTZ""",
    "api_requests": """
        request_id BIGINT, requested_at TIMESTAMP_NTZ, endpoint STRING, search_text STRING, page_no INT,
        page_size INT, cnpj STRING""",
}

QUARTER = ("fiscal_year", "fiscal_quarter")
INSURER_ATTRIBUTES = ("cnpj", "legal_name", "modality", "state_code")
INSURER_COLUMNS = ("registry_id", *INSURER_ATTRIBUTES)

# Placeholder for missing attributes in exchange files and reports.
NOT_AVAILABLE = "N/D"
