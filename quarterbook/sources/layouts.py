"""Formats and column names of the regulator's published files and of the files exchanged between pipeline stages."""

from typing import NamedTuple

LATIN_1 = "ISO-8859-1"
LEDGER_SUFFIXES = (".csv", ".txt")

# Options for a lossless CSV round trip. With the defaults, Spark trims whitespace, escapes with a backslash
# and drops NUL characters.
CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Layout(NamedTuple):
    """A file layout: the header aliases of each column, in priority order, and the required columns."""

    aliases: dict[str, tuple[str, ...]]
    required: tuple[str, ...]


# Header names of the published ledger and registry files.
LEDGER_LAYOUT = Layout(
    aliases={
        "registry_text": ("REG_ANS",),
        "account_code": ("CD_CONTA_CONTABIL",),
        "description": ("DESCRICAO",),
        "balance_text": ("VL_SALDO_FINAL",),
    },
    required=("account_code", "balance_text"),
)
REGISTRY_LAYOUT = Layout(
    aliases={
        "registry_text": (
            "REGISTRO_OPERADORA",
            "REG_ANS",
            "CD_OPERADORA",
            "REGISTRO",
            "REGISTRO_ANS",
        ),
        "cnpj": ("CNPJ",),
        "legal_name": ("RAZAO_SOCIAL",),
        "modality": ("MODALIDADE",),
        "state_code": ("UF",),
    },
    required=("registry_text",),
)

# Header names of the three stage files, in column order.
CONSOLIDATED_HEADER = {
    "cnpj": "CNPJ",
    "legal_name": "RazaoSocial",
    "period_label": "Trimestre",
    "fiscal_year": "Ano",
    "amount": "ValorDespesas",
}
ENRICHED_HEADER = CONSOLIDATED_HEADER | {
    "registry_id": "RegistroANS",
    "modality": "Modalidade",
    "state_code": "UF",
    "cnpj_valid": "CNPJ_Valido",
}
REPORT_HEADER = {
    "legal_name": "RazaoSocial",
    "state_code": "UF",
    "cnpj": "CNPJ",
    "total_amount": "DespesaTotal",
    "quarterly_mean": "MediaTrimestral",
    "quarterly_stddev": "DesvioPadraoTrimestral",
}
