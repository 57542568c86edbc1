"""Predicates that identify claims expenses among ledger lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account code prefix for expenses, and the description keywords that identify a claim.
EXPENSE_CLASS = "4"
CLAIM_KEYWORDS = ("evento", "sinistro")


def is_expense_account(prefix: str = EXPENSE_CLASS) -> Column:
    """Check whether the raw ``account_code`` starts with ``prefix``, at any level of the account hierarchy."""
    return F.col("account_code").startswith(prefix)


def mentions_claims(
    text: Column | str = "description", keywords: Sequence[str] = CLAIM_KEYWORDS
) -> Column:
    """Check whether the text contains any of the keywords, ignoring case. Returns null for null text."""
    flags = "(?i)" if all(map(str.isascii, keywords)) else "(?iu)"
    return F.regexp_like(text, F.lit(flags + "|".join(map(re.escape, keywords))))


def is_claims_line(
    prefix: str = EXPENSE_CLASS, keywords: Sequence[str] = CLAIM_KEYWORDS
) -> Column:
    """Match expense lines whose description has a claim keyword or whose source file has no description column."""
    return is_expense_account(prefix) & (
        ~F.col("has_description") | mentions_claims(keywords=keywords)
    )
