"""Check-digit validation for the CNPJ, Brazil's company tax id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CNPJ_LENGTH = 14
ROOT_LENGTH = 8

# Official weights of the digits that precede the first and the second check digit.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

VALID = "valid"


def tax_id_validation_status(column: str) -> Column:
    """Return the first validation rule that a digits-only column fails, or ``valid``. Never returns null."""
    digits = f"`{column}`"
    return F.expr(f"""CASE
            WHEN {digits} IS NULL THEN 'missing'
            WHEN length({digits}) <> {CNPJ_LENGTH} THEN 'wrong_length'
            WHEN {digits} = repeat(left({digits}, 1), {CNPJ_LENGTH}) THEN 'same_digits'
            WHEN {_check_digit_mismatch_sql(digits, FIRST_CHECK_WEIGHTS)} THEN 'first_check'
            WHEN {_check_digit_mismatch_sql(digits, SECOND_CHECK_WEIGHTS)} THEN 'second_check'
            ELSE '{VALID}'
        END""")


def is_valid_tax_id(column: str) -> Column:
    """Check whether a digits-only column passes every validation rule. Never returns null."""
    return tax_id_validation_status(column) == VALID


def _check_digit_mismatch_sql(digits: str, weights: tuple[int, ...]) -> str:
    *base_digits, check_digit = (
        f"(ascii(substr({digits}, {pos}, 1)) - 48)"
        for pos in range(1, len(weights) + 2)
    )
    weighted_sum = " + ".join(
        f"{weight} * {digit}" for weight, digit in zip(weights, base_digits)
    )
    # Modulo 11 checksum: the check digit brings the sum to a multiple of 11, with 10 mapped to 0.
    return f"pmod(-({weighted_sum}), 11) % 10 <> {check_digit}"
