"""Column expressions to parse insurer registry ids from text or placeholder names, and to clean state codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.schemas import NOT_AVAILABLE

# Placeholders for the legal name until the registry supplies it.
NAME_PREFIX = "Reg. ANS "
UNKNOWN_NAME = "Desconhecida"

# Sentinel values for a missing state in source files, in full and truncated to two characters.
MISSING_STATES = (NOT_AVAILABLE, "nan", "None")
TRUNCATED_MISSING_STATES = ("No", "na")


def registry_id_from_text(column: str = "registry_text") -> Column:
    """Parse 1 to 18 digits as an id, allowing surrounding whitespace and leading zeros. Returns null otherwise."""
    text = F.col(column)
    return F.when(text.rlike(r"\A\s*+\d{1,18}\s*+\z"), text.try_cast("bigint"))


def registry_id_from_name(name: Column | str = "legal_name") -> Column:
    """Extract the id from the first ``Reg. ANS <digits>`` in a name. Returns null if absent or over 18 digits."""
    id_pattern = rf"(?s)\A(?>.*?\Q{NAME_PREFIX}\E(?=\d))(\d{{1,18}}+)(?!\d)"
    return F.get(F.regexp_extract_all(name, F.lit(id_pattern), 1), 0).cast("bigint")


def placeholder_name(registry_id: Column | str = "registry_id") -> Column:
    """Build a placeholder name from the registry id, falling back to ``UNKNOWN_NAME`` if the id is null."""
    return F.coalesce(F.concat(F.lit(NAME_PREFIX), registry_id), F.lit(UNKNOWN_NAME))


def fill_not_available(text: Column | str) -> Column:
    """Replace null with ``N/D``."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def clean_state_code(column: str = "state_code") -> Column:
    """Truncate a state to the two characters stored in the dimension table; missing-value sentinels become null."""
    code = F.substring(column, 1, 2)
    return F.when(
        ~(F.col(column).isin(*MISSING_STATES) | code.isin(*TRUNCATED_MISSING_STATES)),
        code,
    )
