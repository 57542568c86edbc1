"""Text normalization: whitespace trimming, case folding and accent removal."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

# Higher Unicode planes contain no cased or decomposable characters.
_FOLDABLE_RANGE = range(0x30000)

# Hangul syllables decompose algorithmically rather than by table lookup (Unicode standard, section 3.12).
_HANGUL_DECOMPOSITION_SQL = """
    CASE WHEN {text} RLIKE '[가-힣]' THEN array_join(transform(regexp_extract_all({text}, '[가-힣]|[^가-힣]+', 0), s ->
        IF(s RLIKE '[가-힣]', decode(unhex(concat(
            hex(4352 + (ascii(s) - 44032) DIV 588),
            hex(4449 + (ascii(s) - 44032) % 588 DIV 28),
            IF((ascii(s) - 44032) % 28 = 0, '', hex(4519 + (ascii(s) - 44032) % 28)))), 'UTF-16BE'), s)), '')
    ELSE {text} END"""


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` removes spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def digits_only(text: Column | str) -> Column:
    """Remove all characters except 0-9. The result is not padded, and nulls are preserved."""
    return F.regexp_replace(text, "[^0-9]+", "")


def has_extension(text: Column | str, extension: str) -> Column:
    """Check whether a filename ends with a dot and the given extension, ignoring case."""
    return F.regexp_like(text, F.lit(rf"(?i)\.{extension}\z"))


def fold_case_and_accents(column: str) -> Column:
    """Decompose, strip combining marks and lowercase, so that ``SAÚDE`` and ``saude`` compare equal."""
    without_marks = F.regexp_replace(
        F.expr(_HANGUL_DECOMPOSITION_SQL.format(text=f"`{column}`")), r"\p{M}+", ""
    )
    return F.translate(without_marks, *_build_fold_table())


@cache
def _build_fold_table() -> tuple[str, str]:
    """Map each accented or uppercase character to its lowercase base letter, using the Unicode database."""
    table = {}
    for character in map(chr, _FOLDABLE_RANGE):
        if unicodedata.decomposition(character) or character != character.lower():
            base = unicodedata.normalize("NFD", character)[0].lower()
            if base != character:
                table[character] = base
    return "".join(table), "".join(table.values())
