"""PII and secret detection in text, using only built-in Spark functions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common given names by script and gender, used both for detection and as replacement values.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Beatriz Camille Carmen Claire Elizabeth Emma Greta Isabel Jane Jennifer Julia "
    "Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Antonio Carlos Daniel David Diego Francisco Hans Jacques James João John José Juan Klaus "
    "Louis Lucas Michael Miguel Paul Pedro Peter Pierre Richard Robert Thomas William",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}


class Detector(NamedTuple):
    """An entity pattern: a ``value`` regex preceded by an optional ``cue`` regex that is not part of the mention."""

    kind: str
    value: str
    cue: str = ""


_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NUMBER_START = r"(?<!\d\.)"
_NUMBER_END = r"(?![\p{L}\p{N}]|\.\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_SECRET_NAME = (
    "(?i:token|secret|password|passwd|(?:api|access|private|secret)[_-]?key)[\"']?"
)

# All quantifiers are bounded, so matching is linear in the text length. Check digits are not validated,
# since a mistyped number is still personal data.
DETECTORS = (
    Detector(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    ),
    Detector("ipv4", rf"(?=\d){_NUMBER_START}(?:{_OCTET}\.){{3}}{_OCTET}{_NUMBER_END}"),
    Detector("ipv6", rf"{_HEX_GROUP}+(?::{_HEX_GROUP}){{7}}{_WORD_END}"),
    Detector(
        "card",
        rf"(?=\d){_NUMBER_START}(?:\d{{14,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}){_WORD_END}",
    ),
    Detector("card", rf"\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}{_WORD_END}"),
    Detector(
        "national_id", rf"\d{{3}}(?:-\d\d-\d{{4}}|\.\d{{3}}\.\d{{3}}-\d\d){_WORD_END}"
    ),
    Detector(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,5}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}(?!\d)",
    ),
    Detector("phone", rf"\+\d(?:[ -]?\d){{7,14}}{_NUMBER_END}"),
    Detector(
        "iban",
        rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}})(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?{_WORD_END}",
    ),
    Detector(
        "secret",
        r"[\w+/-][\w+/=.-]{4,2046}[\w+/=-]",
        _SECRET_NAME + r"(?: ?= ?|: ?(?=\S{0,64}\d))[\"']?",
    ),
    Detector("secret", f"[A-Z0-9]{{16}}{_WORD_END}", "A[KS]IA"),
    Detector(
        "secret", r"(?=[\w-]{0,64}\d)[\w-]{20,255}", "gh[pousr]_|sk[_-]|xox[abp]-"
    ),
)

_NAME = rf"\p{{Lu}}\p{{Ll}}{{1,30}}{_WORD_END}"
_TITLE = r"(?:Mrs?|Ms|Dra?|Prof|Sra?|Mme|Herr|Frau)\.? "
_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
# Each part of a name is a separate entity. A part is a capitalised word after a title, a listed given name
# before a different capitalised word, or a capitalised word directly after the previously matched part.
_NAME_PART = (
    rf"(?=\p{{Lu}})(?:{_TITLE}{_NAME}|(?<given>{_GIVEN_NAME})(?= (?!\k<given>{_WORD_END}){_NAME})"
    rf"|(?<=\G )(?<=\p{{Lu}}\p{{Ll}}{{1,30}} ){_NAME})"
)
_ANY_ENTITY = "|".join(
    [*(f"(?:{d.cue}){d.value}" if d.cue else d.value for d in DETECTORS), _NAME_PART]
)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per entity mention in ``texts(key, text)``.

    The columns are ``key``, the ``position`` among the text's mentions, ``kind``, the verbatim ``mention``, and the
    distance from the end of the previous mention as ``gap_chars`` and ``gap_bytes``. Once a word is detected as
    part of a name, all its other occurrences in the same text are matched too.
    """
    initial_matches = F.regexp_extract_all(
        "text", F.lit(f"{_WORD_START}(?:{_ANY_ENTITY})"), 0
    )
    # The explode blocks predicate pushdown, which would make Spark evaluate the regex twice.
    matched = texts.select(
        "key", "text", F.explode(F.array(initial_matches)).alias("matches")
    ).filter("size(matches) > 0")

    entities = F.transform("matches", lambda match: _classify_match(match))
    names = F.array_distinct(
        F.filter(entities, lambda entity: entity["kind"] == "name")["mention"]
    )
    names_regex = F.array_join(
        F.transform(names, lambda name: F.concat(F.lit("|"), name, F.lit(_WORD_END))),
        "",
    )
    with_pattern = matched.withColumn(
        "pattern",
        F.concat(F.lit(f"{_WORD_START}(?:{_ANY_ENTITY}"), names_regex, F.lit(")")),
    )
    segments = F.arrays_zip(
        F.split("text", F.col("pattern")).alias("gap"),
        F.regexp_extract_all("text", F.col("pattern"), 0).alias("match"),
    )
    mentions = with_pattern.select(
        "key", F.posexplode(segments).alias("position", "piece")
    ).filter("piece.match IS NOT NULL")
    return mentions.withColumn(
        "entity", _classify_match(F.col("piece.match"))
    ).selectExpr(
        "key",
        "position",
        "entity.kind",
        "entity.mention",
        "length(piece.gap) + length(piece.match) - length(entity.mention) AS gap_chars",
        "octet_length(piece.gap) + octet_length(piece.match) - octet_length(entity.mention) AS gap_bytes",
    )


def _classify_match(match: Column) -> Column:
    """Return a struct with the ``kind`` of a match and its ``mention``, excluding the cue."""

    def extract_entity(kind: str, pattern: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract(match, pattern, 1).alias("mention"),
        )

    anchored_patterns = [
        (detector.kind, f"^(?:{detector.cue})({detector.value})$")
        for detector in DETECTORS
    ]
    candidates = (
        F.when(match.rlike(pattern), extract_entity(kind, pattern))
        for kind, pattern in anchored_patterns
    )
    return F.coalesce(*candidates, extract_entity("name", f"^(?:{_TITLE})?(.+)$"))
