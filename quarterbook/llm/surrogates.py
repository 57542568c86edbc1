"""Keyed stand-ins for personal data that look like what they replace, made with built-in functions only.

An entity is a ``kind`` and a canonical ``value``, the mention without its case and, for numbers, its layout. Its
surrogate has the same canonical form, and is dressed like each mention when it is put into a text.
"""

import hmac
from hashlib import sha256
from itertools import chain, count
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.entities import GIVEN_NAMES
from quarterbook.operators.columns import union_all
from quarterbook.session import materialize_observed

# Each class of characters, and the characters that may replace one of them. The first class that fits applies.
_REPLACEMENTS = (
    (r"\p{N}", digits),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文平"),
    (r"\p{L}", "bcdfghjklmnprstvz"),
)
_HEX_REPLACEMENTS = (("[0-9]", digits), ("[a-f]", "abcdef"))
# The endings by which Slavic and Greek surnames show their bearer's gender.
_GENDERED_SUFFIX = "(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|η|ov[aá]?|sk[ia])$"
_FORMATTED_KINDS = ("card", "iban", "national_id", "phone")
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def canonical_value(kind: Column, mention: Column) -> Column:
    """What all mentions of one entity have in common."""
    return F.lower(
        F.when(
            kind.isin(*_FORMATTED_KINDS), F.regexp_replace(mention, "[ ().-]", "")
        ).otherwise(mention)
    )


def match_mention_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Give a surrogate the separators and the capitals of one mention."""
    separators = F.split(mention, "[0-9A-Za-z+]")
    symbols = F.split(surrogate, "")
    laid_out = F.array_join(
        F.zip_with(
            separators, symbols, lambda gap, symbol: F.concat_ws("", gap, symbol)
        ),
        "",
    )
    shaped = F.when(kind.isin(*_FORMATTED_KINDS), laid_out).otherwise(surrogate)
    cased = F.zip_with(
        F.split(mention, ""),
        F.split(shaped, ""),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return F.array_join(cased, "")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Give each of the distinct ``entities(kind, value)`` a ``surrogate`` that no other entity has.

    Listed given names are permuted within their script and gender. Every other surrogate also differs from all
    real values: an entity whose draw is taken draws again. After eight draws its format counts as exhausted, and
    each further draw is one character longer.
    """
    stand_in = F.try_element_at(
        _given_name_map(key), F.when(F.col("kind") == "name", F.col("value"))
    )
    given_names = entities.withColumn("surrogate", stand_in).filter(
        "surrogate IS NOT NULL"
    )
    listed = entities.sparkSession.range(1).select(
        F.lit("name"), F.explode(F.map_keys(_given_name_map(key)))
    )
    taken = entities.union(listed).toDF("kind", "surrogate")

    waiting = entities.filter(stand_in.isNull())
    assigned = [given_names]
    first_claim = (
        F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(F.asc_nulls_first("value"))
        )
        == 1
    )
    for attempt in count():
        claims = union_all(
            waiting.withColumn("surrogate", _generate_candidate(key, attempt)), taken
        )
        checked, seen = materialize_observed(
            claims.withColumn("is_free", first_claim).filter("value IS NOT NULL"),
            clashes=F.count_if(~F.col("is_free")),
        )
        assigned.append(checked.filter("is_free").drop("is_free"))
        if not seen["clashes"]:
            return union_all(*assigned)
        waiting = checked.filter("NOT is_free").select("kind", "value")
        taken = taken.union(assigned[-1].select("kind", "surrogate"))


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA-256 of a text, in hex."""
    block = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def _given_name_map(key: bytes) -> Column:
    """Maps each listed name to the next one in a keyed order of its list, so never to itself."""
    pairs = []
    for names in GIVEN_NAMES.values():
        ring = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += zip(ring, ring[1:] + ring[:1])
    return F.create_map(*map(F.lit, chain.from_iterable(pairs)))


def _generate_candidate(key: bytes, attempt: int) -> Column:
    """One candidate for the entity in the columns ``kind`` and ``value``."""
    kind, value = F.col("kind"), F.col("value")
    seed = hmac_sha256(key, F.concat_ws("/", F.lit(attempt), kind, value))
    extra = max(attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS, 0)

    def part(pattern: str) -> Column:
        return F.regexp_extract(value, pattern, 0)

    def redrawn(
        pattern: str, filler: str = "0", replacements: tuple = _REPLACEMENTS
    ) -> Column:
        """The value without the parts that match, scrambled."""
        return _scramble(
            F.concat(F.regexp_replace(value, pattern, ""), F.lit(filler * extra)),
            seed,
            replacements,
        )

    # A host gets one stand-in for all its addresses.
    host = part(r"@.*\.")
    dialling_prefix = r"^(?:\+[17]|\+\d\d|0)"
    port = F.concat(F.lit(":"), redrawn(".+")) if extra else F.lit("")
    return (
        F.when(
            kind == "name",
            F.concat(redrawn(_GENDERED_SUFFIX, "e"), part(_GENDERED_SUFFIX)),
        )
        .when(
            kind == "email",
            F.concat(
                redrawn("@.*"), _scramble(host, hmac_sha256(key, host)), part(r"[^.]+$")
            ),
        )
        .when(
            kind == "phone", F.concat(part(dialling_prefix), redrawn(dialling_prefix))
        )
        .when(kind == "card", _with_luhn_digit(F.concat(part("^."), redrawn("^.|.$"))))
        .when(kind == "iban", _with_iban_digits(part("^.."), redrawn("^....")))
        .when(kind == "ipv4", F.concat(_randomize_octets(value, seed), port))
        .when(
            value.rlike("^[0-9a-f:-]+$"), redrawn("^$", replacements=_HEX_REPLACEMENTS)
        )
        .otherwise(redrawn("^$"))
    )


def _scramble(
    text: Column, seed: Column, replacements: tuple = _REPLACEMENTS
) -> Column:
    """Replace each character by a drawn one of its class. Punctuation stays."""

    def replace(character: Column, position: Column) -> Column:
        pool = F.coalesce(
            *(F.when(character.rlike(members), pool) for members, pool in replacements),
            character
        )
        return F.substring(
            pool,
            (F.pmod(F.xxhash64(seed, position), F.length(pool)) + 1).cast("int"),
            F.lit(1),
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("."), 0), replace), ""
    )


def _randomize_octets(address: Column, seed: Column) -> Column:
    """Replace each octet by one from 1 to 254 with as many digits."""

    def replace(octet: Column, position: Column) -> Column:
        least, choices = (
            F.element_at(F.lit(values), F.length(octet))
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return (least + F.pmod(F.xxhash64(seed, position), choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace), ".")


def _with_luhn_digit(body: Column) -> Column:
    def term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), term),
        F.lit(0),
        lambda so_far, t: so_far + t,
    )
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(country: Column, account: Column) -> Column:
    def append(remainder: Column, symbol: Column) -> Column:
        number = F.conv(symbol, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), append
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
