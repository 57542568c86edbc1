"""Test replacing PII with surrogates. All names, addresses, numbers and credentials here are synthetic."""

import hmac
import re

import pytest
from pyspark.sql import functions as F

from quarterbook.llm.entities import GIVEN_NAMES
from quarterbook.llm.pii import replace_personal_data, run_replace_personal_data
from quarterbook.llm.surrogates import hmac_sha256
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    edge_case_documents,
    uses_python_udf,
)
from tests.support.tables import assert_same_rows, read_rows

# Each example is (entity kind, prefix to preserve, mention to replace).
PII_EXAMPLES = [
    ("email", "", "jo.doe+7@mail3.example.com"),
    ("email", "", "ИВАН@почта.example"),
    ("ipv4", "", "192.0.2.17"),
    ("ipv6", "", "2001:db8:0:0:1a2b:3c4d:0:17"),
    ("card", "", "4000000000000002"),
    ("card", "", "5100-0000-0000-0009"),
    ("card", "", "3700 000000 00002"),
    ("national_id", "", "000-12-3456"),
    ("national_id", "", "000.111.222-33"),
    ("phone", "", "+1 (202) 555-0143"),
    ("phone", "", "202.555.0178"),
    ("phone", "", "+44 20 7946 0958"),
    ("iban", "", "DE00 1234 5678 0000 0000 99"),
    ("secret", 'token = "', "0123456789abcdef0123"),
    ("secret", "DB_PASSWORD=", "NotReal-12"),
    ("secret", "AKIA", "MADEUP0123456789"),
    ("secret", "ghp_", "madeUpMadeUpMadeUp0123"),
    ("name", "Dr. ", "Quorble"),
]
NON_PII_TEXTS = [
    "Licensed under CC BY-NC 4.0, the General Public License, version 3.",
    "Version 1.2.3.4.5 of 2024-01-31 at 10:30:15 costs 1,299.00, and pi is 3.14159265358979323.",
    "999.1.1.1, me@home, @handle, the secret: patience, ISBN 9780000000002, Maria Maria",
]


def collect_surrogates(spark, texts, key="test key"):
    rows = (
        replace_personal_data(documents(spark, texts), key).orderBy("doc_id").collect()
    )
    return [
        [row.text[span.start : span.start + span.length] for span in row.entities]
        for row in rows
    ]


def shape(text):
    for char_class, placeholder in (
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
        ("[А-Я]", "Я"),
    ):
        text = re.sub(char_class, placeholder, text)
    return text


def test_replaces_each_entity_kind_preserving_format_and_surrounding_text(
    spark, without_python
):
    texts = [
        f"Über 🙂 {prefix}{mention}, {prefix}{mention}.\nEnd"
        for _, prefix, mention in PII_EXAMPLES
    ]
    replaced = replace_personal_data(
        documents(spark, texts + NON_PII_TEXTS), "test key"
    )
    assert not uses_python_udf(replaced)
    rows = replaced.orderBy("doc_id").collect()
    assert [(row.text, row.entities) for row in rows[len(texts) :]] == [
        (text, []) for text in NON_PII_TEXTS
    ]
    for (kind, _, mention), text, row in zip(PII_EXAMPLES, texts, rows):
        assert [span.kind for span in row.entities] == [kind, kind], mention
        (surrogate,) = {
            row.text[span.start : span.start + span.length] for span in row.entities
        }
        assert (
            surrogate != mention
            and shape(surrogate) == shape(mention)
            and row.text == text.replace(mention, surrogate)
        )
        compact = re.sub("[ -]", "", surrogate)
        if kind == "card":
            assert (
                sum(
                    sum(divmod(int(digit) * (1 + i % 2), 10))
                    for i, digit in enumerate(compact[::-1])
                )
                % 10
                == 0
            )
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(symbol, 36)) for symbol in compact[4:] + compact[:4]
                    )
                )
                % 97
                == 1
            )
        if kind == "ipv4":
            assert max(map(int, surrogate.split("."))) < 255


def test_name_surrogates_preserve_gender_and_script_and_match_across_mentions(spark):
    texts = [
        "Maria Quorble met John Quorble. Quorble and Maria left.",
        "Ольга Кворблова",
        "Νικόλαος Κουορμπλης",
    ]
    (
        (maria, surname, john, *later_mentions),
        (olga, russian_surname),
        (nikolaos, greek_surname),
    ) = collect_surrogates(spark, texts)
    assert later_mentions == [surname, surname, maria] and (maria, john, surname) != (
        "Maria",
        "John",
        "Quorble",
    )
    assert (
        maria in GIVEN_NAMES["latin", "female"].split()
        and john in GIVEN_NAMES["latin", "male"].split()
    )
    assert olga in GIVEN_NAMES["cyrillic", "female"].split() and re.fullmatch(
        "[А-Я][а-я]{5}ова", russian_surname
    )
    assert nikolaos in GIVEN_NAMES["greek", "male"].split() and re.fullmatch(
        "[Α-Ω][α-ω]{7}ης", greek_surname
    )


def test_surrogates_are_consistent_across_documents_and_formatting(spark):
    texts = [
        "4000000000000002 jo@site.example",
        "4000 0000 0000 0002 JO@SITE.EXAMPLE al@site.example",
    ]
    (card, email), (spaced_card, uppercase_email, same_domain_email) = (
        collect_surrogates(spark, texts)
    )
    assert (spaced_card.replace(" ", ""), uppercase_email) == (card, email.upper())
    assert (
        same_domain_email != email
        and same_domain_email.split("@")[1] == email.split("@")[1]
    )
    assert collect_surrogates(spark, texts, "another key")[0] != [card, email]


def test_surrogates_in_small_value_space_are_unique_and_exclude_originals(
    spark, large_scale
):
    # This format allows only ten addresses per host, and the input already uses six at the first host.
    emails = [
        f"{digit}@{host}.example"
        for host, count in enumerate((6, 2, 2), start=1)
        for digit in range(count)
    ]
    names = [f"{first}{second}" for first in "AEIOU" for second in "aeio"]
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    surrogates = [
        value
        for (value,) in collect_surrogates(
            spark, [*emails, *(f"Mr. {name}" for name in names), *addresses]
        )
    ]
    assert len(set(surrogates)) == len(surrogates) and not set(surrogates) & {
        *emails,
        *names,
        *addresses,
    }


def test_preserves_edge_case_rows_and_replaces_all_mentions_in_long_text(spark):
    docs = edge_case_documents(spark)
    replaced = replace_personal_data(docs.withColumn("entities", F.lit(1)))
    assert_same_rows(replaced.filter("size(entities) = 0").drop("entities"), docs)
    assert_colliding_columns_preserved(replaced)

    long_text = "é 192.0.2.1 " * 20_000
    rows = [
        (None, long_text),
        (None, long_text),
        (None, "192.0.2.1"),
        (1, "192.0.2.1"),
        (1, "at 192.0.2.1"),
    ]
    surrogates = collect_surrogates(spark, rows)
    assert (
        sorted(map(len, surrogates)) == [1, 1, 1, 20_000, 20_000]
        and len({value for row in surrogates for value in row}) == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_surrogates(spark, [], key=None) == []


@pytest.mark.parametrize("key", [b"short", b"long" * 40])
def test_hmac_sha256_matches_stdlib(spark, key):
    (digest,) = spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()
    assert digest == hmac.digest(key, "é".encode(), "sha256").hex()


def test_replaces_all_sample_pii_deterministically(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@[\w.]+\w|(?:\d+\.){3}\d+|\(\d+\) \d+-\d+|\b\d{16}\b|\b[0-9a-fA-F]{18,}|AKIA\w+"
    )
    before = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    after, rerun = (
        dict(run_replace_personal_data(spark, sample_dir)["doc_id", "text"].collect())
        for _ in range(2)
    )
    assert after == rerun and after != before
    for doc_id, text in before.items():
        values = pii_pattern.findall(text)
        assert not any(value in after[doc_id] for value in values) and (
            values or after[doc_id] == text
        )
