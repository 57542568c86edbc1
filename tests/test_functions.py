"""Unit tests for column functions. All tax IDs and URLs are synthetic."""

import html
import unicodedata
from decimal import Decimal as D

from pyspark.sql import functions as F

from quarterbook.functions.claims import is_claims_line
from quarterbook.functions.insurers import (
    clean_state_code,
    registry_id_from_name,
    registry_id_from_text,
)
from quarterbook.functions.links import hrefs, resolve_link
from quarterbook.functions.money import (
    brazilian_amount,
    format_currency,
    growth_percent,
    plain_amount,
)
from quarterbook.functions.statistics import array_median
from quarterbook.functions.text import fold_case_and_accents
from quarterbook.quality.tax_ids import validate_tax_ids
from tests.support.tables import table


def assert_maps(spark, expression, cases, data_type="STRING"):
    df = table(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", expression).collect()) == cases


def test_parses_plain_amounts(spark):
    cases = {
        "1234.5": D("1234.50"),
        " +.5\t": D("0.50"),
        "1.": D(1),
        "2.5e3": D(2500),
        "1E+002": D(100),
        "0.005": D("0.01"),
        "-0.005": D("-0.01"),
        "9999999999999999.994": D("9999999999999999.99"),
        "0e400": D(0),
        "1e-999999999": D(0),
        "9999999999999999.995": None,
        "1e999999999": None,
        "1,5": None,
        "nan": None,
        "1d": None,
        ".": None,
        "1\x00": None,
        "\N{ARABIC-INDIC DIGIT ONE}": None,
        "": None,
        None: None,
    }
    assert_maps(spark, plain_amount("value"), cases)


def test_parses_brazilian_amounts(spark):
    cases = {
        "1.234,56": D("1234.56"),
        "-0,50": D("-0.5"),
        "1.000": D(1000),
        "12.5": D(125),
        "1,005": D("1.01"),
        "R$ 5,00": None,
        "(5,00)": None,
        "5,00-": None,
        "1,0,0": None,
    }
    assert_maps(spark, brazilian_amount("value"), cases)


def test_formats_currency(spark):
    cases = {
        D("1234.5"): "R$ 1.234,50",
        D("1234.5678"): "R$ 1.234,568",
        D("0.0125"): "R$ 0,013",
        D("-0.5"): "R$ -0,50",
        D("-0.0001"): "R$ 0,00",
        D("9999999999999999.99"): "R$ 9.999.999.999.999.999,99",
        None: None,
    }
    assert_maps(spark, format_currency("value"), cases, "DECIMAL(20,4)")


def test_amounts_round_trip_through_formatting_and_parsing(spark):
    amounts = spark.range(5000).selectExpr(
        "CAST(xxhash64(id) % bigint(pow(10, id % 19)) * 0.01 AS DECIMAL(18,2)) AS a"
    )
    assert amounts.filter(
        ~brazilian_amount(format_currency("a", prefix="")).eqNullSafe(F.col("a"))
    ).isEmpty()


def test_equal_ratios_give_equal_growth(spark):
    pairs = spark.range(1, 3000).selectExpr("id * 0.03 AS first", "id * 0.07 AS last")
    assert (
        pairs.select(growth_percent(F.col("first"), F.col("last"))).distinct().count()
        == 1
    )


def test_parses_registry_id_from_text(spark):
    invalid_ids = ["0" * 19, "7\x85", "7\x00", "-7", "+7", "7.0", "", None]
    cases = {
        " 007\n": 7,
        "\x0b8\f\r": 8,
        "0": 0,
        "9" * 18: 10**18 - 1,
    } | dict.fromkeys(invalid_ids)
    assert_maps(spark, registry_id_from_text("value"), cases)


def test_extracts_registry_id_from_name(spark):
    cases = {
        "Reg. ANS 123456.0": 123456,
        "Reg. ANS x Reg. ANS 02 Reg. ANS 3": 2,
        f"Reg. ANS {'1' * 19} Reg. ANS 3": None,
        "Reg. ANS nan": None,
        "reg. ans 1": None,
        "RegX ANS 1": None,
        "Desconhecida": None,
        None: None,
        "ver\nReg. ANS 4": 4,
        f"Reg. ANS {'9' * 18}": 10**18 - 1,
    }
    assert_maps(spark, registry_id_from_name("value"), cases)


def test_cleans_state_codes(spark):
    cases = {
        "SP": "SP",
        "SPX": "SP",
        "sp": "sp",
        "N/Dx": "N/",
        "": "",
        "N/D": None,
        "nan": None,
        "Norte": None,
    }
    assert_maps(spark, clean_state_code("value"), cases)


def test_tax_id_validation_findings(spark):
    cases = {
        "11.222.333/0001-81": "valid",
        "x11222333000181y": "valid",
        "00000001000136": "valid",
        "11222333000171": "first_check",
        "11222333000182": "second_check",
        "00000000000000": "same_digits",
        "1000136": "wrong_length",
        "112223330001810": "wrong_length",
        "N/D": "wrong_length",
        None: "missing",
    }
    validated = validate_tax_ids(
        table(spark, "cnpj STRING", [(cnpj,) for cnpj in cases])
    ).collect()
    assert {row.cnpj: row.finding for row in validated} == cases
    assert all(row.cnpj_valid is (row.finding == "valid") for row in validated)


def test_each_cnpj_base_has_exactly_one_valid_pair_of_check_digits(spark):
    candidates = spark.range(100, 30_000).selectExpr(
        "format_string('%012d%02d', id DIV 100 * 7919, id % 100) AS cnpj"
    )
    valid = validate_tax_ids(candidates).filter("cnpj_valid")
    assert (
        valid.count()
        == valid.select(F.substring("cnpj", 1, 12)).distinct().count()
        == 299
    )


def test_claims_filter_distinguishes_missing_description_column_from_null(spark):
    lines = [
        ("411", None, False),
        ("411", None, True),
        ("411", "sinistros", True),
        (" 411", "EVENTO", True),
    ]
    ledger = table(
        spark, "account_code STRING, description STRING, has_description BOOLEAN", lines
    )
    assert [tuple(row) for row in ledger.filter(is_claims_line()).collect()] == [
        lines[0],
        lines[2],
    ]


def test_case_and_accent_folding_matches_unicode_decomposition(spark):
    def normalize(text):
        return "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c)[0] != "M"
        ).lower()

    unicode_3_2_chars = [
        c
        for c in map(chr, range(0x20, 0xD7A4))
        if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    texts = [
        " ".join(unicode_3_2_chars[start : start + 50])
        for start in range(0, len(unicode_3_2_chars), 50)
    ]
    assert_maps(
        spark,
        fold_case_and_accents("value"),
        {text: normalize(text) for text in ["SAÚDE Nº 1", "", *texts]},
    )


def test_extracts_hrefs_from_anchor_tags(spark):
    cases = {
        """<a href="a"><A HREF='b'><a class=x href=c/ ><a><a href>""": [
            "a",
            "b",
            "c/",
            "",
            "",
        ],
        """<a data-href="no" title="a > b" hreflang=pt\n href = " yes ">""": [" yes "],
        """<!-- <a href="no"> --><script>"<a href='no'>"</script><abbr href="no"><p title="<a href='no'>">""": [],
        """<a title="<!--" href="a"><scripted><a href="b"><!-- <a href="no">""": [
            "a",
            "b",
        ],
        '<a href="never closed>': [],
        None: None,
    }
    assert_maps(spark, hrefs("value"), cases)


def test_decodes_html_character_references_in_hrefs(spark):
    texts = [
        "a&amp;b",
        "&amp;lt;",
        "&#49;&#x54;&#X1F600;",
        "&ccedil;&sol;",
        "&#0;&#xD800;&#99999999999;",
    ]
    cases = {
        f'<a href="{text}">': [html.unescape(text)]
        for text in [*texts, "&#150;", "&x;&", "a&#b", "&amp b"]
    }
    assert_maps(
        spark, hrefs("value"), cases | {'<a href="?a=1&copy=2">': ["?a=1&copy=2"]}
    )


def test_parses_large_and_malformed_pages_without_truncation(spark):
    pages = [
        "<a " + "x=1 " * 200_000 + "href=last>",
        "<a href=x>" * 200_000,
        "<a " * 200_000,
        "<!--" * 200_000,
    ]
    sizes = (
        table(spark, "html STRING", [(page,) for page in pages])
        .select(F.size(hrefs("html")))
        .collect()
    )
    assert [size for (size,) in sizes] == [1, 200_000, 0, 0]


def test_resolves_relative_and_absolute_links(spark):
    cases = {
        "../x": "https://h.example/a/../x",
        "/x": "https://h.example/x",
        "http://o.example/": "http://o.example/",
    }
    links = table(
        spark,
        "page STRING, href STRING",
        [("https://h.example/a/", href) for href in cases],
    )
    assert dict(links.select("href", resolve_link("page", "href")).collect()) == cases


def test_array_median(spark):
    arrays = table(spark, "values ARRAY<INT>", [([3, 1, 2],), ([4, 1, 2, 9],), ([],)])
    assert [
        median for (median,) in arrays.select(array_median(F.col("values"))).collect()
    ] == [2, 3, None]
