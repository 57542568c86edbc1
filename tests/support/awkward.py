"""Generate small edge-case input tables with many nulls, ties, duplicates, gaps and malformed values.

All data is synthetic, including the tax IDs, the URLs and the corrupted files.
"""

import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import build_zip

IDS = [0, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 2**31, 10**18 - 1]
ID_TEXTS = [
    *map(str, IDS),
    "007",
    " 2\t",
    "3\n",
    "",
    None,
    "x1",
    "-1",
    "1.0",
    "1" * 19,
    "\N{ARABIC-INDIC DIGIT ONE}",
]
TAX_IDS = [
    "11222333000181",
    "11.222.333/0002-62",
    "11444777000161",
    "00000001000136",
    "x00000001000136y",
    "11222333000171",
    "11222333000182",
    "00000000000000",
    "1000136",
    "1" * 21,
    "N/D",
    "N/D",
    "",
    None,
]
NAMES = [
    "ALFA SAÚDE",
    "ALFA SAÚDE",
    "Alfa Saude",
    "alfa sau\N{COMBINING ACUTE ACCENT}de",
    "ALFA SAÚDE ",
    "ALFO SAÚDE",
    "100% VIDA_SA",
    'D\'OR; "S.A."\\',
    "LINHA\r\nDUPLA",
    "a",
    "ab",
    "",
    "Reg. ANS 3",
    "MÉDICA " * 40,
    None,
]
MODALITIES = ["Autogestão", "Seguradora", "N/D", "m" * 101, None]
STATES = [
    "SP",
    "SP",
    "SP",
    "RJ",
    "MG",
    "BA",
    "PR",
    "sp",
    " SP",
    "SP/BR",
    "Norte",
    "nan",
    "None",
    "N/D",
    "",
    None,
]
QUARTERS = [
    (2022, 3),
    (2022, 4),
    (2023, 1),
    (2023, 2),
    (2024, 1),
    (2024, 2),
    (2024, 3),
    (2024, 4),
]
CODES = [
    "4",
    "41",
    "411",
    "411101",
    "411102",
    "412101",
    "46",
    "4621",
    "3",
    "311",
    " 411",
    "4.1",
    "",
    None,
]
DESCRIPTIONS = [
    "EVENTOS",
    "Sinistros a liquidar",
    " eVéNtOs ",
    'glosa; "evento"\nreal',
    "Administração",
    "",
    None,
]
BALANCES = [
    "1.234,56",
    "100,00",
    "100,00",
    "-100,00",
    "0,00",
    "-0,004",
    "12.5",
    "1,005",
    " 7,1\t",
    "2,5e2",
    "",
    " ",
    None,
    "R$ 5,00",
    "5,00-",
    "1,0,0",
    "99.999.999.999.999.999,00",
]
AMOUNT_TEXTS = [
    "10",
    "10.00",
    "-10",
    "0",
    "0.0",
    "0.005",
    "2.5e3",
    " 7.25 ",
    "0.01",
    "1,5",
    "nan",
    "1e17",
    "",
    None,
]
AMOUNTS = [
    *map(Decimal, ("10", "10", "-10", "0", "0.01", "7.25", "-0.5", "2500", "33.33")),
    None,
]
SEARCH_TERMS = [
    None,
    "",
    "saude",
    "SAÚDE",
    "u\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING ACUTE ACCENT}",
    "a",
    " ",
    "%",
    "_",
    "___",
    "a%e",
    "sa_de",
    "100%",
    "\\",
    "s.a.",
    "a_%_d",
    "linha__dupla",
    "medica medica medica m",
    "alfa saude x",
]
BASE_TIMESTAMP = datetime(2024, 12, 31, 12)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_keys(count):
        return rng.sample([*range(-5, 2 * count), -(2**63), 2**63 - 1], count)

    def random_timestamp():
        return BASE_TIMESTAMP + timedelta(hours=choice([-9000, 0, 0, 11, 13, 2400]))

    def random_attributes():
        return choice(TAX_IDS), choice(NAMES), choice(MODALITIES), choice(STATES)

    def random_label(quarter):
        return choice(
            [f"{quarter[1]}T{quarter[0]}.zip", f"{quarter[1]}t_{quarter[0]}_v2.ZIP", ""]
        )

    ledger_rows = [
        (
            key,
            choice(ID_TEXTS),
            choice(CODES),
            choice(DESCRIPTIONS),
            choice(BALANCES),
            rng.random() < 0.8,
            *quarter,
            random_label(quarter),
            choice(["a.csv", "b.csv"]),
            random_timestamp(),
        )
        for key in random_keys(700)
        for quarter in [choice(QUARTERS[3:7])]
    ]
    staged_names = [f"Reg. ANS {id_text}" for id_text in ID_TEXTS] + [
        "ver Reg. ANS x Reg. ANS 44",
        "reg. ans 1",
        "",
        None,
    ]
    placeholders = ["N/D", "", None, 'a;"b"\r\n']
    base_attributes = {id_text: random_attributes() for id_text in ID_TEXTS}
    snapshot_dates = [
        date(2022, 12, 31),
        date(2023, 4, 1),
        date(2023, 6, 30),
        date(2024, 2, 2),
        date(2025, 1, 1),
    ]
    pages = _generate_pages(rng)
    return {
        "ledger_lines": ledger_rows
        + rng.sample(ledger_rows, 60)
        + ledger_rows[:1] * 50,
        "registry_rows": [
            (key, choice(ID_TEXTS), *random_attributes()) for key in random_keys(30)
        ],
        "registry_snapshots": [
            (
                key,
                choice(snapshot_dates),
                id_text,
                *choice(
                    [
                        base_attributes[id_text],
                        base_attributes[id_text],
                        random_attributes(),
                    ]
                ),
            )
            for key in random_keys(110)
            for id_text in [choice(ID_TEXTS)]
        ],
        "staged_expenses": [
            (
                key,
                choice(placeholders),
                choice(staged_names),
                random_label(quarter),
                *quarter,
                choice(AMOUNT_TEXTS),
            )
            for key in random_keys(200)
            for quarter in [choice([(2024, 3), (2024, 4), (2025, 1), (2023, 4)])]
        ],
        "insurers": [
            (key, *random_attributes())
            for key in [*sorted(set(IDS) - {5, 6}), -3, *range(100, 112)]
        ],
        "expenses": [
            (
                key,
                choice([*IDS, None]),
                random_label(quarter),
                *quarter,
                choice(AMOUNTS),
                random_timestamp(),
            )
            for key in random_keys(450)
            for quarter in [choice(QUARTERS)]
        ],
        "api_requests": [
            (
                key,
                random_timestamp(),
                choice(["list", "list", "list", "detail", "history", "LIST"]),
                choice(SEARCH_TERMS),
                choice([None, 1, 1, 2, 3, 0, -1, 2**31 - 1]),
                choice([None, 0, 1, 3, -1, 2**31 - 1]),
                choice(TAX_IDS),
            )
            for key in random_keys(250)
        ],
        "listing_pages": [
            (key, url, random_timestamp(), choice([200] * 12 + [404, None]), html)
            for key, (url, html) in zip(random_keys(len(pages)), pages)
        ],
        "ledger_archives": [
            (
                key,
                choice(["", "", "", "", "?"]).join(
                    [choice(YEAR_URLS), choice(ARCHIVE_NAMES)]
                ),
                random_timestamp(),
                _generate_archive(rng),
            )
            for key in random_keys(45)
        ],
        "registry_files": [
            (
                key,
                choice(REGISTRY_URLS) + choice(REGISTRY_NAMES),
                random_timestamp(),
                _generate_registry_file(rng),
            )
            for key in random_keys(20)
        ]
        + [
            (
                1000,
                f"{REGISTRY_URLS[0]}z.csv",
                BASE_TIMESTAMP,
                _generate_csv_text(rng, REGISTRY_FIELDS).encode("latin-1", "replace"),
            )
        ],
    }


HOSTS = ["https://a.example/", "https://b.example/", "http://c.example/"]
DATASET = "Demonstracoes_Contabeis/"
YEAR_URLS = [f"{host}{DATASET}{year}/" for host in HOSTS[:2] for year in (2024, 2025)]
REGISTRY_URLS = [f"{host}operadoras_ativas/" for host in HOSTS]
ARCHIVE_NAMES = ["1T.zip", "2t_3T.ZIP", "x4T&y.zip", "1T_b.zip", "3T.pdf", "notas.zip"]
REGISTRY_NAMES = ["a.csv", "B.CSV", "c.zip", "d.ZIP", "e.ods"]
LEDGER_FIELDS = {
    "REG_ANS": ID_TEXTS,
    "CD_CONTA_CONTABIL": CODES,
    "DESCRICAO": DESCRIPTIONS,
    "VL_SALDO_FINAL": BALANCES,
}
REGISTRY_FIELDS = {
    "REGISTRO": ID_TEXTS,
    "REG_ANS": ID_TEXTS,
    "CNPJ": TAX_IDS,
    "RAZAO_SOCIAL": NAMES,
    "MODALIDADE": MODALITIES,
    "UF": STATES,
}
ANCHOR_TEMPLATES = [
    '<a href="{}">x</a>',
    "<A HREF='{}'>",
    "<a class=item href={} >",
    '<a data-href="#" title="a > b"\n href = "{}"/>',
    """<a title=' href="no"' href="{}" href="second">""",
]
NON_LINK_MARKUP = [
    '<!-- <a href="4T.zip"> -->',
    """<SCRIPT>w('<a href="2031/">')</script >""",
    '<abbr href="1T.zip">',
    "<a>",
    "<a name=top href>",
    """<img alt="<a href='2T.zip'>">""",
    '<a href=" &#49;T&#x2e;zip&eacute; ">',
    "1 < 2",
]


def _generate_pages(rng):
    def render_page(hrefs):
        anchors = [
            rng.choice(ANCHOR_TEMPLATES).format(href.replace("&", "&amp;"))
            for href in hrefs
        ]
        return "\n".join(
            rng.sample(NON_LINK_MARKUP, 3) + anchors + rng.sample(NON_LINK_MARKUP, 2)
        )

    crawl_urls = [f"{rng.choice(HOSTS)}p{page_no}/" for page_no in range(25)]
    directories = ["demonstracoes/", DATASET, "contabeis_demonstracoes/"]
    pages = [
        (host, render_page([*directories, rng.choice(crawl_urls)]))
        for host in HOSTS[:2]
    ]
    pages += [
        (
            HOSTS[2],
            render_page(
                [HOSTS[0] + DATASET, "/operadoras_ativas/", *rng.sample(crawl_urls, 2)]
            ),
        )
    ]
    pages += [
        (
            host + DATASET,
            render_page(["../", "2024", "2024/", "2025/", "2023/", "20255/", "/"]),
        )
        for host in HOSTS[:2]
    ]
    pages += [(REGISTRY_URLS[0], render_page(["c.zip", "z.csv", "a.csv"]))]
    pages *= 2
    pages += [
        (
            url,
            render_page(
                [*rng.choices(ARCHIVE_NAMES, k=7), "/4T/", f"{YEAR_URLS[0]}1T.zip"]
            ),
        )
        for url in YEAR_URLS * 2
    ]
    pages += [
        (url, render_page(rng.sample(REGISTRY_NAMES, 2)))
        for url in REGISTRY_URLS[1:] * 2
    ]
    pages += [
        (url, render_page(rng.sample(crawl_urls, rng.choice([0, 1, 1, 2]))))
        for url in crawl_urls
    ]
    return [*pages, (crawl_urls[0], None)]


def _generate_csv_text(rng, fields):
    def format_field(value):
        value = value or ""
        needs_quotes = any(char in value for char in ';"\r\n') or rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    columns = rng.sample(list(fields), len(fields))
    lines = [[rng.choice([name, name.lower(), f" {name} "]) for name in columns]]
    for _ in range(20):
        record = [rng.choice(fields[name]) for name in columns]
        lines.append(rng.choice([record] * 8 + [record[:2], [], [*record, ""]]))
    return rng.choice(["", "\n"]) + rng.choice(["\n", "\r\n"]).join(
        ";".join(map(format_field, line)) for line in lines
    )


def _generate_csv_with_column_subset(rng, fields):
    selected_fields = {
        name: values for name, values in fields.items() if rng.random() < 0.85
    } or fields
    return _generate_csv_text(rng, selected_fields).encode(
        rng.choice(["latin-1"] * 5 + ["utf-8"]), "replace"
    )


def _generate_archive(rng):
    members = {
        "dados/": b"",
        "dados/a.CSV": _generate_csv_with_column_subset(rng, LEDGER_FIELDS),
        "nota.pdf": b"%PDF",
        "vazio.txt": b"\r\n",
        "b.txt": _generate_csv_with_column_subset(rng, LEDGER_FIELDS),
        "c.csv": b"CD_CONTA_CONTABIL;VL_SALDO_FINAL\n41;INTACT",
    }
    valid_zip = build_zip(
        dict(rng.sample(sorted(members.items()), 4)), zipfile.ZIP_STORED
    )
    return rng.choice(
        [valid_zip] * 8
        + [valid_zip.replace(b"INTACT", b"BROKEN")] * 3
        + [valid_zip[:-30], b"<html>", b"", None]
    )


def _generate_registry_file(rng):
    csv_bytes = _generate_csv_with_column_subset(rng, REGISTRY_FIELDS)
    zip_bytes = build_zip(
        {
            "leiame.txt": "x",
            "1.csv": csv_bytes,
            "2.csv": _generate_csv_with_column_subset(rng, REGISTRY_FIELDS),
        }
    )
    return rng.choice(
        [
            csv_bytes,
            csv_bytes,
            zip_bytes,
            zip_bytes,
            build_zip({"leiame.txt": "x"}),
            None,
        ]
    )
