"""Row-by-row reference implementations of jobs that parse HTML or unpack archives and so have no SQL equivalent."""

import hashlib
import io
import re
import statistics
import zipfile
import zlib
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from tests.support.tables import read_rows

WHITESPACE = " \t\n\v\f\r"
CENT = Decimal("0.01")
LEDGER_COLUMNS = ("REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL")
ID_COLUMNS = (
    "REGISTRO_OPERADORA",
    "REG_ANS",
    "CD_OPERADORA",
    "REGISTRO",
    "REGISTRO_ANS",
)


class AnchorParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.hrefs = []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs.append(dict(reversed(attrs)).get("href") or "")


def _extract_links(fetch):
    def resolve_url(href):
        if href.startswith(("http://", "https://")):
            return href
        return (
            "/".join(fetch["url"].split("/")[:3]) + href
            if href.startswith("/")
            else fetch["url"] + href
        )

    return [(href, resolve_url(href)) for href in AnchorParser(fetch["html"]).hrefs]


def _read_sorted_fetches(data_dir):
    fetches = [
        fetch
        for fetch in read_rows(data_dir, "listing_pages")
        if fetch["http_status"] == 200
    ]
    return sorted(fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]))


def _get_latest_links_by_url(data_dir):
    return {
        fetch["url"]: _extract_links(fetch) for fetch in _read_sorted_fetches(data_dir)
    }


def _is_root(url):
    return re.fullmatch(r"\w+://[^/]+/", url)


def _parse_quarter(name):
    match = re.search("([1-4])T", name.upper())
    return match and int(match[1])


def _get_archive_urls(url, links):
    is_year_page = re.search(r"/[0-9]{4}/\Z", url)
    return {
        target
        for href, target in links
        if is_year_page and _parse_quarter(href) and href.lower().endswith(".zip")
    }


def _get_latest_downloads(data_dir, table_name, key):
    return {
        row["url"]: row
        for row in sorted(
            read_rows(data_dir, table_name), key=lambda r: (r["landed_at"], r[key])
        )
    }


def _read_zip_members(content, suffixes=(".csv", ".txt")):
    """Return (number, name, bytes) per matching member, or None for a corrupt archive. Corrupt members have None as bytes."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    members = []
    for member_no, entry in enumerate(archive.infolist(), 1):
        if entry.filename.lower().endswith(suffixes):
            try:
                members.append((member_no, entry.filename, archive.read(entry)))
            except (zipfile.BadZipFile, zlib.error):
                members.append((member_no, entry.filename, None))
    return members


def _split(content):
    """Parse semicolon-delimited CSV bytes into a normalized header and numbered records."""
    records, fields = [], []
    text = content.decode("latin-1") + "\n"
    for quoted, unquoted, delimiter in re.findall(
        r'("(?:[^"]|"")*")?([^;\r\n]*)(;|\r\n|\r|\n)', text
    ):
        if fields or quoted or unquoted or delimiter == ";":
            fields.append(quoted[1:-1].replace('""', '"') + unquoted)
        if delimiter != ";" and fields:
            records.append(fields)
            fields = []
    header = [name.strip(WHITESPACE).upper() for name in records[0]] if records else []
    return header, list(enumerate(records[1:], 1))


def _has_required_columns(header):
    return {"CD_CONTA_CONTABIL", "VL_SALDO_FINAL"} <= set(header)


def _select_values(header, fields, columns):
    return [dict(zip(header, fields)).get(column) or None for column in columns]


def _parse_ledger_records(download):
    for member_no, _, content in _read_zip_members(download["file_bytes"]) or []:
        header, records = _split(content or b"")
        for record_no, fields in records:
            if _has_required_columns(header) and len(fields) <= len(header):
                yield member_no, record_no, *_select_values(
                    header, fields, LEDGER_COLUMNS
                ), "DESCRICAO" in header


def _parse_registry_records(download):
    content = (
        download["file_bytes"] if download["url"].lower().endswith(".csv") else None
    )
    if download["url"].lower().endswith(".zip"):
        content = next(
            (
                member[2]
                for member in _read_zip_members(download["file_bytes"], (".csv",)) or []
            ),
            None,
        )
    header, records = _split(content or b"")
    id_column = next((column for column in ID_COLUMNS if column in header), None)
    for record_no, fields in records:
        if id_column and len(fields) <= len(header):
            yield record_no, *_select_values(
                header, fields, (id_column, "CNPJ", "RAZAO_SOCIAL", "MODALIDADE", "UF")
            )


def _id(text):
    return (
        int(text)
        if re.fullmatch("[0-9]{1,18}", (text or "").strip(WHITESPACE))
        else None
    )


def _amount(text):
    text = (text or "").replace(".", "").replace(",", ".").strip(WHITESPACE)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        if abs(Decimal(text)) < Decimal("9999999999999999.995"):
            return Decimal(text).quantize(CENT, ROUND_HALF_UP)
    return None


def _extract_claims(download):
    for (
        member_no,
        record_no,
        id_text,
        code,
        description,
        balance,
        has_description,
    ) in _parse_ledger_records(download):
        is_described_as_claim = re.search(
            "evento|sinistro", (description or "").lower()
        )
        if (code or "").startswith("4") and (
            is_described_as_claim or not has_description
        ):
            yield member_no, record_no, _id(id_text), _amount(balance)


def _read_claims_history(data_dir):
    for url, download in _get_latest_downloads(
        data_dir, "ledger_archives", "archive_id"
    ).items():
        year, filename = url.split("/")[-2:]
        if (
            re.fullmatch("[0-9]{4}", year)
            and _parse_quarter(filename)
            and filename.lower().endswith(".zip")
        ):
            for *_, registry_id, amount in _extract_claims(download):
                yield int(year), _parse_quarter(filename), download[
                    "archive_id"
                ], registry_id, amount or 0


def _normalize_attributes(registry_id, cnpj=None, name=None, state=None):
    return (
        f"Reg. ANS {registry_id}" if name is None else name,
        "N/D" if state is None else state,
        "N/D" if cnpj is None else re.sub("[^0-9]", "", cnpj),
    )


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def extract_links(data_dir):
    return [
        (fetch["fetch_id"], link_no, fetch["url"], *link)
        for fetch in _read_sorted_fetches(data_dir)
        for link_no, link in enumerate(_extract_links(fetch), 1)
    ]


def find_dataset_dir(data_dir, start=""):
    dataset_urls = {
        url: target
        for url, links in _get_latest_links_by_url(data_dir).items()
        for href, target in reversed(links)
        if url.endswith(start) and _is_root(url.removesuffix(start))
        if "demonstracoes" in href.lower() and "contabeis" in href.lower()
    }
    return list(dataset_urls.items())


def build_period_manifest(data_dir, start=""):
    links_by_url = _get_latest_links_by_url(data_dir)
    return {
        (portal, int(year[:4]), _parse_quarter(href), href.strip("/"), target)
        for portal, dataset_url in find_dataset_dir(data_dir, start)
        for year, _ in links_by_url.get(dataset_url, [])
        if re.fullmatch("[0-9]{4}/?", year)
        for href, target in links_by_url.get(f"{dataset_url}{year[:4]}/", [])
        if _parse_quarter(href)
    }


def discover_latest_archives(data_dir, num_quarters=3, start=""):
    links = build_period_manifest(data_dir, start)
    quarters_by_portal = _group_by_key((link[0], link[1:3]) for link in links)
    return [
        link
        for link in links
        if link[1:3] in sorted(set(quarters_by_portal[link[0]]))[-num_quarters:]
    ]


def pick_registry_file(data_dir):
    for url, links in _get_latest_links_by_url(data_dir).items():
        csv_links = [
            (*link, "csv") for link in links if link[0].lower().endswith(".csv")
        ]
        zip_links = [
            (*link, "zip") for link in links if link[0].lower().endswith(".zip")
        ]
        if url.endswith("/operadoras_ativas/") and (csv_links or zip_links):
            yield url, *(max(csv_links) if csv_links else zip_links[0])


def archive_coverage(data_dir):
    listed_urls = {
        target
        for url, links in _get_latest_links_by_url(data_dir).items()
        for target in _get_archive_urls(url, links)
    }
    downloads_by_url = _group_by_key(
        (row["url"], row) for row in read_rows(data_dir, "ledger_archives")
    )
    latest_downloads = _get_latest_downloads(data_dir, "ledger_archives", "archive_id")
    yield from (
        (url, 0, None, "missing") for url in listed_urls - set(latest_downloads)
    )
    for url, row in latest_downloads.items():
        coverage = (
            "unlisted"
            if url not in listed_urls
            else "landed" if row["file_bytes"] else "empty"
        )
        yield url, len(downloads_by_url[url]), row["archive_id"], coverage


def crawl_depths(data_dir):
    links_by_url = _get_latest_links_by_url(data_dir)
    queue = sorted((0, url, url) for url in links_by_url if _is_root(url))
    visited = {}
    for depth, root, url in queue:
        if url in links_by_url and url not in visited:
            visited[url] = (depth, root)
            queue.extend((depth + 1, root, target) for _, target in links_by_url[url])
    return [(url, *visited.get(url, (None, None))) for url in links_by_url]


def stream_new_archive_links(data_dir):
    fetch_dates_by_url = _group_by_key(
        (target, fetch["fetched_at"].date())
        for fetch in _read_sorted_fetches(data_dir)
        for target in _get_archive_urls(fetch["url"], _extract_links(fetch))
    )
    return [
        (target, min(dates), max(dates), len(dates))
        for target, dates in fetch_dates_by_url.items()
    ]


def scan_zip_members(data_dir):
    for download in read_rows(data_dir, "ledger_archives"):
        for member_no, name, content in _read_zip_members(download["file_bytes"]) or []:
            size_and_hash = (
                (None, None)
                if content is None
                else (len(content), hashlib.sha256(content).hexdigest())
            )
            yield download[
                "archive_id"
            ], member_no, name, content is not None, *size_and_hash


def read_ledger_archives(data_dir):
    downloads = read_rows(data_dir, "ledger_archives")
    return [
        (download["archive_id"], *record)
        for download in downloads
        for record in _parse_ledger_records(download)
    ]


def read_registry_files(data_dir):
    downloads = read_rows(data_dir, "registry_files")
    return [
        (download["file_id"], *record)
        for download in downloads
        for record in _parse_registry_records(download)
    ]


def ingest_errors(data_dir):
    for download in read_rows(data_dir, "ledger_archives"):
        members = _read_zip_members(download["file_bytes"])
        errors = (
            []
            if members is not None
            else [(0, 0, "bad_archive" if download["file_bytes"] else "no_content")]
        )
        for member_no, _, content in members or []:
            header, records = _split(content or b"")
            if _has_required_columns(header):
                errors += [
                    (member_no, record_no, "extra_fields")
                    for record_no, fields in records
                    if len(fields) > len(header)
                ]
            else:
                error_type = (
                    "bad_member"
                    if content is None
                    else "missing_columns" if header else "empty_member"
                )
                errors.append((member_no, 0, error_type))
        yield from (
            (download["archive_id"], member, record, download["url"], error_type)
            for member, record, error_type in errors
        )


def ledger_layout_drift(data_dir):
    downloads_by_layout = _group_by_key(
        (
            ";".join(
                name.strip().upper().decode("latin-1")
                for name in line.replace(b'"', b"").split(b";")
            ),
            download,
        )
        for download in read_rows(data_dir, "ledger_archives")
        for *_, content in _read_zip_members(download["file_bytes"]) or []
        for line in [line for line in (content or b"").splitlines() if line][:1]
    )
    for layout, downloads in downloads_by_layout.items():
        columns = layout.split(";")
        counts = len(downloads), len({download["archive_id"] for download in downloads})
        first_seen = min(download["landed_at"] for download in downloads).date()
        yield layout, *counts, first_seen, _has_required_columns(
            columns
        ), "REG_ANS" in columns, "DESCRICAO" in columns


def extract_latest_claims(data_dir, quarters=3, start=""):
    latest_downloads = _get_latest_downloads(data_dir, "ledger_archives", "archive_id")
    for portal, year, quarter, label, url in discover_latest_archives(
        data_dir, quarters, start
    ):
        if url.lower().endswith(".zip") and url in latest_downloads:
            for member_no, record_no, registry_id, amount in _extract_claims(
                latest_downloads[url]
            ):
                name = (
                    "Desconhecida" if registry_id is None else f"Reg. ANS {registry_id}"
                )
                record_key = latest_downloads[url]["archive_id"], member_no, record_no
                yield portal, *record_key, year, quarter, label, registry_id, "N/D", name, amount


def backfill_archives(data_dir):
    lines_by_quarter = _group_by_key(
        (line[:2], line) for line in _read_claims_history(data_dir)
    )
    return [
        (
            *quarter,
            len({line[2] for line in lines}),
            len(lines),
            sum(line[4] for line in lines),
        )
        for quarter, lines in lines_by_quarter.items()
    ]


def ingest_new_periods(data_dir):
    rows = sorted(read_rows(data_dir, "registry_rows"), key=lambda row: -row["line_no"])
    registry = {
        _id(row["registry_text"]): (row["cnpj"], row["legal_name"], row["state_code"])
        for row in rows
    }
    quarterly_amounts = _group_by_key(
        ((key, year, quarter), amount)
        for year, quarter, _, key, amount in _read_claims_history(data_dir)
    )
    for (key, *quarter), amounts in quarterly_amounts.items():
        if key is not None:
            name, state, cnpj = _normalize_attributes(key, *registry.get(key, ()))
            state = None if state == "N/D" or state[:2] in ("No", "na") else state[:2]
            yield key, *quarter, cnpj, name, state, len(amounts), sum(amounts)


def all_stages(data_dir):
    latest_downloads = _get_latest_downloads(data_dir, "registry_files", "file_id")
    registry = _group_by_key(
        (_id(id_text), (cnpj, name, state))
        for url in {registry_file[2] for registry_file in pick_registry_file(data_dir)}
        & set(latest_downloads)
        for _, id_text, cnpj, name, _, state in _parse_registry_records(
            latest_downloads[url]
        )
    )
    lines = [
        (_normalize_attributes(key, *entry), (year, quarter), amount or Decimal(0))
        for *_, year, quarter, _, key, _, _, amount in extract_latest_claims(data_dir)
        if key is not None
        for entry in registry.get(key, [()])
    ]
    totals = {
        key: sum(amounts)
        for key, amounts in _group_by_key((line[0], line[2]) for line in lines).items()
    }
    quarterly_amounts = _group_by_key(
        ((insurer[:2], quarter), amount) for insurer, quarter, amount in lines
    )
    quarterly_totals = _group_by_key(
        (name_and_state, sum(amounts))
        for (name_and_state, _), amounts in quarterly_amounts.items()
    )
    for rank, insurer in enumerate(
        sorted(totals, key=lambda key: (-totals[key], key)), 1
    ):
        sums = quarterly_totals[insurer[:2]]
        stddev = (
            float(statistics.stdev(sums).quantize(CENT, ROUND_HALF_EVEN))
            if len(sums) > 1
            else 0.0
        )
        yield *insurer, totals[insurer], statistics.mean(sums).quantize(
            CENT, ROUND_HALF_EVEN
        ), stddev, rank
