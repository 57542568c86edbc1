"""Download parsing that runs in Python tasks, because Spark cannot read ZIP archives.

Large members are streamed, so a task holds one batch of compressed downloads and one batch of output rows,
regardless of a member's uncompressed size. This module is sent to the executors with each task and must not
import the rest of the package.
"""

import csv
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice, repeat, zip_longest
from typing import BinaryIO

import pyarrow as pa

BATCH_ROWS = 8192
HELD_MEMBER_BYTES = 64 * 2**20
WHITE_SPACE = " \t\n\x0b\f\r"

# Exceptions the standard library raises for truncated, corrupt or encrypted data and unsupported compression.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Output rows in columnar form. A list has one value per row; any other value is a constant for all rows.
Block = dict[str, object]


def expand(
    batches: Iterator[pa.RecordBatch],
    unpack: Callable[[dict], Iterator[Block]],
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Explode each download into the rows that ``unpack`` extracts from it, dropping ``file_bytes``."""
    for batch in batches:
        passthrough = batch.drop_columns(["file_bytes"])
        source_indices = []
        columns = {name: [] for name in added.names}
        for index in range(batch.num_rows):
            for block in unpack(batch.slice(index, 1).to_pylist()[0]):
                num_rows = max(
                    (len(value) for value in block.values() if isinstance(value, list)),
                    default=1,
                )
                source_indices.extend(repeat(index, num_rows))
                for name, values in columns.items():
                    value = block.get(name)
                    values.extend(
                        value if isinstance(value, list) else repeat(value, num_rows)
                    )
                if len(source_indices) >= BATCH_ROWS:
                    yield _append_columns(
                        passthrough.take(source_indices), columns, added
                    )
                    source_indices = []
                    columns = {name: [] for name in added.names}
        if source_indices:
            yield _append_columns(passthrough.take(source_indices), columns, added)


def list_members(
    download: dict, suffixes: tuple[str, ...], encoding: str
) -> Iterator[Block]:
    """Yield the size, hash and first non-empty line of each member whose name ends in one of ``suffixes``."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(download["file_bytes"] or b""))
    except CORRUPT_ARCHIVE_ERRORS:
        return
    for member_no, entry in _members(archive, suffixes):
        member = {"member_no": member_no, "member_name": entry.filename}
        try:
            digest, size = hashlib.sha256(), 0
            for chunk in _iter_chunks(archive, entry):
                digest.update(chunk)
                size += len(chunk)
            with _open_text(archive.open(entry), encoding) as lines:
                header = next(
                    filter(None, (line.rstrip("\r\n") for line in lines)), None
                )
        except CORRUPT_ARCHIVE_ERRORS:
            yield member | {"is_readable": False}
        else:
            yield member | {
                "is_readable": True,
                "byte_count": size,
                "sha256": digest.hexdigest(),
                "header": header,
            }


def read_archive(
    download: dict,
    suffixes: tuple[str, ...],
    first_only: bool,
    read_text: Callable[[BinaryIO], Iterator[Block]],
) -> Iterator[Block]:
    """Yield the records of an archive's members, and an error row for anything that cannot be read."""
    if not download["file_bytes"]:
        yield _error_block("no_content", "the download is empty")
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(download["file_bytes"]))
    except CORRUPT_ARCHIVE_ERRORS as error:
        yield _error_block("bad_archive", ascii(error))
        return
    members = _members(archive, suffixes)
    if first_only and not members:
        yield _error_block("no_member", f"no member ends in {' or '.join(suffixes)}")
    for member_no, entry in members[:1] if first_only else members:
        try:
            content = _open_verified(archive, entry)
        except CORRUPT_ARCHIVE_ERRORS as error:
            yield _error_block("bad_member", ascii(error)) | {"member_no": member_no}
        else:
            yield from (
                block | {"member_no": member_no} for block in read_text(content)
            )


def read_plain_or_zipped(
    download: dict, read_text: Callable[[BinaryIO], Iterator[Block]]
) -> Iterator[Block]:
    """Yield the records of a ``.csv`` download, or of the first ``.csv`` member of a ``.zip`` download."""
    url = download["url"].lower()
    if url.endswith(".zip"):
        yield from read_archive(download, (".csv",), True, read_text)
    elif not url.endswith(".csv"):
        yield _error_block(
            "unknown_format", "the address ends in neither .csv nor .zip"
        )
    elif not download["file_bytes"]:
        yield _error_block("no_content", "the download is empty")
    else:
        yield from read_text(io.BytesIO(download["file_bytes"]))


def read_delimited(
    content: BinaryIO,
    aliases: Mapping[str, Sequence[str]],
    required: Sequence[str],
    encoding: str,
) -> Iterator[Block]:
    """Parse ``;``-delimited text, resolving each requested column to the first of its aliases in the header."""
    csv.field_size_limit(2**31 - 1)
    with _open_text(content, encoding) as lines:
        records = filter(None, csv.reader(lines, delimiter=";"))
        header = [name.strip(WHITE_SPACE).upper() for name in next(records, [])]
        column_indices = {
            name: [header.index(alias) for alias in names if alias in header]
            for name, names in aliases.items()
        }
        if not header:
            yield _error_block("empty_member", "there is no header line")
            return
        if not all(column_indices[name] for name in required):
            yield _error_block("missing_columns", "the columns are " + ";".join(header))
            return

        layout = {
            f"has_{name}": bool(indices) for name, indices in column_indices.items()
        } | {"header_width": len(header)}
        next_record_no = 1
        while chunk := list(islice(records, BATCH_ROWS)):
            fields = dict(enumerate(islice(zip_longest(*chunk), len(header))))
            yield {
                **layout,
                **{
                    name: list(fields[indices[0]])
                    for name, indices in column_indices.items()
                    if indices and indices[0] in fields
                },
                "record_no": list(range(next_record_no, next_record_no + len(chunk))),
                "record_width": list(map(len, chunk)),
            }
            next_record_no += len(chunk)


def _members(
    archive: zipfile.ZipFile, suffixes: tuple[str, ...]
) -> list[tuple[int, zipfile.ZipInfo]]:
    entries = enumerate(archive.infolist(), start=1)
    return [
        (member_no, entry)
        for member_no, entry in entries
        if entry.filename.lower().endswith(suffixes)
    ]


def _open_verified(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> BinaryIO:
    """Open a member after verifying its checksum, so that a corrupt member emits no records.

    Verification requires a full read, so small members are buffered in memory and large ones are decompressed twice.
    """
    chunks = _iter_chunks(archive, entry)
    if entry.file_size <= HELD_MEMBER_BYTES:
        return io.BytesIO(b"".join(chunks))
    deque(chunks, maxlen=0)
    return archive.open(entry)


def _iter_chunks(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(entry) as content:
        while chunk := content.read(1 << 20):
            yield chunk


def _open_text(content: BinaryIO, encoding: str) -> io.TextIOWrapper:
    return io.TextIOWrapper(content, encoding=encoding, errors="replace", newline="")


def _error_block(kind: str, detail: str) -> Block:
    return {"member_no": 0, "record_no": 0, "error_kind": kind, "detail": detail}


def _append_columns(
    batch: pa.RecordBatch, columns: dict[str, list], added: pa.Schema
) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in added]
    return pa.RecordBatch.from_arrays(
        batch.columns + arrays, batch.schema.names + added.names
    )
