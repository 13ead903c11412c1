"""Reference archive reader and character-by-character CSV parser for testing the Spark readers."""

from __future__ import annotations

import io
import zipfile
import zlib
from dataclasses import dataclass, field

from shelfledger.sources.csv_text import NULL_TOKENS
from shelfledger.sources.inputs import PRICE_COLUMNS, PRODUCT_COLUMNS


@dataclass
class Record:
    fields: list[str] = field(default_factory=lambda: [""])
    source: str = ""
    text_after_quote: bool = False
    unclosed: bool = False


def read_records(text: str, skip_spaces: bool) -> list[Record]:
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records, record, state = [], Record(), "start"
    for position, char in enumerate(text):
        if state != "quoted" and text.startswith("\r\n", position):
            continue
        if state != "quoted" and char == "\n":
            records.append(record)
            record, state = Record(), "start"
            continue
        record.source += char
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            record.fields[-1] += char
            state = "quoted"
        elif char == ",":
            record.fields.append("")
            state = "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif not (state == "start" and char == " " and skip_spaces):
            record.fields[-1] += char
            record.text_after_quote |= state == "closed"
            state = "plain"
    record.unclosed = state == "quoted"
    return [*records, record] if record.source else records


def read_upload(text: str) -> tuple[list[tuple], int]:
    """Parse an uploaded CSV and return the accepted rows and the rejected record count."""
    records = read_records(text, skip_spaces=False)[1:]
    rows = [
        tuple(None if value in ("", "NULL") else value for value in record.fields)
        for record in records
        if len(record.fields) == 6
        and not record.text_after_quote
        and not record.unclosed
    ]
    return rows, len(records) - len(rows)


def read_archive(content: bytes | None) -> tuple[str, list[tuple], list[tuple]]:
    """Parse a ZIP archive and return its status, product rows and price rows."""
    if content is None:
        return "no_content", [], []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            csv_names = [
                name for name in archive.namelist() if name.lower().endswith(".csv")
            ]
            candidates = [
                [n for n in csv_names if keyword in n.lower()]
                for keyword in ("product", "raw")
            ]
            members = [archive.read(matches[0]) for matches in candidates if matches]
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return "corrupt", [], []
    if len(members) < 2:
        return "no_member", [], []
    try:
        return "ok", *map(_read_member, members, (PRODUCT_COLUMNS, PRICE_COLUMNS))
    except ValueError:
        return "bad_csv", [], []


def _read_member(data: bytes, columns: tuple[str, ...]) -> list[tuple]:
    header, *records = (
        r for r in read_records(data.decode(), True) if r.source.strip(" \t")
    )
    if any(
        r.unclosed or len(r.fields) > len(header.fields) for r in [header, *records]
    ):
        raise ValueError("malformed")
    header_names = [name.strip().lower() for name in header.fields]
    rows = (
        dict(reversed(list(zip(header_names, r.fields, strict=False)))) for r in records
    )
    return [
        tuple(
            None if row.get(name) in NULL_TOKENS else row.get(name) for name in columns
        )
        for row in rows
    ]
