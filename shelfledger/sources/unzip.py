"""Decompress zip archive members, the only step that Spark cannot do natively.

A compressed member is not splittable, so a single task streams it. That task buffers a few blocks
at a time and only splits the text at record boundaries. Parsing and validation are left to Spark,
which distributes the blocks of a large member across the cluster.

This module is pickled by value and sent to the executors, so it imports nothing from the package.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched
from typing import IO, Any

import pyarrow as pa
import pyarrow.fs

_ROWS_PER_BATCH = 256
# Spark addresses a value's bytes with a signed 32-bit integer.
_MAX_SPARK_VALUE_BYTES = 2**31 - 1
# Errors from opening a file that a retry cannot fix.
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    NotADirectoryError,
    PermissionError,
    pa.ArrowInvalid,
)


class _BadCsvError(ValueError):
    pass


class _RecordTooLargeError(Exception):
    pass


class StorageError(Exception):
    """Raised when storage fails mid-read. This is not archive corruption, so the task retries."""


class _StoredFile(io.RawIOBase):
    """A file wrapper that distinguishes storage errors from the ``OSError`` of corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(None if size < 0 else size)
        except OSError as error:
            raise StorageError(error) from error

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def seekable(self) -> bool:
        return True

    def close(self) -> None:
        self._file.close()
        super().close()


def unpack_batches(
    batches: Iterable[pa.RecordBatch],
    *,
    keywords: Mapping[str, str],
    record_pattern: str,
    block_chars: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield each archive's text blocks followed by a status row, batched for ``mapInArrow``."""
    for batch in batches:
        archives = (batch.slice(index, 1).to_pylist()[0] for index in range(len(batch)))
        rows = (
            {"archive_id": archive["archive_id"], **row}
            for archive in archives
            for row in _unpack_archive(archive, keywords, record_pattern, block_chars)
        )
        for row_batch in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(row_batch), schema)


def _unpack_archive(
    archive: dict[str, Any],
    keywords: Mapping[str, str],
    record_pattern: str,
    block_chars: int,
) -> Iterator[dict[str, Any]]:
    try:
        source = _open_archive(archive)
    except _NON_RETRYABLE_ERRORS as error:
        yield {"status": "no_content", "detail": str(error)}
        return

    member_filenames: dict[str, str] = {}
    status, detail = "ok", None
    try:
        with source, zipfile.ZipFile(source) as zip_file:
            member_entries = _choose_members(zip_file.infolist(), keywords)
            member_filenames = {
                f"{member}_member": entry.filename
                for member, entry in member_entries.items()
            }
            for member, entry in member_entries.items():
                with zip_file.open(entry) as stream:
                    text = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
                    try:
                        blocks = _split_into_blocks(text, record_pattern, block_chars)
                        yield from _attach_header(member, blocks, record_pattern)
                    except (UnicodeDecodeError, _BadCsvError) as error:
                        status, detail = "bad_csv", f"{entry.filename}: {error}"
                        # Read to EOF so the CRC check can distinguish corruption from malformed CSV.
                        while stream.read(block_chars):
                            pass
            if len(member_entries) < len(keywords):
                status, detail = (
                    "no_member",
                    f"members: {', '.join(zip_file.namelist())}",
                )
    except (MemoryError, StorageError):
        raise
    except _RecordTooLargeError:
        status, detail = (
            "too_large",
            "a record or an open quote exceeds Spark's 2 GB per value",
        )
    except Exception as error:
        # Corrupt archives can raise many different exception types.
        status, detail = "corrupt", f"{type(error).__name__}: {error}"
    yield {**member_filenames, "status": status, "detail": detail}


def _open_archive(archive: dict[str, Any]) -> io.IOBase:
    if archive.get("content") is not None:
        return io.BytesIO(archive["content"])
    if archive.get("path") is not None:
        fs, path = pyarrow.fs.FileSystem.from_uri(archive["path"])
        return _StoredFile(fs.open_input_file(path))
    raise FileNotFoundError("nothing was downloaded")


def _choose_members(
    entries: list[zipfile.ZipInfo], keywords: Mapping[str, str]
) -> dict[str, zipfile.ZipInfo]:
    member_entries: dict[str, zipfile.ZipInfo] = {}
    for entry in entries:
        for member, keyword in keywords.items():
            if re.search(rf"(?s){keyword}.*\.csv\Z", entry.filename.lower()):
                member_entries.setdefault(member, entry)
    return member_entries


def _split_into_blocks(
    text: IO[str], record_pattern: str, block_chars: int
) -> Iterator[str]:
    """Yield blocks of complete records, including their line endings."""
    records_regex = re.compile(rf"(?:{record_pattern}\r?\n)*+")
    buffer = ""
    while chunk := text.read(max(block_chars, len(buffer))):
        buffer += chunk
        boundary = (
            records_regex.match(buffer).end()
            if '"' in buffer
            else buffer.rfind("\n") + 1
        )
        yield buffer[:boundary]
        buffer = buffer[boundary:]
        if len(buffer) > _MAX_SPARK_VALUE_BYTES:
            raise _RecordTooLargeError
    if buffer:
        if not records_regex.fullmatch(buffer + "\r\n"):
            raise _BadCsvError("ends inside quotes")
        yield buffer + "\r\n"


def _attach_header(
    member: str, blocks: Iterable[str], record_pattern: str
) -> Iterator[dict[str, Any]]:
    """Extract the first non-blank record as the header and attach it to every block."""
    header_regex = re.compile(rf"(?:[ \t]*+\r?\n)*+({record_pattern})\r?\n")
    header = None
    for block_index, block in enumerate(blocks):
        if header is None and (header_match := header_regex.match(block)):
            header = header_match.group(1)
            block = block[header_match.end() :]
        if (
            4 * len(block) > _MAX_SPARK_VALUE_BYTES
            and len(block.encode()) > _MAX_SPARK_VALUE_BYTES
        ):
            raise _RecordTooLargeError
        if header is not None:
            yield {
                "member": member,
                "block": block_index,
                "header": header,
                "text": block,
            }
    if header is None:
        raise _BadCsvError("has no header")
