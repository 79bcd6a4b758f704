"""ZIP decompression inside a task, the only step of reading archives that Spark lacks natively."""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import IO

import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 2**20
BATCH_BYTES = 8 * 2**20
# URI schemes for which Arrow supports range reads.
RANGED_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")

PART_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "csv_members": pa.int32(),
        "other_members": pa.int32(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
)

# Exceptions raised by corrupt, encrypted or incorrectly encoded archives.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage failure that does not imply a corrupt archive; the task should be retried."""


class RangedFile(io.RawIOBase):
    """A seekable file on any Arrow filesystem that fetches only the requested byte ranges."""

    def __init__(self, uri: str):
        try:
            filesystem, path = fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))
            self._file = filesystem.open_input_file(path)
            self._size, self._position = self._file.size(), 0
        except (OSError, ValueError) as error:
            raise StorageError(f"Cannot open {uri}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("Seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        try:
            data = self._file.read_at(len(buffer), self._position)
        except OSError as error:
            raise StorageError(f"Cannot read at byte {self._position}") from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def unpack_batches(
    batches: Iterator[pa.RecordBatch], lines: bool
) -> Iterator[pa.RecordBatch]:
    """Expand the archive bytes in the ``content`` column into ``PART_SCHEMA`` records."""
    return _expand_batches(batches, ["content"], lambda content: _parts(content, lines))


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a record per CSV member and a summary per archive ``uri``, without decompressing."""

    def list_archive(uri: str) -> Iterator[dict]:
        try:
            archive = _open_ranged_zip(uri)
        except _DAMAGE as error:
            yield _describe_error(error)
        else:
            yield from (
                {"member_no": member_no} for member_no in _list_csv_entries(archive)
            )
            yield _summarize_archive(archive)

    with_uri_copy = (batch.append_column("listed", batch["uri"]) for batch in batches)
    return _expand_batches(with_uri_copy, ["listed"], list_archive)


def inflate_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each ``uri`` and ``member_no`` into line blocks, reporting errors in ``problem``."""

    @lru_cache(maxsize=1)
    def open_archive(uri: str) -> tuple[zipfile.ZipFile, dict[int, zipfile.ZipInfo]]:
        archive = _open_ranged_zip(uri)
        return archive, _list_csv_entries(archive)

    def inflate_member(uri: str, member_no: int) -> Iterator[dict]:
        try:
            archive, entries = open_archive(uri)
            yield from _iter_member_parts(archive, member_no, entries[member_no])
        except _DAMAGE as error:
            yield _describe_error(error)

    return _expand_batches(batches, ["uri", "member_no"], inflate_member)


def _expand_batches(
    batches: Iterable[pa.RecordBatch],
    input_columns: list[str],
    expand_fn: Callable[..., Iterator[dict]],
) -> Iterator[pa.RecordBatch]:
    """Replace ``input_columns`` with the records ``expand_fn`` yields, buffering only a few MB."""
    for batch in batches:
        passthrough = batch.drop_columns(input_columns)
        row_indices, parts, buffered_size = [], [], 0
        for index, values in enumerate(zip(*batch.select(input_columns).columns)):
            for part in expand_fn(*(value.as_py() for value in values)):
                row_indices.append(index)
                parts.append(part)
                buffered_size += sum(map(len, part.get("lines", ()))) + len(
                    part.get("lines", ())
                )
                if buffered_size >= BATCH_BYTES:
                    yield _concat_columns(passthrough.take(row_indices), parts)
                    row_indices, parts, buffered_size = [], [], 0
        if parts:
            yield _concat_columns(passthrough.take(row_indices), parts)


def _concat_columns(passthrough: pa.RecordBatch, parts: list[dict]) -> pa.RecordBatch:
    unpacked = pa.RecordBatch.from_pylist(parts, PART_SCHEMA)
    names = passthrough.schema.names + unpacked.schema.names
    return pa.RecordBatch.from_arrays(passthrough.columns + unpacked.columns, names)


def _parts(content: bytes | None, with_lines: bool) -> Iterator[dict]:
    """Yield line blocks, then a record per CSV member and an archive summary, in a single pass.

    Checksums are only verified at the end of a member, so a corrupt archive may yield blocks before
    its ``problem`` record. It yields no member records.
    """
    members = []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for member_no, entry in _list_csv_entries(archive).items():
            parts = _iter_member_parts(archive, member_no, entry)
            members.append(next(parts))
            yield from (block for block in parts if with_lines)
    except _DAMAGE as error:
        yield _describe_error(error) if content else {"problem": "No content"}
        return
    yield from members
    yield _summarize_archive(archive)


def _iter_member_parts(
    archive: zipfile.ZipFile, member_no: int, entry: zipfile.ZipInfo
) -> Iterator[dict]:
    """Yield the member's metadata record, followed by its line blocks."""
    with archive.open(entry) as stream:
        header = _lines(stream.readline().decode("utf-8-sig"))[0]
        member = {
            "member_no": member_no,
            "member_name": entry.filename,
            "header": header,
        }
        yield member
        line_no = 2
        for lines in map(_lines, _iter_text_blocks(stream)):
            yield {**member, "first_line_no": line_no, "lines": lines}
            line_no += len(lines)


def _open_ranged_zip(uri: str) -> zipfile.ZipFile:
    return zipfile.ZipFile(io.BufferedReader(RangedFile(uri), BLOCK_BYTES))


def _list_csv_entries(archive: zipfile.ZipFile) -> dict[int, zipfile.ZipInfo]:
    return dict(
        enumerate((e for e in archive.infolist() if _is_csv(e.filename)), start=1)
    )


def _summarize_archive(archive: zipfile.ZipFile) -> dict:
    csv_count = len(_list_csv_entries(archive))
    return {
        "csv_members": csv_count,
        "other_members": len(archive.infolist()) - csv_count,
    }


def _describe_error(error: Exception) -> dict:
    return {"problem": f"{type(error).__name__}: {error}"}


def _is_csv(name: str) -> bool:
    return name.endswith(".csv") and not name.startswith("__MACOSX")


def _iter_text_blocks(stream: IO[bytes]) -> Iterator[str]:
    while block := stream.read(BLOCK_BYTES) + stream.readline():
        yield block.decode()


def _lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").removesuffix("\n").split("\n")
