"""Row-by-row reference readers built on the standard library, for validating the Spark readers."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
import zlib
from dataclasses import dataclass
from html.parser import HTMLParser

from dockcast.schemas import TRIP_COORDINATES, TRIP_FIELDS, RAW_WEATHER_COLUMNS
from tests.support import Record

NULL_MARKERS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}
DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


@dataclass
class Member:
    name: str
    header: list[str]
    lines: list[list[str]]


def open_archive(content: bytes | None) -> tuple[list[Member], int] | None:
    """Return the CSV members and the skipped entry count, or None if the archive is unreadable."""
    members = []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for name in archive.namelist():
            if name.endswith(".csv") and not name.startswith("__MACOSX"):
                rows = list(
                    csv.reader(io.StringIO(archive.read(name).decode("utf-8-sig")))
                )
                members.append(Member(name, rows[0] if rows else [], rows[1:]))
    except (zipfile.BadZipFile, zlib.error):
        return None
    return members, len(archive.namelist()) - len(members)


def read_raw_archive_rows(archive: Record) -> list[Record]:
    members, _ = open_archive(archive["content"]) or ([], 0)
    rows = []
    for member_no, member in enumerate(members, start=1):
        for line_no, fields in enumerate(member.lines, start=2):
            if 0 < len(fields) <= len(member.header):
                values = {
                    name: v
                    for name, v in zip(member.header, fields)
                    if v not in NULL_MARKERS
                }
                lineage = {"archive_id": archive["archive_id"], "member_no": member_no}
                rows.append(
                    {
                        **lineage,
                        "line_no": line_no,
                        **{n: values.get(n) for n in TRIP_FIELDS},
                    }
                )
    return rows


def read_typed_archive_rows(archive: Record) -> list[Record]:
    return [
        row
        | {
            n: float(row[n]) if DECIMAL_PATTERN.fullmatch(row[n] or "") else None
            for n in TRIP_COORDINATES
        }
        for row in read_raw_archive_rows(archive)
    ]


def get_latest_readable_archives(archives: list[Record]) -> list[Record]:
    sorted_archives = sorted(archives, key=lambda a: (a["fetched_at"], a["archive_id"]))
    return list(
        {
            a["file_name"]: a for a in sorted_archives if open_archive(a["content"])
        }.values()
    )


class HtmlTableParser(HTMLParser):
    """Parse each HTML table into its attributes and rows of ``[tag, text]`` cells."""

    def __init__(self, page: str | None):
        super().__init__()
        self.tables, self._cell = [], None
        self.feed(page or "")

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append((dict(attrs), []))
        elif tag == "tr":
            self.tables[-1][1].append([])
        elif tag in ("td", "th"):
            self._cell = [tag, ""]
            self.tables[-1][1][-1].append(self._cell)

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._cell = None

    def handle_data(self, data):
        if self._cell:
            self._cell[1] += data


def extract_cell_texts(row: list, tag: str = "td") -> list[str | None]:
    return [text.strip() or None for cell_tag, text in row if cell_tag == tag]


def parse_page_rows(page: Record) -> list[Record]:
    tables = HtmlTableParser(page["html"]).tables
    observation_tables = [
        rows
        for attrs, rows in tables
        if attrs.get("aria-labelledby") == "History observation"
    ]
    return [
        {"page_id": page["page_id"], "row_no": row_no}
        | {"site_id": page["site_id"], "page_date": page["page_date"]}
        | dict(
            zip(
                RAW_WEATHER_COLUMNS,
                extract_cell_texts(row) + [None] * len(RAW_WEATHER_COLUMNS),
            )
        )
        for row_no, row in enumerate(
            observation_tables[0][1:] if observation_tables else [], start=1
        )
    ]


def parse_page_summary(page: Record) -> Record:
    tables = HtmlTableParser(page["html"]).tables
    measures = {}
    for row in tables[1][1][1:] if len(tables) > 1 else []:
        if extract_cell_texts(row, "th") and len(extract_cell_texts(row)) == 3:
            measures.setdefault(
                extract_cell_texts(row, "th")[0], extract_cell_texts(row)
            )
    summary = {}
    for name in ("high", "low", "average"):
        cell_texts = measures.get(f"{name.title()} Temp", [None] * 3)
        for column, text in zip(("actual", "historic", "record"), cell_texts):
            number_match = re.search(r"-?\d+(\.\d+)?", text or "")
            summary[f"{name}_{column}"] = number_match and float(number_match.group())
    return summary


def parse_request_instances(
    body: str | None, features: list[str]
) -> list[Record] | str:
    """Return the instances in a request body, or an error code if validation fails."""
    try:
        instances = json.loads(body)["instances"]
    except (TypeError, KeyError, ValueError):
        return "bad_request"
    if not isinstance(instances, list) or not instances:
        return "bad_request"
    all_valid = all(
        isinstance(instance, dict)
        and all(type(instance.get(name)) in (int, float) for name in features)
        for instance in instances
    )
    return instances if all_valid else "bad_features"
