"""Column expressions for parsing HTML tables into cells.

Parsing tolerates any tag case, any attribute quoting, and omitted row and cell end tags. A nested
table contributes only its text to the enclosing cell. The regexes use possessive quantifiers, so
they run in time linear in the page size.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_TAG_NAME_END = r"(?=[\s/>])"
_NON_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_INNER_TAG = rf"(?i)</?+(?!t[rdh]{_TAG_NAME_END})[a-z]{_ATTRIBUTES}>"
_ROW_OR_CELL_TAG = rf"(?i)</?+t[rdh]{_TAG_NAME_END}{_ATTRIBUTES}>"

# HTML entities found in nearly every reading. Only other entities need the Python UDF.
_COMMON_ENTITIES = {"&nbsp;": "\xa0", "&deg;": "°", "&#176;": "°"}


def _extract_elements(markup: Column, tag: str, stop_tags: str) -> Column:
    content = rf"((?:[^<]++|<(?!/?(?i:{stop_tags}){_TAG_NAME_END}))*+)"
    return regexp_extract_all(
        markup, lit(rf"<(?i:{tag}){_TAG_NAME_END}{_ATTRIBUTES}>{content}"), 1
    )


def tables(page: Column | str) -> Column:
    """Extract each table's markup in document order, excluding comments, scripts and styles."""
    parts = split(
        regexp_replace(page, _NON_CONTENT, ""), rf"<(?=/?(?i:table){_TAG_NAME_END})"
    )

    def append_depth(depths: Column, fragment: Column) -> Column:
        delta = when(fragment.startswith("/"), -1).otherwise(1)
        return array_append(depths, element_at(depths, -1) + delta)

    def assemble_tables(fragments: Column, depths: Column) -> Column:
        """Join fragments into tables. Fragment i starts with a table tag, at ``depths[i + 1]``."""

        def build_table(first_fragment: Column, index: Column) -> Column:
            def flatten_nested(fragment: Column, offset: Column) -> Column:
                is_nested = depths[index + offset + 1] > depths[index + 1]
                return when(
                    is_nested, regexp_replace(fragment, _ROW_OR_CELL_TAG, "")
                ).otherwise(fragment)

            end_pos = array_position(
                F.slice(depths, index + 3, size(depths)), depths[index]
            )
            count = when(end_pos > 0, end_pos.cast("int")).otherwise(size(fragments))
            table_parts = transform(
                F.slice(fragments, index + 1, count), flatten_nested
            )
            return when(
                ~first_fragment.startswith("/"), concat_ws("<", lit(""), table_parts)
            )

        return array_compact(transform(fragments, build_table))

    def parse_fragments(fragments: Column) -> Column:
        initial = array(lit(0)).cast("array<int>")
        return aggregate(
            fragments,
            initial,
            append_depth,
            lambda depths: assemble_tables(fragments, depths),
        )

    return transform(
        array(F.filter(parts, lambda _, index: index > 0)), parse_fragments
    )[0]


def find_table_by_attribute(html_tables: Column, attribute: str, value: str) -> Column:
    """Return the first table with this exact attribute value, keeping only row and cell tags."""
    prefix = r"""(?:[^>"']|"[^"]*+"|'[^']*+')*?"""
    pattern = (
        rf"""\A{prefix}\s(?i:{re.escape(attribute)})\s*=\s*(["']){re.escape(value)}\1"""
    )
    return _simplify_table(
        get(F.filter(html_tables, lambda table: table.rlike(pattern)), 0)
    )


def find_table_by_position(html_tables: Column, position: int) -> Column:
    """Return the table at the 1-based ``position``, keeping only row and cell tags."""
    return _simplify_table(get(html_tables, position - 1))


def _simplify_table(table: Column) -> Column:
    simplified = regexp_replace(table, _INNER_TAG, "")
    for entity, character in _COMMON_ENTITIES.items():
        simplified = replace(simplified, lit(entity), lit(character))
    return simplified


def extract_table_cells(table: Column, row_headers: bool = False) -> Column:
    """Parse a table into an array of rows, each an array of decoded ``td`` cell text.

    With ``row_headers``, each row starts with the text of its first ``th``, or null.
    """

    def extract_row_cells(row: Column) -> Column:
        data_cells = _extract_elements(row, "td", "td|th")
        if not row_headers:
            return data_cells
        return concat(array(get(_extract_elements(row, "th", "td|th"), 0)), data_cells)

    @arrow_udf("array<array<string>>")
    def decode_entities(tables: pa.Array) -> pa.Array:
        decoded = [
            rows and [[cell and html.unescape(cell) for cell in row] for row in rows]
            for rows in tables.to_pylist()
        ]
        return pa.array(decoded, pa.list_(pa.list_(pa.string())))

    rows = transform(_extract_elements(table, "tr", "tr"), extract_row_cells)
    return coalesce(decode_entities(when(table.contains("&"), rows)), rows)
