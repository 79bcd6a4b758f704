"""Parsing of stored daily weather history HTML pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    posexplode,
    posexplode_outer,
    size,
)

from dockcast.frames import with_columns_no_pushdown
from dockcast.functions import markup
from dockcast.functions.text import extract_first_number, strip
from dockcast.schemas import RAW_WEATHER_COLUMNS

OBSERVATION_TABLE = ("aria-labelledby", "History observation")
SUMMARY_POSITION = 2

# The summary rows to extract, keyed by output column prefix, and the three values in each row.
SUMMARY_MEASURES = {"high": "High Temp", "low": "Low Temp", "average": "Average Temp"}
SUMMARY_VALUES = ("actual", "historic", "record")
SUMMARY_COLUMNS = tuple(
    f"{name}_{value_type}" for name in SUMMARY_MEASURES for value_type in SUMMARY_VALUES
)


def extract_observation_rows(
    pages_df: DataFrame, with_summary: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Extract each row of a page's observation table as ten string columns, numbered by ``row_no``.

    The first row is the header and is skipped. ``with_summary`` adds the page's daily summary as
    nine numeric columns. With ``keep_empty``, a page without observations yields one row of nulls.
    """
    tables_df = with_columns_no_pushdown(pages_df, tables=markup.tables("html")).drop(
        "html"
    )
    if with_summary:
        tables_df = _add_summary_columns(tables_df)
    passthrough = tables_df.drop("tables").columns
    table = markup.find_table_by_attribute(col("tables"), *OBSERVATION_TABLE)
    cells_df = with_columns_no_pushdown(
        with_columns_no_pushdown(tables_df, table=table),
        table=markup.extract_table_cells(col("table")),
    )
    explode = posexplode_outer if keep_empty else posexplode
    data_rows = F.slice("table", 2, array_size("table"))
    rows_df = cells_df.select(*passthrough, explode(data_rows).alias("place", "cells"))
    rows_df = rows_df.select(
        *passthrough,
        (col("place") + 1).alias("row_no"),
        *[
            strip(get("cells", index)).alias(name)
            for index, name in enumerate(RAW_WEATHER_COLUMNS)
        ],
    )
    return rows_df.replace("", None, list(RAW_WEATHER_COLUMNS))


def _add_summary_columns(pages_df: DataFrame) -> DataFrame:
    """Pivot the summary table into columns within each page's row, avoiding a shuffle or join."""
    table = markup.find_table_by_position(col("tables"), SUMMARY_POSITION)
    rows = markup.extract_table_cells(col("summary"), row_headers=True)
    measure_rows = F.filter(rows, lambda row, index: (index > 0) & (size(row) == 4))
    summaries_df = with_columns_no_pushdown(
        with_columns_no_pushdown(pages_df, summary=table), summary=measure_rows
    )
    summary_columns = {}
    for name, title in SUMMARY_MEASURES.items():
        row = _find_row_by_title(col("summary"), title)
        for index, value_type in enumerate(SUMMARY_VALUES, start=1):
            summary_columns[f"{name}_{value_type}"] = extract_first_number(row[index])
    return summaries_df.withColumns(summary_columns).drop("summary")


def _find_row_by_title(rows: Column, title: str) -> Column:
    return get(F.filter(rows, lambda row: strip(row[0]) == title), 0)
