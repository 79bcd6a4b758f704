"""The two JSON feeds of an availability poll: station information and station status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, posexplode, transform, when
from pyspark.sql.types import StructType

from dockcast.frames import with_columns_no_pushdown
from dockcast.functions.text import STRICT_JSON, parse_json_document
from dockcast.schemas import to_ddl

INFORMATION_FEED = "station_information"
STATUS_FEED = "station_status"

ELEMENT_FIELDS = {
    "station_id": "string",
    "short_name": "string",
    "name": "string",
    "lat": "double",
    "lon": "double",
    "capacity": "int",
    "num_bikes_available": "int",
    "num_ebikes_available": "int",
    "num_docks_available": "int",
    "last_reported": "bigint",
}


def build_element_type(fields: Sequence[str]) -> str:
    """Return the DDL struct type of a station element with only the given fields."""
    return f"struct<{to_ddl({name: ELEMENT_FIELDS[name] for name in fields})}>"


def parse_fetches(
    fetches_df: DataFrame, fields: Sequence[str] = tuple(ELEMENT_FIELDS)
) -> DataFrame:
    """Replace each fetch's ``body`` with a typed ``stations`` array.

    ``stations`` is null if the fetch failed or its body is not valid JSON with an array at
    ``data.stations``. Fields that do not match their declared type become null.
    """
    element_type = build_element_type(fields)
    # One non-object element makes the typed array parse fail; only then parse elements individually.
    per_element_fallback = transform(
        _parse_stations("string"),
        lambda text: from_json(text, element_type, STRICT_JSON),
    )
    stations = when(
        col("http_status") == 200,
        coalesce(_parse_stations(element_type), per_element_fallback),
    )
    return with_columns_no_pushdown(fetches_df, stations=stations).drop("body")


def explode_stations(parsed_df: DataFrame) -> DataFrame:
    """Explode ``stations`` into one row per element, with a 1-based ``element_no``."""
    passthrough = [name for name in parsed_df.columns if name != "stations"]
    elements_df = parsed_df.select(
        *passthrough, posexplode("stations").alias("place", "element")
    )
    return elements_df.select(
        *passthrough, (col("place") + 1).alias("element_no"), "element.*"
    )


def _parse_stations(element_type: str) -> Column:
    schema = StructType.fromDDL(f"data struct<stations array<{element_type}>>")
    return parse_json_document("body", schema)["data"]["stations"]
