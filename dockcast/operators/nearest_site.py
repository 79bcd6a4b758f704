"""Nearest-neighbor lookup of weather sites by coordinates."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    floor,
    struct,
    transform,
    when,
    zip_with,
)

from dockcast.frames import (
    with_columns_no_pushdown,
    constant,
    prepare_lookup,
    materialize,
)
from dockcast.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from dockcast.functions.numbers import is_finite

MAX_INLINE_SITES = 128

# Grid cell widths in Earth radii, from about 200 m up to the whole globe.
CELL_WIDTHS = tuple(2.0**exponent for exponent in range(-15, 2, 2))


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    lat_col: str = "lat",
    lng_col: str = "lng",
    max_inline_sites: int = MAX_INLINE_SITES,
) -> DataFrame:
    """Add ``site_id``, ``site_name`` and ``site_km`` of the nearest site, with no distance limit.

    Ties are broken by the lowest ``line_no``. Sites without finite coordinates are ignored, and
    points without them get nulls. A small site list is inlined as a literal to avoid shuffling the
    points; a larger one uses an exact search on a spatial grid.
    """
    valid_sites = sites.filter(is_finite("lat") & is_finite("lng"))
    valid_sites = valid_sites.select("line_no", "site_id", "name", "lat", "lng")
    collected_sites = [
        site.asDict() for site in valid_sites.limit(max_inline_sites + 1).collect()
    ]
    if len(collected_sites) <= max_inline_sites:
        candidates = transform(
            constant(collected_sites, f"array<{valid_sites.schema.simpleString()}>"),
            lambda site: _candidate_struct(col(lat_col), col(lng_col), site),
        )
        nearest = when(is_finite(lat_col) & is_finite(lng_col), array_min(candidates))
        matched = with_columns_no_pushdown(points, _nearest=nearest)
    else:
        positions = (
            points.filter(is_finite(lat_col) & is_finite(lng_col))
            .select(lat_col, lng_col)
            .distinct()
        )
        nearest_sites = _search_grid(positions.toDF("lat", "lng"), valid_sites).toDF(
            lat_col, lng_col, "_nearest"
        )
        matched = points.join(prepare_lookup(nearest_sites), [lat_col, lng_col], "left")
    return matched.select(
        *points.columns, "_nearest.site_id", "_nearest.site_name", "_nearest.site_km"
    )


def _candidate_struct(lat: Column, lng: Column, site: Column) -> Column:
    return struct(
        haversine_km(lat, lng, site["lat"], site["lng"]).alias("site_km"),
        site["line_no"].alias("line_no"),
        site["site_id"].alias("site_id"),
        site["name"].alias("site_name"),
    )


def _search_grid(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the nearest site for each distinct position using progressively coarser grids.

    The 27 cells around a position contain every site within one cell width of it, so a best
    candidate within that distance is the true nearest. Other positions are retried on the next grid.
    """
    deduplicated_sites = sites.groupBy("lat", "lng").agg(
        F.min(struct("*")).alias("site")
    )
    sites = materialize(deduplicated_sites.select("site"))
    positions = materialize(positions)
    cell_offsets = constant(
        list(itertools.product((-1, 0, 1), repeat=3)), "array<array<bigint>>"
    )
    matches_per_grid = []
    for width in CELL_WIDTHS:
        neighbor_cell = zip_with(
            _cell("site.lat", "site.lng", width), "step", lambda a, b: a + b
        )
        site_cells = sites.withColumn("step", explode(cell_offsets)).select(
            "site", neighbor_cell.alias("cell")
        )
        best_candidates = (
            positions.withColumn("cell", _cell("lat", "lng", width))
            .join(site_cells, "cell")
            .groupBy("lat", "lng")
            .agg(
                F.min(_candidate_struct(col("lat"), col("lng"), col("site"))).alias(
                    "nearest"
                )
            )
        )
        if width != CELL_WIDTHS[-1]:
            best_candidates = best_candidates.filter(
                col("nearest.site_km") < width * EARTH_RADIUS_KM
            )
        matches_per_grid.append(materialize(best_candidates))
        positions = materialize(
            positions.join(matches_per_grid[-1], ["lat", "lng"], "anti")
        )
        if positions.isEmpty():
            break
    return reduce(DataFrame.union, matches_per_grid)


def _cell(lat_col: str, lng_col: str, width: float) -> Column:
    return array(
        *[floor(component / width) for component in unit_vector(lat_col, lng_col)]
    )
