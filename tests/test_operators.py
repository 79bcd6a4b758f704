"""Tests for joins, resampling and ordering against brute force and pandas on generated data."""

from __future__ import annotations

import math
import random
import statistics
from datetime import datetime, timedelta
from itertools import accumulate

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dockcast.frames import create_small_df
from dockcast.functions.times import period_start
from dockcast.operators import ordering
from dockcast.operators.nearest_site import with_nearest_site
from dockcast.operators.resample import AggregationSpec, fill_gaps
from dockcast.operators.time_join import join_backward, join_nearest
from tests.support import assert_same_rows, at, add_row_numbers, records

seeds = st.integers(0, 2**32)


def generate_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Generate timestamps on microsecond- to century-scale grids to make ties and long gaps common."""
    steps = [
        timedelta(microseconds=1),
        timedelta(minutes=90),
        timedelta(days=16),
        timedelta(days=30_000),
    ]
    return [
        at("2024-03-10 02:00") + rng.choice(steps) * rng.randint(-12, 12)
        for _ in range(count)
    ]


@given(seed=seeds)
@pytest.mark.parametrize("join", [join_nearest, join_backward])
def test_time_joins_match_brute_force(spark, join, seed):
    rng = random.Random(seed)
    observations = add_row_numbers(
        {"site": rng.choice(["a", "a", "b", None]), "seen": time}
        for time in [*generate_timestamps(rng, rng.choice([1, 8, 60])), None]
    )
    rows = [
        {"site": site, "time": time}
        for time in [*generate_timestamps(rng, 120), None]
        for site in ("a", "b", "c", None)
    ]

    def brute_force_join(row):
        candidates = [
            o
            for o in observations
            if o["seen"] and row["time"] and o["site"] and o["site"] == row["site"]
        ]
        if join is join_nearest:
            best = min(
                candidates,
                key=lambda o: (abs(o["seen"] - row["time"]), o["line_no"]),
                default={},
            )
        else:
            earlier = [o for o in candidates if o["seen"] <= row["time"]]
            best = max(earlier, key=lambda o: (o["seen"], o["line_no"]), default={})
        return row | {name: best.get(name) for name in ("seen", "line_no")}

    joined_df = join(
        create_small_df(spark, rows, "site string, time timestamp_ntz"),
        create_small_df(
            spark, observations, "site string, seen timestamp_ntz, line_no int"
        ).repartition(3),
        row_time="time",
        observed="seen",
        order=["line_no"],
        by=["site"],
    )
    assert_same_rows(joined_df, map(brute_force_join, rows))


def haversine_km(point, site):
    lat1, lng1, lat2, lng2 = map(
        math.radians, (point["lat"], point["lng"], site["lat"], site["lng"])
    )
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlng = math.sin((lng2 - lng1) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlng**2
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


@pytest.mark.parametrize("max_inline_sites", [0, 1000], ids=["grid", "inline"])
def test_nearest_site_strategies_match_brute_force(spark, max_inline_sites):
    rng = random.Random(5)

    def sample_points(lat, lng, max_offset, count):
        return [
            {
                "lat": lat + rng.uniform(-max_offset, max_offset),
                "lng": lng + rng.uniform(-max_offset, max_offset),
            }
            for _ in range(count)
        ]

    site_coords = (
        sample_points(44.6, -96.3, 0.02, 60)
        + sample_points(44, -96, 3, 30)
        + sample_points(89.5, 179.9, 0.4, 10)
    )
    sites = [
        s | {"site_id": str(s["line_no"]), "name": "n"}
        for s in add_row_numbers(site_coords + site_coords[:20])
    ]
    points = (
        site_coords[:5]
        + sample_points(44.6, -96.3, 0.05, 150)
        + sample_points(0, 0, 90, 40)
    )
    points += sample_points(89.5, -179.9, 0.4, 10)
    points.append({"lat": -44.6, "lng": 83.7})
    invalid_points = [{"lat": None, "lng": 1.0}, {"lat": math.inf, "lng": 1.0}]
    expected = [
        point | dict.fromkeys(("site_id", "site_name", "site_km"))
        for point in invalid_points
    ]
    for point in points:
        km, line_no = min(
            (haversine_km(point, site), site["line_no"]) for site in sites
        )
        expected.append(
            point | {"site_id": str(line_no), "site_name": "n", "site_km": km}
        )
    result_df = with_nearest_site(
        create_small_df(spark, points + invalid_points, "lat double, lng double"),
        create_small_df(
            spark,
            sites + invalid_points,
            "line_no bigint, site_id string, name string, lat double, lng double",
        ),
        max_inline_sites=max_inline_sites,
    )
    assert_same_rows(result_df, expected)


@given(seed=seeds)
def test_hourly_resampling_matches_pandas(spark, seed):
    rng = random.Random(seed)
    rows = add_row_numbers(
        {
            "key": rng.choice("abc"),
            "time": at("2024-03-09 20:00") + timedelta(minutes=20 * rng.randrange(60)),
            "label": rng.choice(["x", "y", None]),
            "amount": rng.choice([1.5, -2.0, None]),
            "level": rng.choice([3.0, 8.0, None]),
        }
        for _ in range(50)
    )
    schema = "key string, time timestamp_ntz, label string, amount double, level double, line_no int"
    agg_spec = AggregationSpec(firsts=("label",), sums=("amount",), means=("level",))
    source_df = (
        create_small_df(spark, rows, schema)
        .repartition(4)
        .withColumn("hour", period_start("time", 3600))
    )
    hourly_df = fill_gaps(
        agg_spec.aggregate(source_df, ["key", "hour"], ["time", "line_no"]),
        ["key"],
        "hour",
        agg_spec,
    )

    sorted_pdf = pd.DataFrame(rows).sort_values(["time", "line_no"])
    sorted_pdf = sorted_pdf.set_index("time").rename_axis("hour")
    expected = (
        sorted_pdf.groupby("key")
        .resample("h")
        .agg({"label": "first", "amount": "sum", "level": "mean"})
    )
    expected = expected.astype(object).where(expected.notna(), None)
    expected = expected.reset_index().to_dict("records")
    assert_same_rows(
        hourly_df, [row | {"hour": row["hour"].to_pydatetime()} for row in expected]
    )


def test_fill_gaps_covers_full_range_with_outlier_date(spark):
    endpoints = [
        {"key": "a", "hour": at(day), "amount": 1}
        for day in ("1924-01-01", "2024-01-01")
    ]
    source_df = create_small_df(
        spark, endpoints, "key string, hour timestamp_ntz, amount int"
    )
    filled_df = fill_gaps(source_df, ["key"], "hour", AggregationSpec(sums=("amount",)))
    expected_hours = (endpoints[1]["hour"] - endpoints[0]["hour"]) // timedelta(
        hours=1
    ) + 1
    totals_df = filled_df.selectExpr("count(*)", "count(DISTINCT hour)", "sum(amount)")
    assert totals_df.first() == (expected_hours, expected_hours, 2)


def test_positions_and_running_totals_continue_across_partitions(
    spark, many_partitions
):
    df = spark.range(5000).selectExpr("id * 7919 % 5003 AS key", "id % 4 AS amount")
    sorted_rows = sorted(df.collect())
    indexed_df, count = ordering.with_position(df, ["key"])
    assert indexed_df.rdd.getNumPartitions() > 1
    assert count == 5000 and [
        row.position for row in sorted(indexed_df.collect())
    ] == list(range(5000))
    running_total_df, total = ordering.with_running_total(
        df, ["key"], "amount", "before"
    )
    expected = list(accumulate((row.amount for row in sorted_rows), initial=0))
    assert [
        *(row.before for row in sorted(running_total_df.collect())),
        total,
    ] == expected


def test_median_bounds_are_exact(spark, many_partitions):
    df = spark.range(3001).selectExpr(
        "nullif(id % 4, 0) AS key", "nullif(id * id % 977, 1) AS value"
    )
    values_by_key = {}
    for row in records(df.where(col("value").isNotNull())):
        values_by_key.setdefault(row["key"], []).append(row["value"])
    expected = [
        {
            "key": key,
            "lower_middle": statistics.median_low(values),
            "upper_middle": statistics.median_high(values),
        }
        for key, values in values_by_key.items()
    ]
    assert_same_rows(ordering.compute_median_bounds(df, ["key"], "value"), expected)
