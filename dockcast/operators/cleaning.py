"""Parse, validate and deduplicate raw trip rows into typed rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    octet_length,
    sha2,
    to_json,
    unhex,
    when,
)

from dockcast.frames import with_columns_no_pushdown, prepare_lookup
from dockcast.functions.geo import haversine_km
from dockcast.functions.numbers import is_finite, round_half_even
from dockcast.functions.times import calendar_fields, parse_time, seconds_between
from dockcast.schemas import (
    CLEAN_TRIP_FIELDS,
    STATION,
    TRIP_COORDINATES,
    TRIP_FIELDS,
    TRIP_TIMES,
    YEAR_MONTH,
)

# Exclusive bounds on the duration of a valid ride, in whole minutes.
MIN_MINUTES = 5
MAX_MINUTES = 1440

CALENDAR_COLUMNS = ("year", "month", "day", "hour", "day_name")


def is_complete() -> Column:
    """Return whether none of the 13 trip fields is null, NaN or infinite."""
    condition = expr(" AND ".join(f"{name} IS NOT NULL" for name in TRIP_FIELDS))
    for name in TRIP_COORDINATES:
        condition = condition & is_finite(name)
    return condition


def with_parsed_times(trips: DataFrame) -> DataFrame:
    """Parse the start and end time strings as timestamps; invalid values become null."""
    return with_columns_no_pushdown(
        trips, **{name: parse_time(col(name)) for name in TRIP_TIMES}
    )


def with_duration_and_distance(trips: DataFrame) -> DataFrame:
    """Parse both timestamps and add ``duration`` in whole minutes and ``distance_km``."""
    return with_columns_no_pushdown(
        with_parsed_times(trips),
        duration=round_half_even(
            seconds_between(col("started_at"), col("ended_at")) / 60
        ),
        distance_km=haversine_km(*map(col, TRIP_COORDINATES)),
    )


def filter_valid_rides(trips: DataFrame) -> DataFrame:
    """Add duration and distance, and keep trips with an in-range duration and positive distance."""
    condition = (
        f"duration > {MIN_MINUTES} AND duration < {MAX_MINUTES} AND distance_km > 0"
    )
    return with_duration_and_distance(trips).filter(condition)


def clean(trips: DataFrame) -> DataFrame:
    """Return complete, valid rides with calendar fields, deduplicated within each ``year_month``.

    Duplicates are rows that match on all 13 raw fields. Filtering comes first to keep rejected rows
    out of the only shuffle. In streaming mode, the state stores only a hash of each ride.
    """
    complete_trips = trips.select(YEAR_MONTH, *TRIP_FIELDS).filter(is_complete())
    if trips.isStreaming:
        fingerprinted = complete_trips.withColumn("fingerprint", trip_fingerprint())
        rides = filter_valid_rides(fingerprinted).dropDuplicates(
            [YEAR_MONTH, "fingerprint"]
        )
    else:
        # Two valid timestamp strings are equal if and only if their parsed times and lengths match.
        lengths = {f"{name}_length": octet_length(name) for name in TRIP_TIMES}
        rides = filter_valid_rides(complete_trips.withColumns(lengths)).distinct()
    return rides.withColumns(calendar_fields("started_at", *CALENDAR_COLUMNS)).select(
        *CLEAN_TRIP_FIELDS
    )


def trip_fingerprint() -> Column:
    """Return a SHA-256 hash of the 13 raw fields, used to detect duplicates that arrive later."""
    # Adding zero normalizes -0.0 to 0.0, so both serialize to the same string.
    fields = [
        f"{name} + 0D" if name in TRIP_COORDINATES else name for name in TRIP_FIELDS
    ]
    return unhex(sha2(to_json(expr(f"struct({', '.join(fields)})")), 256))


def compute_cleaning_funnel(trips: DataFrame) -> DataFrame:
    """Count the rows each cleaning rule drops per month, attributed to the first rule they fail."""
    trip_counts = trips.groupBy(YEAR_MONTH, *TRIP_FIELDS).agg(
        count("*").alias("copies")
    )
    enriched = with_duration_and_distance(
        trip_counts.withColumn("complete", is_complete())
    )
    outcome_conditions = {
        "bad_time": "duration IS NULL",
        "too_short": f"duration <= {MIN_MINUTES}",
        "too_long": f"duration >= {MAX_MINUTES}",
        "no_distance": "(distance_km > 0) IS NOT TRUE",
        "kept": "true",
    }
    outcome = when(~col("complete"), "incomplete")
    for name, condition in outcome_conditions.items():
        outcome = outcome.when(expr(condition), name)
    return (
        enriched.withColumn("outcome", outcome)
        .groupBy(YEAR_MONTH)
        .agg(
            F.sum("copies").alias("raw_rows"),
            expr("sum(if(complete, 0, copies))").alias("incomplete"),
            expr("sum(if(complete, copies - 1, 0))").alias("repeated"),
            *[
                count_if(col("outcome") == name).alias(name)
                for name in outcome_conditions
            ],
        )
    )


def count_simultaneous_starts(trips: DataFrame) -> DataFrame:
    """Count the trips per start time and station as ``bike_undocked``."""
    keys = ["started_at", STATION]
    return (
        trips.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("bike_undocked"))
    )


def with_start_group_size(trips: DataFrame) -> DataFrame:
    """Add ``bike_undocked``, the trip count per start time and station; null if either is null.

    A window function would send a whole group to one task. Instead the groups are counted with
    partial aggregation, and only the few with more than one trip are joined back.
    """
    multi_trip_groups = prepare_lookup(
        count_simultaneous_starts(trips).filter(col("bike_undocked") > 1)
    )
    default_size = when(col("started_at").isNotNull() & col(STATION).isNotNull(), 1)
    joined = trips.join(multi_trip_groups, ["started_at", STATION], "left")
    return joined.withColumn("bike_undocked", coalesce("bike_undocked", default_size))
