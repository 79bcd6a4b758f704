"""Demand per station and hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
)

from dockcast.functions.numbers import non_finite_to_null
from dockcast.functions.times import (
    add_hours,
    calendar_fields,
    to_epoch_hours,
    period_start,
)
from dockcast.operators.resample import (
    AggregationSpec,
    to_intervals,
    fill_gaps,
    with_spans,
)
from dockcast.schemas import HOUR_START, STATION

HOUR_KEY = (STATION, HOUR_START)
CALENDAR_COLUMNS = ("month", "hour", "day_name")
HOURLY_VALUE_COLUMNS = (
    *CALENDAR_COLUMNS,
    "duration",
    "distance_km",
    "temperature_f",
    "humidity",
    "wind_speed",
    "precip",
    "condition",
    "bike_undocked",
)

HOURLY_AGGREGATIONS = AggregationSpec(
    firsts=(*CALENDAR_COLUMNS, "condition"),
    sums=("duration", "distance_km", "precip", "bike_undocked"),
    means=("temperature_f", "humidity", "wind_speed"),
)
TRAINER_AGGREGATIONS = replace(
    HOURLY_AGGREGATIONS, firsts=(*HOURLY_AGGREGATIONS.firsts, "rideable_type")
)
RIDE_AGGREGATIONS = replace(HOURLY_AGGREGATIONS, firsts=("condition",))


def with_hour_start(rides: DataFrame) -> DataFrame:
    """Drop rides missing a station or start time, add the hour, and null out non-finite values."""
    sanitized_columns = {
        name: non_finite_to_null(name)
        for name, dtype in rides.dtypes
        if dtype == "double"
    }
    valid_rides = rides.filter(f"started_at IS NOT NULL AND {STATION} IS NOT NULL")
    return valid_rides.withColumns(
        {**sanitized_columns, HOUR_START: period_start("started_at", 3600)}
    )


def aggregate_station_hours(rides: DataFrame) -> DataFrame:
    """Aggregate clean rides by station and hour, deriving calendar fields from the hour."""
    return with_calendar(
        RIDE_AGGREGATIONS.aggregate(with_hour_start(rides), HOUR_KEY, ["started_at"])
    )


def with_calendar(hourly_demand: DataFrame) -> DataFrame:
    """Add calendar fields to ``RIDE_AGGREGATIONS`` output and select the demand table's columns."""
    return hourly_demand.withColumns(
        calendar_fields(HOUR_START, *CALENDAR_COLUMNS)
    ).select(*HOUR_KEY, *HOURLY_VALUE_COLUMNS)


def aggregate_trainer_station_hours(rides: DataFrame) -> DataFrame:
    """Aggregate the trainer's ride file by station and hour, using its stored calendar fields."""
    hourly_demand = TRAINER_AGGREGATIONS.aggregate(
        with_hour_start(rides), HOUR_KEY, ["started_at", "line_no"]
    )
    return hourly_demand.select(*HOUR_KEY, *HOURLY_VALUE_COLUMNS, "rideable_type")


def fill_missing_hours(hourly_demand: DataFrame) -> DataFrame:
    """Fill the gaps in each station's series between its first and last hour."""
    return fill_gaps(hourly_demand, [STATION], HOUR_START, TRAINER_AGGREGATIONS)


def resample_to_periods(
    hourly_demand: DataFrame,
    frequencies: Sequence[str],
    series_keys: Sequence[str] = (STATION,),
) -> DataFrame:
    """Resample sparse hourly demand to gap-free periods, grouped by ``series_keys``.

    A frequency is ``hour``, ``day``, ``week`` (starting Monday), ``month``, or a number of hours
    that evenly divides a day, such as ``6h``.
    """
    intervals = to_intervals(
        with_spans(hourly_demand, series_keys, HOUR_START),
        HOUR_START,
        HOURLY_AGGREGATIONS,
    )
    period_structs = [
        struct(
            lit(frequency).alias("frequency"),
            _interval_period_starts(frequency).alias("periods"),
        )
        for frequency in dict.fromkeys(frequencies)
    ]
    # An hour with rides maps to one period. A gap interval only ensures that its periods exist.
    exploded = intervals.select("*", inline(array(*period_structs)))
    exploded = exploded.withColumn("period_start", explode("periods"))
    keys = ["frequency", *series_keys, "period_start"]
    return HOURLY_AGGREGATIONS.aggregate(exploded, keys, [HOUR_START]).select(
        *keys, *HOURLY_VALUE_COLUMNS
    )


def _interval_period_starts(frequency: str) -> Column:
    last_hour = add_hours(col(HOUR_START), col("hours") - 1)
    if frequency in ("week", "month"):
        first_start = trunc(to_date(HOUR_START), frequency).cast("timestamp_ntz")
        return sequence(first_start, last_hour, expr(f"INTERVAL 1 {frequency}"))
    period_hours = {"hour": "1", "day": "24"}.get(
        frequency, frequency.removesuffix("h")
    )
    if not period_hours.isdecimal():
        raise ValueError(f"Unknown frequency {frequency!r}")
    first_start = period_start(HOUR_START, 3600 * int(period_hours))
    return sequence(first_start, last_hour, expr(f"INTERVAL {period_hours} HOURS"))


def compute_station_activity(rides: DataFrame) -> DataFrame:
    """Return each station's ``station_freq`` (the length of its hourly series) and ride count."""
    span_hours = (
        to_epoch_hours(F.max("started_at")) - to_epoch_hours(F.min("started_at")) + 1
    )
    return (
        rides.dropna(subset=["started_at", STATION])
        .groupBy(STATION)
        .agg(span_hours.alias("station_freq"), count("*").alias("rides"))
    )
