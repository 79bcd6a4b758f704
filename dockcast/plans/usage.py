"""Jobs that analyze ridership against weather and against bike and dock availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from dockcast.frames import materialize, spread
from dockcast.functions.times import to_epoch_hours, period_start, from_epoch_seconds
from dockcast.operators.availability import JOINED_FIELDS, join_station_feeds
from dockcast.operators.weather import with_nearest_weather
from dockcast.plans.trips import clean_rides
from dockcast.plans.weather import MAIN_SITE, get_site_rides_and_observations
from dockcast.schemas import HOUR_START
from dockcast.session import resolve_output_dir
from dockcast.sources.feeds import parse_fetches
from dockcast.sources.store import save_table
from dockcast.sources.tables import read_table

BINNED_READINGS = ("temperature_f", "humidity", "wind_speed")

_AVAILABILITY_COLUMNS = ("short_name", "num_bikes_available", "num_docks_available")


def weather_usage_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site_id: str = MAIN_SITE,
) -> DataFrame:
    """Report hourly ridership by weather condition and by binned weather reading.

    Every hour from the first ride to the last, including hours without rides, is joined to the
    observation nearest its midpoint. ``usage_index`` adjusts for weekly seasonality: it is a bin's
    ride count divided by the count expected from the mean for the same weekdays and hours.
    """
    hourly_usage = _aggregate_hourly_usage(clean_rides(spark, data_dir))
    # Small enough to broadcast: one row per hour of the week.
    baseline = broadcast(hourly_usage.groupBy("slot").agg(avg("rides").alias("usual")))
    enriched_df = with_nearest_weather(
        *get_site_rides_and_observations(
            hourly_usage.join(baseline, "slot"), data_dir, site_id
        )
    )
    bin_exprs = {
        "condition": col("condition"),
        **{name: _bin_by_tens(name) for name in BINNED_READINGS},
        "precip": when(col("precip") > 0, "wet").when(isnotnull("precip"), "dry"),
    }
    binned_df = enriched_df.withColumns(bin_exprs).unpivot(
        ["rides", "minutes", "usual"], list(bin_exprs), "factor", "band"
    )
    agg_exprs = (
        "count(*) AS hours",
        "sum(rides) AS rides",
        "avg(rides) AS rides_per_hour",
        "try_divide(sum(minutes), sum(rides)) AS mean_duration",
        "try_divide(sum(rides), sum(usual)) AS usage_index",
    )
    report = (
        binned_df.fillna({"band": "unknown"})
        .groupBy("factor", "band")
        .agg(*map(F.expr, agg_exprs))
    )
    return save_table(report, f"{resolve_output_dir(spark, output_dir)}/weather_usage")


def availability_vs_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each station's available bikes and docks with its hourly departures and arrivals.

    Availability comes from the station's earliest snapshot in each hour, taking the minimum values
    across duplicate entries. Rides are joined to stations on ``short_name``; the counts are null if
    that key is null. A shortfall is the amount by which the hour's net flow exceeds availability.
    """
    fetches = spread(read_table(spark, data_dir, "station_feeds"))
    station_keys = ["system_id", "station_id"]
    snapshots = join_station_feeds(parse_fetches(fetches, JOINED_FIELDS)).groupBy(
        *station_keys, "snapshot_ts"
    )
    availability = (
        snapshots.agg(
            struct(*[F.min(name).alias(name) for name in _AVAILABILITY_COLUMNS]).alias(
                "stock"
            )
        )
        .groupBy(*station_keys, period_start("snapshot_ts", 3600).alias(HOUR_START))
        .agg(min_by("stock", "snapshot_ts").alias("stock"))
        .select(*station_keys, HOUR_START, "stock.*")
    )
    flows = _count_hourly_flows(clean_rides(spark, data_dir))
    count_exprs = [
        f"nvl2(short_name, nvl({n}, 0), NULL) AS {n}"
        for n in ("departures", "arrivals")
    ]
    joined_df = availability.join(flows, ["short_name", HOUR_START], "left")
    shortfalls = {
        "bike_shortfall": F.expr("departures - arrivals - num_bikes_available"),
        "dock_shortfall": F.expr("arrivals - departures - num_docks_available"),
    }
    report = joined_df.selectExpr(*availability.columns, *count_exprs).withColumns(
        {name: when(expr < 0, 0).otherwise(expr) for name, expr in shortfalls.items()}
    )
    return save_table(
        report, f"{resolve_output_dir(spark, output_dir)}/availability_vs_demand"
    )


def _aggregate_hourly_usage(rides: DataFrame) -> DataFrame:
    """Return gap-filled hourly ``rides`` and ``minutes``, with the midpoint as ``started_at``."""
    agg_exprs = count("*").alias("rides"), F.sum("duration").alias("minutes")
    active_hours = materialize(
        rides.groupBy(to_epoch_hours("started_at").alias("id")).agg(*agg_exprs)
    )
    start_hour, end_hour = active_hours.selectExpr(
        "nvl(min(id), 0)", "nvl(max(id) + 1, 0)"
    ).first()
    all_hours = (
        rides.sparkSession.range(start_hour, end_hour)
        .join(active_hours, "id", "left")
        .fillna({"rides": 0})
    )
    midpoint = from_epoch_seconds(col("id") * 3600 + 1800)
    return all_hours.withColumns(
        {"started_at": midpoint, "slot": pmod("id", lit(7 * 24))}
    )


def _bin_by_tens(column_name: str) -> Column:
    lower_bound = floor(col(column_name).try_cast("decimal(38, 12)"), lit(-1))
    return lower_bound.cast("string")


def _count_hourly_flows(rides: DataFrame) -> DataFrame:
    """Count departures and arrivals per station ID and hour in a single pass over the rides."""
    stack_expr = (
        "stack(2, start_station_id, started_at, true, end_station_id, ended_at, false)"
    )
    events = rides.selectExpr(f"{stack_expr} AS (short_name, time, leaves)")
    return events.groupBy(
        "short_name", period_start("time", 3600).alias(HOUR_START)
    ).agg(
        count_if("leaves").alias("departures"),
        count_if(~col("leaves")).alias("arrivals"),
    )
