"""Station availability from parsed feed fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat,
    expr,
    inline_outer,
    max_by,
    posexplode_outer,
    struct,
    try_subtract,
    when,
)

from dockcast.sources.feeds import (
    ELEMENT_FIELDS,
    INFORMATION_FEED,
    STATUS_FEED,
    explode_stations,
)

SNAPSHOT_KEY = ("system_id", "snapshot_ts")
INFORMATION_FIELDS = ("short_name", "name", "capacity")
STATUS_FIELDS = (
    "num_bikes_available",
    "num_ebikes_available",
    "num_docks_available",
    "last_reported",
)
JOINED_FIELDS = ("station_id", *INFORMATION_FIELDS, *STATUS_FIELDS)

SNAPSHOT_FIELDS = {
    "system_id": "string",
    "snapshot_ts": "timestamp_ntz",
    "station_id": "string",
    "short_name": "string",
    "name": "string",
    "num_bikes_available": "int",
    "num_ebikes_available": "int",
    "num_docks_available": "int",
    "capacity": "int",
    "last_reported": "bigint",
    "num_cl_bikes_available": "int",
}
READING_FIELDS = {
    "system_id": "string",
    "station_id": "string",
    "snapshot_ts": "timestamp_ntz",
    "fetch_id": "bigint",
    "element_no": "int",
    **{name: ELEMENT_FIELDS[name] for name in STATUS_FIELDS},
}


def classic_bike_count() -> Column:
    """Return total bikes minus e-bikes. Feeds sometimes make this negative; it is not clamped."""
    return try_subtract("num_bikes_available", "num_ebikes_available")


def join_station_feeds(parsed_fetches: DataFrame) -> DataFrame:
    """Inner-join each snapshot's latest valid information and status fetches on station ID."""
    return (
        match_feed_elements(get_latest_feeds(parsed_fetches))
        .filter("paired")
        .drop("paired")
    )


def get_latest_feeds(parsed_fetches: DataFrame) -> DataFrame:
    """Return one row per snapshot with the elements of each feed's latest valid fetch."""
    valid_fetches = parsed_fetches.filter(col("stations").isNotNull())
    return valid_fetches.groupBy(*SNAPSHOT_KEY).agg(
        *[
            max_by("stations", when(col("feed") == feed, col("fetch_id"))).alias(feed)
            for feed in (INFORMATION_FEED, STATUS_FEED)
        ]
    )


def match_feed_elements(snapshots: DataFrame) -> DataFrame:
    """Match the two feeds of each snapshot by station. ``paired`` is false for unmatched rows.

    Every snapshot produces at least one row. Its elements are already in one partition, so grouping
    them by station needs no extra shuffle.
    """
    elements = snapshots.select(
        *SNAPSHOT_KEY,
        array_size(INFORMATION_FEED).alias("informed"),
        posexplode_outer(concat(INFORMATION_FEED, STATUS_FEED)).alias(
            "place", "element"
        ),
    ).selectExpr(*SNAPSHOT_KEY, "place < informed AS informs", "element.*")

    def collect_elements(condition: Column, fields: tuple[str, ...]) -> Column:
        return collect_list(
            when(condition & col("station_id").isNotNull(), struct(*fields))
        )

    stations = elements.groupBy(*SNAPSHOT_KEY, "station_id").agg(
        collect_elements(col("informs"), INFORMATION_FIELDS).alias("information"),
        collect_elements(~col("informs"), STATUS_FIELDS).alias("status"),
    )
    return (
        stations.withColumn(
            "paired", expr("size(information) > 0 AND size(status) > 0")
        )
        .select("*", inline_outer("information"))
        .select("*", inline_outer("status"))
        .withColumn("num_cl_bikes_available", classic_bike_count())
        .select(*SNAPSHOT_FIELDS, "paired")
    )


def extract_status_readings(parsed_fetches: DataFrame) -> DataFrame:
    """Return one row per status element with a non-null ``station_id``."""
    elements = explode_stations(parsed_fetches.filter(col("feed") == STATUS_FEED))
    return elements.filter(col("station_id").isNotNull()).select(*READING_FIELDS)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each station's latest reading by snapshot time, then fetch ID, then array index."""
    latest = max_by(struct("*"), struct("snapshot_ts", "fetch_id", "element_no"))
    return (
        readings.groupBy("system_id", "station_id")
        .agg(latest.alias("row"))
        .select("row.*")
    )
