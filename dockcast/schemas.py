"""Input table schemas and column groups shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping

STATION = "start_station_name"
HOUR_START = "hour_start"
YEAR_MONTH = "year_month"

BIKE_TYPES = ("classic_bike", "electric_bike")
RIDER_TYPES = ("member", "casual")
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The 13 fields of a monthly trip file.
TRIP_FIELDS = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "string",
    "ended_at": "string",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}
TRIP_TIMES = ("started_at", "ended_at")
TRIP_COORDINATES = tuple(
    name for name, dtype in TRIP_FIELDS.items() if dtype == "double"
)
TRIP_STRING_COLUMNS = tuple(
    name for name, dtype in TRIP_FIELDS.items() if dtype == "string"
)

CLEAN_TRIP_FIELDS = {
    "year_month": "string",
    **TRIP_FIELDS,
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "year": "int",
    "month": "int",
    "day": "int",
    "hour": "int",
    "day_name": "string",
    "duration": "double",
    "distance_km": "double",
}

# The 16 columns of the ride file that the trainer and the drift check read.
TRAINER_FIELDS = {
    "started_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "month": "int",
    "hour": "int",
    "day_name": "string",
    "duration": "double",
    "distance_km": "double",
    "temperature_f": "double",
    "humidity": "double",
    "wind_speed": "double",
    "precip": "double",
    "condition": "string",
    "bike_undocked": "bigint",
    "member_casual": "string",
    "rideable_type": "string",
}
TRAINER_STRING_COLUMNS = tuple(
    name for name, dtype in TRAINER_FIELDS.items() if dtype == "string"
)
TRAINER_NUMERIC_COLUMNS = tuple(
    name
    for name, dtype in TRAINER_FIELDS.items()
    if dtype in ("int", "bigint", "double")
)

# The columns of a raw weather report, in the order they appear on a history page.
RAW_WEATHER_COLUMNS = (
    "obs_time",
    "temperature",
    "dew_point",
    "humidity",
    "wind",
    "wind_speed",
    "wind_gust",
    "pressure",
    "precip",
    "condition",
)

FORM_FIELDS = {
    "station_code": "int",
    "ride_date": "date",
    "ride_time": "string",
    "duration": "double",
    "distance_km": "double",
    "temperature_f": "double",
    "humidity": "double",
    "wind_speed": "double",
    "precip": "double",
    "condition": "string",
}

# Schema of a fitted model: linear models populate `intercept` and `terms`, trees populate `nodes`.
MODEL_FIELDS = {
    "algorithm": "string",
    "features": "array<string>",
    "intercept": "double",
    "terms": "array<struct<feature:string,center:double,spread:double,weight:double>>",
    "nodes": (
        "array<struct<node_no:int,feature:string,threshold:double,"
        "left_no:int,right_no:int,leaf_value:double>>"
    ),
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


TABLES = {
    "trips_raw": {**TRIP_FIELDS, "source_file": "string"},
    "trip_archives": {
        "archive_id": "bigint",
        "file_name": "string",
        "fetched_at": "timestamp_ntz",
        "content": "binary",
    },
    "trip_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "training_input": {"line_no": "bigint", "dataset": "string", **TRAINER_FIELDS},
    "stations": {
        "line_no": "bigint",
        "station_id": "string",
        "name": "string",
        "lat": "double",
        "lng": "double",
    },
    "station_feeds": {
        "fetch_id": "bigint",
        "system_id": "string",
        "snapshot_ts": "timestamp_ntz",
        "feed": "string",
        "received_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "weather_stations": {
        "line_no": "bigint",
        "site_id": "string",
        "name": "string",
        "lat": "double",
        "lng": "double",
    },
    "weather_raw": {
        "line_no": "bigint",
        "site_id": "string",
        "obs_date": "string",
        **dict.fromkeys(RAW_WEATHER_COLUMNS, "string"),
    },
    "weather_pages": {
        "page_id": "bigint",
        "site_id": "string",
        "page_date": "date",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "model_runs": {
        "run_id": "string",
        "model_name": "string",
        "algorithm": "string",
        "finished_at": "timestamp_ntz",
        "model_version": "int",
        "params": "string",
        "val_mse": "double",
        "val_r2": "double",
        "test_mse": "double",
        "test_r2": "double",
        **MODEL_FIELDS,
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "channel": "string",
        "form": f"struct<{to_ddl(FORM_FIELDS)}>",
        "body": "string",
    },
    "metric_points": {
        "point_id": "bigint",
        "deployment": "string",
        "metric": "string",
        "ts": "timestamp_ntz",
        "value": "double",
        "received_at": "timestamp_ntz",
    },
    "classifier_output": {
        "line_no": "bigint",
        "true_label": "int",
        "predicted_label": "int",
        "member_casual": "string",
        "rideable_type": "string",
    },
}
