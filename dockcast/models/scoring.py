"""Scoring of prediction requests. Errors are handled per row, so bad requests are isolated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    rint,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from dockcast.frames import with_columns_no_pushdown, empty_table
from dockcast.functions.text import parse_json_document
from dockcast.functions.times import calendar_fields, parse_clock_hour
from dockcast.models.features import FeatureEncoder
from dockcast.models.model import model_from_row

RESPONSE_SCHEMA = (
    "request_id bigint, instance_no int, received_at timestamp_ntz, model_version int, "
    "prediction double, error string"
)
FORM_RESPONSE_SCHEMA = (
    "request_id bigint, valid boolean, feature_values array<double>, prediction double, "
    "bikes bigint"
)

# Inclusive bounds for the form's numeric fields.
FORM_LIMITS = {
    "station_code": (0, 100),
    "duration": (0, 1000),
    "distance_km": (0, 1000),
    "temperature_f": (-50, 150),
    "humidity": (0, 100),
    "wind_speed": (0, 150),
    "precip": (0, 100),
}


def score_requests(requests: DataFrame, run: Row | None) -> DataFrame:
    """Score JSON requests, returning one row per instance or one ``error`` row per bad request.

    Features are matched by name. ``bad_request`` means that no instances could be parsed, and
    ``bad_features`` that an instance has a missing or non-numeric feature. Requests are
    deduplicated after scoring to avoid shuffling their bodies. The result is empty if ``run``
    is None.
    """
    if run is None:
        return empty_table(requests.sparkSession, RESPONSE_SCHEMA)
    model = model_from_row(run)
    # Feature names are arbitrary strings, so parsed fields are renamed by position.
    aliases = {
        name: f"x{index}" for index, name in enumerate(dict.fromkeys(model.features))
    }
    feature_schema = StructType([StructField(name, DoubleType()) for name in aliases])
    aliased_ddl = ", ".join(f"{alias} double" for alias in aliases.values())
    parsed = with_columns_no_pushdown(
        requests.filter("channel = 'api'").select("request_id", "received_at", "body"),
        instances=_parse_instances(feature_schema).cast(
            f"array<struct<{aliased_ddl}>>"
        ),
    )
    not_null_sql = " AND ".join(
        f"one.{alias} IS NOT NULL" for alias in aliases.values()
    )
    is_valid = expr(
        f"array_size(instances) > 0 AND forall(instances, one -> {not_null_sql})"
    )
    error = (
        when(is_valid, None)
        .when(array_size(_parse_instances(StringType())) > 0, "bad_features")
        .otherwise("bad_request")
    )
    accepted = when(col("error").isNull(), col("instances"))
    instances = with_columns_no_pushdown(parsed, error=error).select(
        "request_id",
        "received_at",
        "error",
        posexplode_outer(accepted).alias("place", "one"),
    )
    prediction = model.prediction(
        {name: f"one.{alias}" for name, alias in aliases.items()}
    )
    return instances.select(
        "request_id",
        coalesce(col("place") + 1, lit(0)).alias("instance_no"),
        "received_at",
        lit(run.model_version).alias("model_version"),
        when(col("error").isNull(), prediction).alias("prediction"),
        "error",
    ).distinct()


def _parse_instances(element_type: DataType) -> Column:
    schema = StructType().add("instances", ArrayType(element_type))
    return parse_json_document("body", schema)["instances"]


def score_forms(requests: DataFrame, run: Row | None) -> DataFrame:
    """Validate, encode and score form submissions, rounding each prediction to a bike count."""
    if run is None:
        return empty_table(requests.sparkSession, FORM_RESPONSE_SCHEMA)
    model = model_from_row(run)
    encoder = FeatureEncoder.for_features(model.features)
    inputs = encoder.inputs
    validation_rules = [
        *(
            f"{name} BETWEEN {low} AND {high}"
            for name, (low, high) in FORM_LIMITS.items()
        ),
        *(f"{name} IS NOT NULL" for name in ("ride_date", "hour", "condition")),
    ]
    submissions = (
        requests.filter("channel = 'form'")
        .select("request_id", "form.*")
        .distinct()
        .withColumns(
            {
                "station_freq": col("station_code"),
                "hour": parse_clock_hour(col("ride_time")),
                **calendar_fields("ride_date", "month", "day_name"),
            }
        )
        .withColumn("valid", expr(f"({' AND '.join(validation_rules)}) IS TRUE"))
    )
    values = expr(
        f"array({', '.join(str(inputs.get(name, '0D')) for name in model.features)})"
    )
    responses = encoder.encode(submissions).select(
        "request_id",
        "valid",
        when(col("valid"), values).alias("feature_values"),
        when(col("valid"), model.prediction(inputs)).alias("prediction"),
    )
    return responses.withColumn("bikes", rint("prediction").try_cast("bigint"))
