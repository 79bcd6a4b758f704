"""Data contracts and data quality check suites, each evaluated in one aggregation pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from dockcast.functions.numbers import nan_to_null
from dockcast.functions.times import parse_time
from dockcast.operators.profiling import (
    aggregate_by_name,
    nullify_non_finite,
    infer_domains,
    value_counts,
)
from dockcast.schemas import BIKE_TYPES, DAY_NAMES, RIDER_TYPES, TRIP_FIELDS

# A contract maps each non-nullable column to an optional constraint on its values.
Contract = Mapping[str, Column | None]

TRIP_DOMAINS = {"member_casual": RIDER_TYPES, "rideable_type": BIKE_TYPES}
MISSING_END_NAME_BUDGET = 1000

_TYPE_NAMES = {"timestamp_ntz": "timestamp", "int": "integer", "bigint": "integer"}


def trip_contract() -> Contract:
    """Return the data contract for raw trips."""
    domain_constraints = {
        name: col(name).isin(*allowed) for name, allowed in TRIP_DOMAINS.items()
    }
    return dict.fromkeys(TRIP_FIELDS) | domain_constraints


def trainer_contract() -> Contract:
    """Return the data contract for rides used as training input."""
    return {
        "started_at": None,
        "start_station_name": None,
        "start_station_id": None,
        "month": col("month").between(1, 12),
        "hour": col("hour").between(0, 23),
        "day_name": col("day_name").isin(*DAY_NAMES),
        "duration": col("duration") > 0,
        "distance_km": col("distance_km") > 0,
        "temperature_f": None,
        "humidity": col("humidity").between(0, 100),
        "wind_speed": col("wind_speed") >= 0,
        "precip": col("precip") >= 0,
        "condition": None,
        "bike_undocked": col("bike_undocked") >= 0,
    }


def check_contract(
    df: DataFrame,
    keys: Sequence[str],
    contract: Contract,
    extra_aggs: Callable[[str], Mapping[str, Column]] = lambda name: {},
) -> DataFrame:
    """Report ``checked``, ``missing`` and ``invalid`` counts and ``passed`` per group and column.

    ``extra_aggs`` returns additional aggregates of a column's finite values for the same pass.
    """
    aggregations = {
        name: {
            "checked": count("*"),
            "present": count(name),
            "valid": (
                count(name)
                if constraint is None
                else count(when(constraint, col(name)))
            ),
            **extra_aggs(name),
        }
        for name, constraint in contract.items()
    }
    counts_df = aggregate_by_name(
        nullify_non_finite(df), keys, "column_name", aggregations
    )
    return counts_df.selectExpr(
        "*",
        "checked - present AS missing",
        "present - valid AS invalid",
        "valid = checked AS passed",
    ).drop("present", "valid")


def find_contract_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Return the rows that violate the contract, with a sorted ``failed_columns`` array."""
    violations = [
        when(isnull(name) if constraint is None else isnull(name) | ~constraint, name)
        for name, constraint in sorted(contract.items())
    ]
    invalid_df = nullify_non_finite(df).filter(coalesce(*violations).isNotNull())
    return invalid_df.withColumn("failed_columns", array_compact(array(*violations)))


def count_out_of_domain_values(
    df: DataFrame, keys: Sequence[str], domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count each out-of-domain value, including null, per group and column."""
    counts_df = value_counts(df, keys, list(domains), with_nulls=True)
    for name, allowed in domains.items():
        is_allowed = (col("column_name") == name) & col("value").isin(*allowed)
        counts_df = counts_df.filter(~is_allowed.eqNullSafe(True))
    return counts_df


def run_trip_checks(trips_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report ``checked``, ``failed``, ``allowed`` failures and ``passed`` per group and ``rule``.

    These checks are less strict than the contract: the end station or coordinates may be missing.
    """
    timestamp_pattern = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    started_at = col("started_at")
    ended_at = col("ended_at")
    rules = {
        "end_name_budget": col("end_station_name").isNotNull(),
        "started_format": started_at.rlike(timestamp_pattern),
        "ended_format": ended_at.rlike(timestamp_pattern),
        "non_negative_duration": parse_time(ended_at) >= parse_time(started_at),
        "start_lat_range": F.abs("start_lat") <= 90,
        "start_lng_range": F.abs("start_lng") <= 180,
        "end_lat_range": coalesce(F.abs(nan_to_null("end_lat")) <= 90, lit(True)),
        "end_lng_range": coalesce(F.abs(nan_to_null("end_lng")) <= 180, lit(True)),
        "membership": col("member_casual").isin(*RIDER_TYPES),
    }
    row_count = count("*")
    aggregations = {
        name: {"checked": row_count, "failed": row_count - count_if(predicate)}
        for name, predicate in rules.items()
    }
    uniqueness_df = (
        trips_df.groupBy(*keys, "ride_id")
        .count()
        .groupBy(*keys, lit("unique_ride_id").alias("rule"))
        .agg(F.sum("count").alias("checked"), F.sum(col("count") - 1).alias("failed"))
    )
    max_failures = when(
        col("rule") == "end_name_budget", MISSING_END_NAME_BUDGET
    ).otherwise(0)
    return (
        aggregate_by_name(trips_df, keys, "rule", aggregations)
        .unionByName(uniqueness_df)
        .withColumn("allowed", max_failures.cast("bigint"))
        .withColumn("passed", col("failed") <= col("allowed"))
    )


def derive_contract(df: DataFrame) -> DataFrame:
    """Infer a contract from ``df``: one row per column with its type, completeness and domain."""
    row_count = count("*")
    aggregations = {
        name: {
            "inferred_type": lit(_TYPE_NAMES.get(dtype, dtype)),
            "present": count(name),
            "total": row_count,
        }
        for name, dtype in df.dtypes
    }
    stats_df = aggregate_by_name(
        nullify_non_finite(df), [], "column_name", aggregations
    ).filter("total > 0")
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    domains_df = infer_domains(value_counts(df, [], string_cols), [])
    return stats_df.join(domains_df, "column_name", "left").selectExpr(
        "column_name",
        "inferred_type",
        "present / total AS presence",
        "present = total AS required",
        "domain",
    )


def find_anomalies(df: DataFrame, contract_df: DataFrame) -> DataFrame:
    """Find nulls in required columns and out-of-domain values, using a derived contract."""
    # Non-string columns are only checked for nulls, so map their values to a single placeholder.
    normalized_df = nullify_non_finite(df).selectExpr(
        *[
            name if dtype == "string" else f"nvl2({name}, '', NULL) AS {name}"
            for name, dtype in df.dtypes
        ]
    )
    counts_df = value_counts(normalized_df, [], df.columns, with_nulls=True)
    anomaly = when(col("value").isNull() & col("required"), "missing").when(
        ~array_contains("domain", col("value")), "unexpected"
    )
    share = col("row_count") / df.agg(count("*")).scalar()
    # The contract is safe to broadcast: one row per column, each with a domain of bounded size.
    return (
        counts_df.join(broadcast(contract_df), "column_name")
        .select(
            "column_name",
            anomaly.alias("anomaly"),
            "value",
            "row_count",
            share.alias("share"),
        )
        .filter(col("anomaly").isNotNull())
    )
