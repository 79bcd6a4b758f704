"""Tests that approximate profiles meet their error bounds, even at cardinalities far above sketch size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from dockcast.plans import profiles
from dockcast.plans.trips import clean_rides
from dockcast.schemas import TRIP_STRING_COLUMNS
from dockcast.sources.tables import read_raw_trips
from tests.support import trip, write_rows, write_tables


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "long tail"])
def trips_dir(request, spark, tmp_path_factory):
    if request.param != "long tail":
        return request.getfixturevalue(request.param)
    override_exprs = {
        "ride_id": "string(id)",
        "start_station_name": (
            "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 130 = 1 THEN 'just frequent'"
            " WHEN id % 170 = 2 THEN 'just rare' ELSE string(id) END"
        ),
        "start_lat": "44 + sin(id)",
    }
    default_columns = {name: lit(value) for name, value in trip().items()}
    trips_df = spark.range(60_000).withColumns(
        default_columns | {n: expr(sql) for n, sql in override_exprs.items()}
    )
    input_dir = tmp_path_factory.mktemp("long_tail")
    write_tables(input_dir)
    write_rows(
        input_dir / "trips_raw.parquet", "trips_raw", trips_df.toArrow().to_pylist()
    )
    return str(input_dir)


def periods(trips_df):
    trips_pdf = trips_df.toArrow().to_pandas()
    return {"all": trips_pdf, **dict(list(trips_pdf.groupby("year_month")))}


def test_decile_rank_error_is_within_one_percent(spark, trips_dir):
    result = (
        profiles.approx_monthly_quantiles(spark, trips_dir)
        .toPandas()
        .sort_values("decile")
    )
    trips_by_period = periods(clean_rides(spark, trips_dir))
    assert len(result) == len(trips_by_period) * len(profiles.QUANTILE_COLUMNS) * 11
    for (period, column), deciles in result.groupby(["period", "column_name"]):
        values = np.sort(trips_by_period[period][column])
        left, right = (
            np.searchsorted(values, deciles.value, side) for side in ("left", "right")
        )
        target_rank = len(values) * deciles.decile / 10
        tolerance = 0.01 * len(values) + 1
        assert (
            (left < right)
            & (left + 1 <= target_rank + tolerance)
            & (right >= target_rank - tolerance)
        ).all()
        assert list(deciles.value.iloc[[0, -1]]) == [values[0], values[-1]]
        assert deciles.value.is_monotonic_increasing and set(deciles.row_count) == {
            len(values)
        }


def test_distinct_count_error_is_within_five_percent(spark, trips_dir):
    result = profiles.approx_distinct_profile(spark, trips_dir).collect()
    trips_by_period = periods(read_raw_trips(spark, trips_dir))
    assert len(result) == len(trips_by_period) * len(TRIP_STRING_COLUMNS)
    for period, column, non_null_count, estimate in result:
        assert non_null_count == trips_by_period[period][column].count()
        assert estimate == pytest.approx(
            trips_by_period[period][column].nunique(), rel=0.05
        )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, trips_dir
):
    result = profiles.approx_frequent_values(spark, trips_dir).toPandas()
    trips_pdf = periods(read_raw_trips(spark, trips_dir))["all"]
    for column in profiles.CATEGORY_COLUMNS:
        counts = trips_pdf[column].value_counts()
        estimates = result[result.column_name == column].set_index("value")
        support = counts / counts.sum()
        required, allowed = (
            set(support[support >= min_support].index) for min_support in (0.005, 0.004)
        )
        assert required <= set(estimates.index) <= allowed
        assert (
            abs(estimates.count_estimate - counts[estimates.index])
            <= 0.001 * counts.sum()
        ).all()
        assert set(estimates.present) == {counts.sum()}
