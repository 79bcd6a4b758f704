"""Tests that closed windows are emitted once, evicted, and match batch results after repair."""

from __future__ import annotations

from dockcast.operators import monitoring
from dockcast.streaming.closed_periods import ClosedPeriodStream, repair_metric_means
from dockcast.streaming.closed_periods_sql import CORRECTED_MEANS
from tests.metric_feeds import (
    START,
    write_landing_batches,
    make_point,
    generate_noisy_points,
    run_with_injected_failure,
)
from tests.support import assert_matches_sql, assert_same_rows, write_tables


def test_result_is_unaffected_by_restarts_redeliveries_and_early_repairs(
    spark, tmp_path
):
    points = generate_noisy_points(1, 600)
    output_dir = f"{tmp_path}/out"
    landing_dir = write_landing_batches(
        tmp_path / "landing", points[:200], points[200:400]
    )
    run_with_injected_failure(
        ClosedPeriodStream(spark, output_dir), landing_dir, "advance", batch_id=1
    )
    run_with_injected_failure(
        ClosedPeriodStream(spark, output_dir), landing_dir, "apply", batch_id=1
    )
    assert repair_metric_means(spark, output_dir).count() > 0

    write_landing_batches(tmp_path / "landing", points[400:] + points[:100])
    job = ClosedPeriodStream(spark, output_dir)
    job.run(landing_dir, files_per_batch=1, final=True)
    assert job.tables.repair() and not job.tables.repair()
    assert_matches_sql(
        job.result(), write_tables(tmp_path, metric_points=points), CORRECTED_MEANS
    )
    assert job.tables.repaired.read().filter("late_points = 0").isEmpty()


def test_repair_includes_points_from_out_of_order_files(spark, tmp_path):
    points = generate_noisy_points(2, 300)
    landing_dir = write_landing_batches(
        tmp_path / "landing", points[::3], points[1::3], points[2::3]
    )
    job = ClosedPeriodStream(spark, lateness_seconds=60)
    job.run(landing_dir, files_per_batch=1, final=True)
    means_df = repair_metric_means(spark, job.output_dir)
    means_df = means_df.withColumn(
        "points", means_df.timely_points + means_df.late_points
    )
    expected_df = monitoring.window_means(spark.read.parquet(landing_dir))
    assert_same_rows(means_df.select(expected_df.columns), expected_df)


def test_state_is_bounded_and_repair_rewrites_only_affected_day(spark, tmp_path):
    points = [make_point(i, 20 * i, 0.5) for i in range(600)]
    late_point = make_point(600, 0, 2.5, delay=20 * 599)
    batches = [points[offset : offset + 100] for offset in range(0, 600, 100)]
    job = ClosedPeriodStream(spark, lateness_seconds=120, periods=[60])
    query = job.start(
        write_landing_batches(
            tmp_path / "landing", *batches[:-1], batches[-1] + [late_point]
        ),
        1,
    )
    query.awaitTermination()
    state_sizes = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    # A batch's watermark takes effect in the next batch, and three windows are always open.
    assert (
        len(state_sizes) == 7 and max(state_sizes) <= 100 + 9 and state_sizes[-1] == 9
    )
    assert job.result().count() == 200 - 3

    assert job.tables.repair() == [str(START.date())]
    repaired_rows = job.result().filter("late_points > 0").collect()
    assert repaired_rows == [(60, "a", "r2", START, 3, 0.5, 1, 1.0)]
