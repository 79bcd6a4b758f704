"""End-to-end pipeline tests, from landed ZIP archives to stored demand and a registered model."""

from __future__ import annotations

from datetime import date

import pytest

from dockcast.plans import demand, ingest, promotion, stages
from dockcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    make_archive_record,
    add_row_numbers,
    trip,
    write_tables,
)
from tests.test_archives import write_landing_archives

RUN_DATE = date(2024, 6, 15)


def make_ride_at(start_hour: str, ride_id: str = "r") -> dict:
    return trip(
        ride_id,
        started_at=f"2024-{start_hour}:10:00",
        ended_at=f"2024-{start_hour}:30:00",
    )


def page(page_date: str, condition: str) -> dict:
    cells = "".join(
        f"<td>{cell}" for cell in ["9:00 AM", "31 °F", *["1"] * 7, condition]
    )
    return {
        "site_id": "WP00001",
        "page_date": date.fromisoformat(page_date),
        "fetched_at": at(page_date),
        "html": f"<table aria-labelledby='History observation'><tr><th>Time<tr>{cells}</table>",
    }


JANUARY_RIDES = [make_ride_at("01-22 08"), make_ride_at("01-31 22")]
ARCHIVE_RECORDS = add_row_numbers(
    [
        make_archive_record("202401-a.zip", "2024-02-03", *JANUARY_RIDES),
        make_archive_record(
            "202402-a.zip",
            "2024-03-03",
            make_ride_at("01-31 22", "late"),
            make_ride_at("02-01 09"),
        ),
        make_archive_record("202403-a.zip", "2024-04-03", make_ride_at("03-05 08")),
        make_archive_record("202401-a.zip", "2024-05-03", JANUARY_RIDES[1]),
        make_archive_record("202402-a.zip", "2024-05-04", content=b"cut off"),
    ],
    "archive_id",
)
PAGES = add_row_numbers(
    [page("2024-01-15", "Snow"), page("2024-02-15", "Fog")], "page_id"
)


@pytest.fixture
def pages_dir(tmp_path) -> str:
    return write_tables(tmp_path / "data", weather_pages=PAGES)


def test_correction_propagates_to_all_frequencies_after_failed_run(
    spark, tmp_path, pages_dir, monkeypatch, caplog
):
    store_dir = f"{tmp_path}/store"
    landing_dir = write_landing_archives(ARCHIVE_RECORDS[:1], tmp_path / "landing")
    initial_df = stages.archives_to_demand(
        spark, landing_dir, pages_dir, store_dir, date(2024, 3, 1)
    )
    assert initial_df.filter("frequency = 'hour'").count() == 9 * 24 + 15
    write_landing_archives(ARCHIVE_RECORDS, tmp_path / "landing")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stages, "stored_demand", None)
        stages.archives_to_demand(spark, landing_dir, pages_dir, store_dir, RUN_DATE)
    assert "No weather was collected for 202403" in caplog.text
    assert (
        spark.read.parquet(f"{store_dir}/reports/unreadable_archives")
        .first()
        .archive_id
        == 5
    )

    # Stages that completed before the failure must not be rerun.
    monkeypatch.delattr(ingest, "load_landed_archives")
    monkeypatch.delattr(stages, "stored_weather_merge")
    result_df = stages.archives_to_demand(
        spark, landing_dir, pages_dir, store_dir, RUN_DATE
    )
    nonzero_demand_df = result_df.filter("bike_undocked > 0")
    actual_df = nonzero_demand_df.select(
        "frequency", "period_start", "bike_undocked", "condition"
    )
    assert sorted(actual_df.collect()) == [
        ("hour", at("2024-01-31 22:00"), 2, "Snow"),
        ("hour", at("2024-02-01 09:00"), 1, "Fog"),
        ("month", at("2024-01-01"), 2, "Snow"),
        ("month", at("2024-02-01"), 1, "Fog"),
        ("week", at("2024-01-29"), 3, "Snow"),
    ]
    assert result_df.count() == 12 + 2 + 1


def test_empty_archives_stay_reported_and_noop_run_writes_nothing(
    spark, tmp_path, pages_dir
):
    store_dir = tmp_path / "store"
    landing_dir = tmp_path / "landing"
    empty_archive = make_archive_record(
        "202312-a.zip", "2024-01-03", content=b"", archive_id=9
    )
    for archives in ([empty_archive], ARCHIVE_RECORDS):
        stages.archives_to_demand(
            spark,
            write_landing_archives(archives, landing_dir),
            pages_dir,
            str(store_dir),
            RUN_DATE,
        )
    unreadable_df = spark.read.parquet(f"{store_dir}/reports/unreadable_archives")
    assert sorted(row.archive_id for row in unreadable_df.collect()) == [5, 9]

    mtimes_before = {path: path.stat().st_mtime_ns for path in store_dir.rglob("*")}
    rerun_df = stages.archives_to_demand(
        spark, str(landing_dir), pages_dir, str(store_dir), RUN_DATE
    )
    assert rerun_df.count() == 12 + 2 + 1
    assert {
        path: path.stat().st_mtime_ns for path in store_dir.rglob("*")
    } == mtimes_before


def test_standalone_stages_store_same_rides_as_full_pipeline(
    spark, tmp_path, pages_dir
):
    landing_dir = write_landing_archives(ARCHIVE_RECORDS, tmp_path / "landing")
    pipeline_dir = f"{tmp_path}/together"
    standalone_dir = f"{tmp_path}/alone"
    results = stages.archives_to_model(
        spark, landing_dir, pages_dir, pipeline_dir, RUN_DATE
    ).collect()
    assert sorted(row[:5] for row in results) == [
        ("linear", 4, 3, 12, 8),
        ("tree", 4, 3, 12, 8),
    ]
    assert [row.model_version for row in results if row.selected] == [1]
    assert spark.read.parquet(f"{pipeline_dir}/registry").count() == 1

    ingest.load_landed_archives(spark, landing_dir, standalone_dir, RUN_DATE)
    stages.stored_weather_merge(spark, pages_dir, standalone_dir)
    rides_df = stages.stored_training_input(spark, standalone_dir)
    assert_same_rows(rides_df, read_table(spark, pipeline_dir, "training_input"))
    assert [row.condition for row in rides_df.orderBy("line_no").collect()] == [
        "Snow",
        "Fog",
        "Fog",
    ]


def test_trainer_reads_generated_training_input(spark, odd_dir, tmp_path):
    training_input_df = demand.build_training_input(spark, odd_dir, str(tmp_path))
    stored_rows = demand.read_trainer_rides(spark, str(tmp_path)).collect()
    assert sorted(row.line_no for row in stored_rows) == list(
        range(1, training_input_df.count() + 1)
    )
    assert {row.dataset for row in stored_rows} == {"training"}
    result_df = promotion.train_and_promote(spark, str(tmp_path))
    assert sorted(row.promoted for row in result_df.collect()) == [False, True]
