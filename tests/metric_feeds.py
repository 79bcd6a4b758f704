"""Helpers for generating synthetic metric points and feeding them to streaming jobs."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dockcast.streaming.job import StreamJob
from tests.support import Record, at, write_rows

# Event times cross midnight, and some arrival times fall in the daylight saving time gap.
START = at("2024-03-09 23:40")


def make_point(
    point_id: int,
    offset_seconds: float,
    value: float | None,
    delay: float = 0,
    **overrides,
) -> Record:
    """Build a point measured ``offset_seconds`` after ``START``, received ``delay`` seconds later."""
    event_time = START + timedelta(seconds=offset_seconds)
    timestamps = {
        "ts": event_time,
        "received_at": event_time + timedelta(seconds=delay),
    }
    point = {"point_id": point_id, "deployment": "a", "metric": "r2", "value": value}
    return point | timestamps | overrides


def generate_noisy_points(seed: int, count: int) -> list[Record]:
    """Generate points with values around the threshold, sorted by arrival time.

    Includes on-time, late, early, invalid and duplicate points.
    """
    rng = random.Random(seed)
    points = [
        make_point(
            point_id,
            rng.randrange(0, 4 * count, 10) - rng.choice([0, 0, 1e-6]),
            rng.choice([0.1, 0.2, 0.4, 0.5, 0.6, 1.0, None, float("nan")]),
            rng.choice([0, 0, 1, 10, 30, 60, 290, 300, 330, 900, 9_000, 200_000, -100]),
            deployment=rng.choice("aab"),
            metric=rng.choice(["r2", "r2", "r2", "mse"]),
        )
        for point_id in range(count)
    ]
    return sorted(points + points[::7], key=lambda point: point["received_at"])


def write_landing_batches(landing_dir: Path, *batches: Sequence[Record]) -> str:
    """Add one file per batch, with increasing modification times so streams read them in order."""
    for rows in batches:
        file_index = len(list(landing_dir.glob("*.parquet")))
        write_rows(landing_dir / f"{file_index}.parquet", "metric_points", rows)
        os.utime(landing_dir / f"{file_index}.parquet", (time.time() + file_index,) * 2)
    return str(landing_dir)


def run_with_injected_failure(
    job: StreamJob, landing_dir: str, method_name: str, batch_id: int
) -> None:
    """Run a job and inject a failure right after ``method_name`` processes batch ``batch_id``."""
    original_method = getattr(job, method_name)

    def call_then_fail(batch_df, current_batch_id, *args):
        result = original_method(batch_df, current_batch_id, *args)
        if current_batch_id == batch_id:
            raise InterruptedError
        return result

    setattr(job, method_name, call_then_fail)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.run(landing_dir, files_per_batch=1)
