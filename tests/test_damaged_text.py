"""Fuzz tests comparing JSON and CSV parsing in Spark with the standard library.

All documents and corruptions are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random

from pyspark.sql.functions import col, lit

from dockcast.frames import create_small_df
from dockcast.functions.text import split_csv_line
from dockcast.plans import serving
from dockcast.sources.feeds import parse_fetches
from tests import odd_tables, plain_models
from tests.support import assert_same_rows, at, add_row_numbers, write_tables

VALUES = [
    1,
    -2.5,
    "3",
    "",
    None,
    True,
    [],
    {},
    [{"capacity": 4}],
    {"capacity": [5]},
    [[1], {}],
]
JSON_SUFFIXES = [
    ',"x":1',
    ',"complete":true}',
    ",1",
    "],[1",
    '],"x":[1',
    ' {"a":1}',
    "]",
    " \n",
]


def generate_corrupted_variants(text: str) -> list[str]:
    """Return variants with a suffix, or a truncation, deletion or insertion at each position."""
    rng = random.Random(11)
    return [text + suffix for suffix in JSON_SUFFIXES] + [
        variant
        for pos in range(len(text) + 1)
        for variant in (
            text[:pos],
            text[:pos] + text[pos + 1 :],
            *(
                text[:pos] + char + text[pos:]
                for char in rng.sample("{}[],:\"'\\0 x\n", 4)
            ),
        )
    ]


def test_corrupted_feed_parsing_matches_stdlib(spark):
    def make_body(stations) -> str:
        return json.dumps(
            {"ttl": [1, {}], "data": {"stations": stations, "n": 2}, "end": "}"}
        )

    def parse_capacities(text: str) -> list | None:
        try:
            stations = json.loads(text)["data"]["stations"]
        except (ValueError, KeyError, TypeError):
            return None
        if not isinstance(stations, list):
            return None
        values = [
            station.get("capacity") if isinstance(station, dict) else None
            for station in stations
        ]
        return [value if type(value) is int else None for value in values]

    station_lists = [
        [{"capacity": value, "a": [1]}, {"capacity": 7}] for value in VALUES
    ]
    station_lists += [[value, {"capacity": 7}, value] for value in VALUES]
    bodies = {
        variant
        for stations in station_lists + VALUES
        for variant in generate_corrupted_variants(make_body(stations))
    }
    fetches_df = create_small_df(
        spark, [{"body": text} for text in bodies], "body string"
    )
    fetches_df = fetches_df.withColumns({"http_status": lit(200), "text": col("body")})
    parsed_df = parse_fetches(fetches_df, ["capacity"]).select(
        "text", "stations.capacity"
    )
    assert dict(parsed_df.collect()) == {
        text: parse_capacities(text) for text in bodies
    }


def test_corrupted_request_scoring_matches_reference(spark, tmp_path):
    valid_instance = {"month": 1, "hour": 2.5}
    payloads = [
        [valid_instance, valid_instance | {"month": value}, valid_instance]
        for value in VALUES
    ]
    payloads += [[valid_instance | {"extra": value}] for value in VALUES] + [
        [value, valid_instance] for value in VALUES
    ]
    bodies = {
        v
        for payload in payloads + VALUES
        for v in generate_corrupted_variants(json.dumps({"instances": payload}))
    }
    requests = [
        {"channel": "api", "received_at": at("2024-01-01"), "body": b}
        for b in sorted(bodies)
    ]
    terms = [
        {"feature": name, "center": 0.0, "spread": 1.0, "weight": 2.0}
        for name in valid_instance
    ]
    run = odd_tables.make_linear_run(
        "l", model_version=1, features=list(valid_instance), terms=terms
    )
    input_dir = write_tables(
        tmp_path,
        model_runs=[run],
        score_requests=add_row_numbers(requests, "request_id"),
    )
    expected = plain_models.reference_api_responses(input_dir)
    for response in expected:
        del response["received_at"]
    assert_same_rows(serving.batch_score(spark, input_dir), expected)


def test_split_csv_line_round_trips_random_fields(spark):
    rng, expected = random.Random(2), {}
    for _ in range(3000):
        fields = [
            "".join(rng.choices('",a \\é$1', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    lines_df = create_small_df(
        spark, [{"line": line} for line in expected], "line string"
    )
    assert dict(lines_df.select("line", split_csv_line("line")).collect()) == expected
