"""Small test tables covering the edge cases that jobs are most likely to mishandle.

All data is synthetic, including the corrupt archives and malformed documents.
"""

from __future__ import annotations

import json
import math
import random
import zipfile
from datetime import date, timedelta
from pathlib import Path

from dockcast.models.features import NUMERIC_FEATURES
from dockcast.schemas import DAY_NAMES, TRAINER_FIELDS, TRIP_FIELDS
from tests.support import (
    Record,
    at,
    make_csv_text,
    make_archive_record,
    make_fetch,
    add_row_numbers,
    make_ride,
    trip,
    make_weather_report,
    write_tables,
    make_zip,
)

NAN, INF = math.nan, math.inf

# The last two sort differently by code point than by UTF-16 code unit.
STATION_NAMES = [
    "Mill Lane",
    "mill lane ",
    "",
    'Quay, "Old"',
    "Ørn Café",
    "a\r\nb",
    "～",
    "🚲",
]
CONDITIONS = ["Clear", "Fog", "fog", "Rain / Windy", "it's ${odd} \\", "", None]
FEATURES = [
    *NUMERIC_FEATURES,
    "day_name_Monday",
    "condition_Fog",
    "condition_fog",
    "condition_",
    "x.y",
]


def write_edge_case_tables(data_dir: Path) -> str:
    return write_tables(
        data_dir,
        trips_raw=trips(),
        trip_archives=add_row_numbers(make_archives(), "archive_id"),
        training_input=add_row_numbers(rides()),
        stations=add_row_numbers(make_stations()),
        station_feeds=add_row_numbers(make_fetches(), "fetch_id"),
        weather_stations=add_row_numbers(make_sites()),
        weather_raw=add_row_numbers(make_weather_reports()),
        weather_pages=add_row_numbers(pages(), "page_id"),
        model_runs=runs(),
        score_requests=make_score_requests(),
        metric_points=points(),
        classifier_output=add_row_numbers(make_labeled_predictions()),
    )


def trips() -> list[Record]:
    def make_trip_at(start: str, seconds: float = 600, **changes) -> Record:
        end = at(start) + timedelta(seconds=seconds)
        defaults = {"source_file": f"{end:%Y%m}-tripdata.csv"}
        return trip(
            f"{start}+{seconds}",
            started_at=str(at(start)),
            ended_at=str(end),
            **defaults | changes,
        )

    invalid_timestamps = [
        "2024-01-10T08:10:00",
        "1/10/2024 8:10",
        "02/30/2024 08:10",
        "2024-02-30 08:10:00",
        "2024-01-10 24:00:00",
        "2024-01-10 08:10:60",
        "2024-01-10 08:10:00\n",
        " 2024-01-10 08:10:00",
        "2024-01-10 08:10:00.1234567",
        "0000-01-10 08:10:00",
        "",
    ]
    return [
        *[trip()] * 3,
        trip(source_file="202402-tripdata.csv"),
        trip(source_file="202401-late.csv"),
        trip(started_at="2024-01-10 08:10:00.000"),
        trip(end_station_id="Q2"),
        *[trip("zero", end_lng=zero) for zero in (0.0, -0.0)],
        *[
            trip("month", source_file=name)
            for name in ("", "junk", "202413-x", "a/b:c%.csv", "202407")
        ],
        *[trip(**{name: None}) for name in TRIP_FIELDS],
        *[trip("coordinate", start_lat=value) for value in (NAN, NAN, INF, 0.0, 91.0)],
        *[trip("end", end_lng=value) for value in (NAN, -INF, 181.0)],
        trip("loop", end_lat=44.6, end_lng=-96.3),
        *[trip("time", started_at=text) for text in invalid_timestamps],
        trip("category", member_casual="Member", rideable_type="NA"),
        *[trip(f"name {name}", start_station_name=name) for name in STATION_NAMES],
        *[
            make_trip_at("2024-01-11 09:00", s)
            for s in (-60, -10, 329, 330, 390, 86_369, 86_370)
        ],
        *[
            make_trip_at(f"2024-01-10 {time}")
            for time in ("10:00", "10:30", "10:30:00.000001", "11:30")
        ],
        *[
            make_trip_at(f"2024-03-10 0{hour}:30", start_station_name="Quay")
            for hour in (1, 2, 4)
        ],
        make_trip_at("2024-01-31 23:55", start_station_name="Pier"),
        make_trip_at("2024-01-31 23:05", start_station_name="Pier"),
        make_trip_at(
            "2023-10-20 12:00",
            start_station_name="Pier",
            source_file="202403-tripdata.csv",
        ),
        make_trip_at("2024-05-02 07:00", start_station_name="Pier"),
    ]


def make_weather_reports() -> list[Record]:
    return [
        make_weather_report("2024-01-10", "11:00 AM", condition="Second"),
        make_weather_report("2024-01-10", "10:00 AM", condition=None, temperature="--"),
        make_weather_report("2024-01-10", "10:00 am", condition="Repeated"),
        make_weather_report(
            "2024-01-10", "12:00 PM", wind_speed="CALM", precip="Trace"
        ),
        make_weather_report(
            "2024-01-10", "12:52 AM", temperature="-0.5\xa0°F", pressure="a 1.2.3"
        ),
        make_weather_report("2024-03-10", "02:15 AM", temperature="55"),
        make_weather_report(
            "2024-01-31", "11:10 PM", temperature="20", condition="Hail"
        ),
        make_weather_report(
            "2024-01-31", "11:50 PM", temperature="23", condition="Snow"
        ),
        make_weather_report("1899-12-31", "11:59 PM", site_id="WS02"),
        make_weather_report("9999-12-31", "11:59 PM", site_id="WS02"),
        make_weather_report("2024-02-29", "1:00 PM", site_id="WS04"),
        make_weather_report("2024-01-10", "8:00 AM", site_id="ws01"),
        make_weather_report("2024-02-30", "1:00 PM"),
        make_weather_report("2024-1-10", "1:00 PM"),
        *[
            make_weather_report("2024-01-10", t)
            for t in (None, "", "0:10 AM", "13:00 PM", "1:00PM")
        ],
    ]


def make_sites() -> list[Record]:
    sites = [
        ("WS03", "Silent", 44.6, -96.3),
        ("WS01", "Airfield", 44.7, -96.3),
        ("WS04", "Same place", 44.7, -96.3),
        ("WS02", None, 0.0, -96.0),
        ("WS02", "Listed again", 10.0, 10.0),
        (None, "No id", -40.0, 179.9),
        ("WS05", "Nowhere", NAN, None),
    ]
    return [dict(zip(("site_id", "name", "lat", "lng"), site)) for site in sites]


def make_stations() -> list[Record]:
    stations = [
        ("007", "\tMILL LANE\xa0", 44.69, -96.3),
        ("007", "Mill Lane", 0.5, -96.0),
        ("Q1", "quay", 44.6, -96.3),
        (None, "ØRN CAFÉ", -40.0, -179.9),
        ("P", "Pier", INF, 1.0),
        ("", " ", 44.7, -96.3),
        *[("unassigned", None, NAN, None)] * 7,
    ]
    return [
        dict(zip(("station_id", "name", "lat", "lng"), station)) for station in stations
    ]


def rides() -> list[Record]:
    rng = random.Random(7)
    rows = []
    for _ in range(500):
        start = at("2023-03-10") + timedelta(minutes=10 * rng.randrange(600))
        is_incoming = rng.random() < 0.3
        rows.append(
            make_ride(
                str(start),
                dataset="incoming" if is_incoming else "training",
                start_station_name=rng.choice(STATION_NAMES + ["Hub"] * 4),
                start_station_id=str(rng.randrange(130)),
                month=3,
                hour=start.hour,
                day_name=DAY_NAMES[start.weekday()],
                duration=float(rng.randrange(6, 60)),
                distance_km=round(rng.uniform(0.1, 6), 3),
                temperature_f=float(rng.randrange(-10, 30) + 40 * is_incoming),
                humidity=rng.choice([55.0, 80.0, NAN, None]),
                wind_speed=0.1,
                condition=rng.choice(CONDITIONS),
                bike_undocked=rng.choice([1, 1, 1, 2]),
                rideable_type=rng.choice(
                    ["classic_bike", "electric_bike", "cargo_bike"]
                ),
            )
        )
    started_at = "2023-03-12 02:30"
    return [
        *rows,
        *rows[:5],
        *[
            make_ride(started_at, dataset="incoming") | {name: None}
            for name in TRAINER_FIELDS
        ],
        *[
            make_ride(started_at, start_station_name=f"Stall {n:02d}")
            for n in range(14)
        ],
        make_ride(
            started_at,
            start_station_name="A",
            day_name="monday",
            condition="Only here",
            bike_undocked=3,
        ),
        make_ride(
            started_at,
            month=13,
            hour=-1,
            duration=-12.0,
            distance_km=INF,
            bike_undocked=-1,
        ),
        make_ride(
            started_at,
            dataset="incoming",
            member_casual="guest",
            precip=-0.03,
            humidity=101.0,
        ),
        make_ride(started_at, dataset="other", temperature_f=NAN),
    ]


def make_archives() -> list[Record]:
    header = ",".join(TRIP_FIELDS)
    line = make_csv_text(trip("plain")).splitlines()[1]
    ragged_lines = [
        header,
        line,
        "",
        "short,classic_bike",
        f"{line},",
        f"{line},x",
        " ",
        line,
    ]
    quoted_csv = (
        '\ufeff"start_lat","extra","ride_id","start_station_name","extra","end_lat"\r\n'
        '"44,61",1,"NA","Quay, ""Old""",,+.5e1\r\n'
        '1d,2," padded ","""",,Infinity\r\n'
        '7.,3,"",",",,NaN'
    )
    uncompressed_zip = make_zip(
        {"a.csv": make_csv_text(trip("a")), "b.csv": "ride_id\nGOOD\n"},
        zipfile.ZIP_STORED,
    )
    members = {
        "__MACOSX/._a.csv": b"\x00\x05\xff",
        "a.csv": "\n".join(ragged_lines) + "\n\n",
        "notes.txt": "text",
        "more/b.csv": quoted_csv,
        "empty.csv": "",
        "upper.CSV": make_csv_text(trip("upper")),
    }
    return [
        make_archive_record(
            "202312-a.zip", "2024-01-05", trip("first"), trip("dropped later")
        ),
        make_archive_record(
            "202312-a.zip", "2024-03-01", trip("first"), trip("added later")
        ),
        make_archive_record("202312-a.zip", "2024-08-01", content=b"not a zip"),
        make_archive_record("202401-a.zip", "2024-02-03", content=make_zip(members)),
        make_archive_record(
            "202401-b c+d%.zip", "2024-04-15", trip("plain"), trip("midnight")
        ),
        make_archive_record(
            "202402-a.zip", "2024-07-20", trip("newer, but landed first")
        ),
        make_archive_record("202402-a.zip", "2024-03-02", trip("older")),
        make_archive_record("202403-a.zip", "2024-04-02", trip("tie lost")),
        make_archive_record("202403-a.zip", "2024-04-02", trip("tie won")),
        make_archive_record("202403-b.zip", "2024-04-02", trip("withdrawn")),
        make_archive_record(
            "202403-b.zip", "2024-05-02", content=make_zip({"notes.txt": "nothing"})
        ),
        make_archive_record(
            "202404-a.zip",
            "2024-05-02",
            content=uncompressed_zip.replace(b"GOOD", b"EVIL"),
        ),
        make_archive_record(
            "202404-b.zip", "2024-05-02", content=uncompressed_zip[:-30]
        ),
        make_archive_record("202404-c.zip", "2024-05-02", content=None),
        make_archive_record("202405-a.zip", "2024-06-02", trip("recent")),
        make_archive_record("202313-a.zip", "2024-01-05", trip("no month")),
        make_archive_record("", "2024-01-05", trip("no name")),
    ]


def make_fetches() -> list[Record]:
    def make_station(station_id, **changes) -> Record:
        return {
            "station_id": station_id,
            "name": 'Ørn "Café"',
            "lat": 44,
            "capacity": 20,
        } | changes

    def make_status(station_id, bikes=5, **changes) -> Record:
        counts = {
            "num_bikes_available": bikes,
            "num_ebikes_available": 7,
            "last_reported": 2**33,
        }
        return {"station_id": station_id, **counts} | changes

    information = [
        make_station("a"),
        make_station("a", capacity="9"),
        make_station("b", lat="NaN", lon=-96.5),
        make_station(None),
    ]
    status = [
        make_status("a"),
        make_status("a", 6),
        make_status("b", 2.5),
        make_status("c", 2**40),
        make_status(None),
        {},
    ]
    valid_body = make_fetch("status", [make_status("a", 99)])["body"]
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "}",
        valid_body + " x",
        f"[{valid_body}]",
        '{"data": 1}',
        "null",
    ]
    return [
        make_fetch("status", [make_status("a", 1), make_status("gone", 1)]),
        make_fetch("information", information),
        make_fetch("status", status),
        make_fetch("status", [make_status("a", 99)], http_status=503),
        *[make_fetch("status", [], body=body) for body in malformed_bodies],
        make_fetch("status", {"station_id": "a"}),
        make_fetch(
            "information", [7, None, make_station("a"), [1], "x"], "2024-03-10 02:30"
        ),
        make_fetch(
            "status",
            [make_status("a", True), make_status("b", [1])],
            "2024-03-10 02:30",
        ),
        make_fetch("information", information, "2024-05-02 10:00", system_id="south"),
        make_fetch("status", status, "2024-05-02 10:00", system_id="south"),
        make_fetch("status", [], "2024-05-02 10:00", system_id="south"),
        make_fetch("status", [make_status("a", 42)], "2024-04-30 09:00"),
    ]


def pages() -> list[Record]:
    def make_row(*cells: str) -> str:
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"

    def make_page(
        day: str, *rows: str, site_id: str = "WP00001", extra_html: str = ""
    ) -> Record:
        table = f'<table aria-labelledby="History observation">{make_row("Time")}{"".join(rows)}</table>'
        date_fields = {"page_date": date.fromisoformat(day), "fetched_at": at(day)}
        return {
            "site_id": site_id,
            **date_fields,
            "html": f"<html><body>{table}{extra_html}</body></html>",
        }

    observation_cells = [
        "<b>-3</b>&nbsp;&deg;F",
        "1",
        "2 %",
        "N",
        "3",
        "4",
        "5",
        "6",
        "Rain &amp; Snow",
        "extra",
    ]
    summary_html = (
        "<table><tr><th>High Temp</th><td>1</td><td>1</td><td>1</td></tr>"
        "<tr><th>Low Temp</th><td>9</td><td>9</td></tr>"
        "<tr><th>&nbsp;Low&#32;Temp </th><td>-4.5 &deg;F</td><td>--</td><td></td></tr>"
        "<tr><td>High Temp</td><td>8</td><td>8</td></tr>"
        "<tr><th>High Temp</th><td>&#52;1</td><td>37.4</td><td>60</td></tr>"
        "<tr><th>High Temp</th><td>0</td><td>0</td><td>0</td></tr></table>"
    )
    edge_case_html = (
        f"<!-- <table aria-labelledby='History observation'>{make_row('a')}{make_row('b')}</table> -->"
        "<script>var t = '<table>';</script>"
        f'<table data-aria-labelledby="History observation">{make_row("c")}{make_row("d")}</table>'
        "<TABLE title='a > b' ARIA-LABELLEDBY = 'History observation'><TR><TH>Time</TH></TR>"
        '<TR><TH>x</TH><TD title="1 > 0">2:30 AM</TD><TD>&lt;td&gt; < 5</TD><TD> a\n b </TD></TR>'
        "</TABLE>"
    )
    return [
        make_page(
            "2024-01-10",
            make_row("11:00 AM", *observation_cells),
            make_row(),
            make_row("", "&nbsp;"),
            extra_html=summary_html,
        ),
        make_page(
            "2024-01-10",
            make_row("10:00 AM", "7"),
            f"<!-- {make_row('8:10 AM')} -->",
            make_row("11:00 AM", "8"),
        ),
        make_page("2024-01-09", make_row("11:00 PM", "&amp;nbsp;")),
        make_page("2024-02-20", make_row("1:00 PM", *observation_cells)),
        make_page("2024-03-10") | {"html": edge_case_html},
        make_page(
            "2024-05-02", make_row("7:00 AM", *observation_cells), site_id="WP00002"
        ),
        make_page("2024-05-02", make_row("25:00 PM")),
        make_page("2024-05-03"),
        make_page("2024-05-04") | {"html": None},
        make_page("2024-05-05") | {"html": "<p>No data</p>"},
    ]


def make_linear_run(run_id: str, **changes) -> Record:
    terms = [
        {
            "feature": name,
            "center": 0.25 * index,
            "spread": 2.0,
            "weight": 0.01 * (index - 4),
        }
        for index, name in enumerate(FEATURES)
    ]
    return {
        "run_id": run_id,
        "model_name": "station_demand",
        "algorithm": "linear",
        "finished_at": at("2024-01-01"),
        "params": "{}",
        "val_r2": 0.5,
        "features": FEATURES,
        "intercept": -0.25,
        "terms": terms[::-1],
        "nodes": [],
    } | changes


def make_tree_run(run_id: str, **changes) -> Record:
    splits = [
        (0, "duration", 0.0, 10, 2),
        (2, "condition_Fog", 0.5, 3, 4),
        (3, "duration", 30.0, 11, 5),
        (4, "temperature_f", 10.0, 12, 13),
        (5, "x.y", 0.5, 14, 15),
    ]
    nodes = [
        dict(zip(("node_no", "feature", "threshold", "left_no", "right_no"), s))
        for s in splits
    ]
    leaves = [
        {"node_no": 10 + n, "leaf_value": v}
        for n, v in enumerate((0, 1, 2.5, 1.5, 2, -9))
    ]
    return (
        make_linear_run(run_id, algorithm="tree", terms=[], nodes=leaves + nodes)
        | changes
    )


def runs() -> list[Record]:
    def make_unregistered_runs(name: str, *scores: float | None) -> list[Record]:
        return [
            make_linear_run(
                f"{name}{n}",
                model_name=name,
                val_r2=r2,
                finished_at=at(f"2024-02-0{n // 2 + 1}"),
            )
            for n, r2 in enumerate(scores)
        ]

    return [
        make_tree_run("t1", model_version=1, val_mse=NAN, test_r2=0.25),
        make_linear_run(
            "l2", model_version=2, finished_at=at("2024-03-01"), intercept=0.5
        ),
        make_linear_run("l3", model_version=2, val_r2=-5.0),
        make_tree_run("t4", val_r2=0.9),
        make_linear_run("stuck", model_name="unbeatable", model_version=4, val_r2=NAN),
        *make_unregistered_runs("unbeatable", 0.9),
        *make_unregistered_runs("new", None, NAN, -0.2, -0.2, 0.1, INF, 0.0, 0.3),
        *make_unregistered_runs("station_demand", -5.0, 0.7, 0.6),
    ]


def make_score_requests() -> list[Record]:
    valid_instance = {name: index for index, name in enumerate(FEATURES)}
    instances = [
        [
            valid_instance,
            dict(reversed(valid_instance.items()))
            | {"duration": 1e-3, "note": {"month": "x"}},
        ],
        *[
            [valid_instance, valid_instance | {"hour": value}]
            for value in ("8", None, True, [8], "NaN")
        ],
        [{name.upper(): value for name, value in valid_instance.items()}],
        [list(valid_instance.values())],
        [valid_instance, None],
        [],
        valid_instance,
    ]
    payloads = [json.dumps({"instances": value}) for value in instances]
    bodies = [
        *payloads,
        payloads[0][:-1],
        payloads[0] + "]",
        f"[{payloads[0]}]",
        "{}",
        "",
        None,
    ]
    form = {
        "station_code": 100,
        "ride_date": date(2024, 3, 11),
        "ride_time": "23:59",
        "duration": 0.0,
        "distance_km": 1000.0,
        "temperature_f": -50.0,
        "humidity": 50.0,
        "wind_speed": 150.0,
        "precip": 0.0,
        "condition": "Fog",
    }
    forms = [
        None,
        *[form | {"condition": value} for value in CONDITIONS],
        *[form | {name: None} for name in form],
        *[
            form | {"ride_time": text}
            for text in ("00:00", "24:00", "7:30", "07:30:00")
        ],
        *[form | {"humidity": value} for value in (NAN, 100.5, -1.0)],
    ]
    rows = [{"channel": "api", "body": body} for body in bodies]
    rows += [{"channel": "form", "form": entry} for entry in forms]
    rows += [{"channel": "other", "body": payloads[0]}]
    timestamped_rows = [
        row | {"received_at": at("2024-03-01 02:30") + timedelta(days=day)}
        for day, row in enumerate(add_row_numbers(rows, "request_id"))
    ]
    return timestamped_rows + timestamped_rows[::3]


def points() -> list[Record]:
    readings = [
        *[
            (f"2024-03-10 02:{mm_ss}", 0.4)
            for mm_ss in ("00:00", "00:29.999999", "00:30", "01:30")
        ],
        ("2024-03-10 02:01:45", NAN),
        *[("2024-03-10 02:05:00", value) for value in (0.3, 0.6, 0.6, None)],
        *[(f"2024-03-31 23:{mm_ss}", -0.1) for mm_ss in ("58:40", "59:10", "59:40")],
        *[(f"2024-04-01 00:{mm_ss}", 0.2) for mm_ss in ("00:10", "00:40", "02:00")],
        ("2024-04-20 12:00:00", 0.1),
        ("2024-03-10 02:01:10", 0.45),
        ("2024-04-20 12:00:01", 0.95),
    ]
    rows = [
        {"deployment": "a", "metric": "r2", "ts": at(t), "value": v}
        for t, v in readings
    ]
    rows += [rows[0] | {"deployment": "A"}, rows[0] | {"metric": "mse"}]
    timestamped_rows = [
        row | {"received_at": row["ts"]} for row in add_row_numbers(rows, "point_id")
    ]
    return timestamped_rows + timestamped_rows[::5]


def make_labeled_predictions() -> list[Record]:
    rng = random.Random(3)
    rows = [
        {
            "true_label": rng.choice([0, 1, 1, -1, None]),
            "predicted_label": rng.choice([0, 1, 1, 2]),
            "member_casual": rng.choice(["member", "Member", None]),
            "rideable_type": rng.choice(["classic_bike", "", None]),
        }
        for _ in range(80)
    ]
    return [
        *rows,
        {"true_label": 0, "predicted_label": 0, "member_casual": "never positive"},
    ]
