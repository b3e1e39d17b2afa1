"""Synthetic test datasets with deliberately corrupted values in every column."""

from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdshort.sources.datasets import dataset_path
from holdshort.sources.schemas import (
    CARRIER,
    DATASET_SCHEMAS,
    FLIGHT_NUMBER,
    FLIGHT_SCHEMA,
)
from tests.support import HEADER, to_csv_fields, csv_line, make_flight

DAYS = ["2023-12-31", *(f"2024-01-{day:02d}" for day in range(1, 16)), "2024-02-29"]
INVALID_DAYS = [
    None,
    "",
    "2024-1-5",
    "2024-02-30",
    "20240115",
    " 2024-01-05",
    "2024-01-05\n",
    "?",
]

# Maps each column to (typical values, edge-case values).
COLUMN_VALUE_CHOICES = {
    "year": ([2023, 2024], [None]),
    "flightdate": (DAYS, INVALID_DAYS),
    CARRIER: (["J1", "K0"], [None, "", "j1", "J1 ", "007", "a/b=%41", "{é}"]),
    FLIGHT_NUMBER: (range(1, 25), [None, -3, 9999]),
    "origin": (["AAA", "BBB", "CCC"], [None, "", "aaa", "AAA ", "Ａ", "𝐀", "A=B"]),
    "dest": (["AAA", "DDD"], [None, ""]),
    "deptime": (
        ["0705", "1330", "2250"],
        [None, "", " ", "7", "705", "7:05", "2400", "٠٧", "7\n"],
    ),
    "arrtime": (["0900"], [None, "", " "]),
    "depdelayminutes": ([0.0, 4.0, 61.0], [None]),
    "arrdelayminutes": ([0.0, 0.0, 1.0, 14.0, 15.0, 90.0], [None, 1200.0]),
    "cancelled": ([0.0], [None, 1.0]),
    "remarks": ([None], ['said "late", twice', "遅延", '"', "x," * 6000]),
    "distance": ([120.0, 480.0, 2100.0], [None]),
}
INVALID_NUMBERS = [
    "n/a",
    "95 min",
    "1e3",
    "NaN",
    " 12",
    "99999999999999999999",
    "1.5",
    '"7"',
    '""',
]


def _generate_flights(rng, count):
    def sample_value(typical, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.08 else typical)

    rows = [
        make_flight(
            **{
                name: sample_value(*choices)
                for name, choices in COLUMN_VALUE_CHOICES.items()
            }
        )
        for _ in range(count)
    ]
    return (
        rows
        + rng.sample(rows, count // 10)
        + [make_flight("2024-01-10", 9999)] * (count // 2)
    )


def _generate_updates(rng, flights):
    corrected = [row | {"arrdelayminutes": 33.0} for row in rng.sample(flights, 30)]
    new_day_rows = [
        make_flight("2024-03-01", number, origin="NEW") for number in (1, 1, 2, None)
    ] * 3
    rows = (
        _generate_flights(rng, 120) + rng.sample(flights, 40) + corrected + new_day_rows
    )
    invalid_delivery = make_flight("?", delivered_on=date(2024, 3, 9))
    delivery_dates = [date(2024, 3, day) for day in (2, 3, 4)]
    return [
        *(row | {"delivered_on": rng.choice(delivery_dates)} for row in rows),
        invalid_delivery,
    ]


def _generate_csv_lines(rng):
    valid_line = csv_line(make_flight())
    lines = [csv_line(row).replace("\n", " ") for row in _generate_flights(rng, 150)]
    lines += [
        "",
        valid_line + ",1",
        valid_line[:40],
        valid_line.replace('"AAA"', '"AAA'),
        "," * 19,
    ]
    for name in ("year", FLIGHT_NUMBER, "distance"):
        lines += [csv_line(make_flight(), **{name: text}) for text in INVALID_NUMBERS]
    rng.shuffle(lines)
    return [
        {"file_name": f"export_{file_index}.csv", "line_no": line_no, "line": line}
        for file_index in range(3)
        for line_no, line in enumerate([HEADER, *lines[file_index::3]], start=1)
    ]


def _generate_wide_csv_lines(rng):
    """Generate CSV lines with extra columns, varying column order and header style by file."""
    extra_columns = {
        "Gate No": ["", "12", '"-3"'],
        "Avg. Fare": ["1", "0.50"],
        "Line": ["0705", "1200"],
        "Reason": ["", '"a, ""b"""', " NULL "],
        "Seal": ["1", "1" * 20],
        "Spare`1": ["", '""'],
    }
    rows = []
    for file_index, format_header in enumerate([str, str.upper, '"{}"'.format]):
        names = rng.sample([*FLIGHT_SCHEMA.names, *extra_columns], 26)
        lines = ["", "2024,x"]
        for row in _generate_flights(rng, 60):
            fields = to_csv_fields(row) | {
                name: rng.choice(choices) for name, choices in extra_columns.items()
            }
            if rng.random() < 0.1:
                fields["distance"] = rng.choice(INVALID_NUMBERS)
            lines.append(",".join(fields[name] for name in names).replace("\n", " "))
        lines = [
            ",".join(map(format_header, names)),
            *lines,
            lines[-1] + ",",
            '"' + lines[-1],
        ]
        numbered = enumerate(lines, start=1)
        rows += [
            dict(file_name=f"wide {file_index}.csv", line_no=line_no, line=line)
            for line_no, line in numbered
        ]
    return rng.sample(rows, len(rows))


def _generate_scores(rng, flight_count):
    score_generators = {
        ("fine", "cls"): rng.random,
        ("Fine", "cls"): lambda: rng.choice([None, 0.0, 0.25, 0.5, 1.0]),
        ("flat", "cls"): lambda: 0.2,
        ("crowded", "cls"): lambda: 0.5 + rng.random() * 1e-12,
        ("minutes", "reg"): lambda: rng.choice([None, -4.0, 12.5, 80.0]),
    }
    rows = [
        dict(
            record_id=rng.randrange(flight_count + 20),
            model=model,
            task=task,
            score=score_fn(),
        )
        for (model, task), score_fn in score_generators.items()
        for _ in range(300)
    ]
    single_score = dict(record_id=flight_count - 1, model="once", score=0.9)
    return [*rows, single_score | {"task": "cls"}, single_score | {"task": "reg"}]


def _weights():
    terms = [
        ("logreg", "intercept", 0, 1, -0.2),
        ("logreg", "distance", 500, 300, 0.4),
        ("logreg", "dep_hour", 12, 5, -0.4),
        ("logreg", "origin=AAA", 0, 1, 0.7),
        ("logreg", "origin=A=B", 0, 1, 0.1),
        ("logreg", "origin=", 0, 1, 0),
        ("ridge", FLIGHT_NUMBER, 10, 2, 0.5),
        ("ridge", "day_of_week", 4, 2, -3),
        ("ridge", "origin=AAA ", 0, 1, 9),
        ("blank", "distance", 0, 1, 0),
    ]
    return [dict(zip(DATASET_SCHEMAS["model_weights"].names, term)) for term in terms]


def _generate_commits_and_files(rng):
    cutoff = datetime(2024, 2, 6, 12)
    directories = ["d=1", "d=2", "_log", "d=1/.hidden", "a_b"]
    paths = [f"{rng.choice(directories)}/part-{index}.parquet" for index in range(120)]
    sizes = [10, 104857599, 104857600]
    commits = [
        {
            "commit_version": version,
            "committed_at": cutoff + timedelta(microseconds=version - 2),
            "file_action": rng.choice(["add", "remove"]),
            "file_path": path,
            "flightdate": rng.choice([None, *DAYS]),
            "size_bytes": rng.choice(sizes),
        }
        for path in paths[:90]
        for version in rng.sample(range(4), rng.randint(1, 3))
    ]
    timestamps = [cutoff + timedelta(microseconds=offset) for offset in (-1, 0, 1)]
    files = [
        {
            "file_path": path,
            "size_bytes": rng.choice(sizes),
            "modified_at": rng.choice(timestamps),
        }
        for path in paths[20:]
    ]
    return commits, files


def write_edge_case_datasets(data_dir):
    rng = Random(7)
    flights = _generate_flights(rng, 600)
    commits, files = _generate_commits_and_files(rng)
    datasets = {
        "flights": [row | {"record_id": index} for index, row in enumerate(flights)],
        "flight_updates": _generate_updates(rng, flights),
        "flight_csv_lines": _generate_csv_lines(rng),
        "model_scores": _generate_scores(rng, len(flights)),
        "model_weights": _weights(),
        "silver_commits": commits,
        "silver_files": files,
        "flight_wide_csv_lines": _generate_wide_csv_lines(rng),
    }
    for name, rows in datasets.items():
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(DATASET_SCHEMAS[name]))
        pq.write_table(arrow_table, dataset_path(data_dir, name))
