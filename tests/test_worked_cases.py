"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import datetime

import pytest

from holdshort.queries import evaluation, models, upkeep
from holdshort.sources.datasets import dataset_path
from holdshort.sources.schemas import DATASET_SCHEMAS
from holdshort.sources.small import create_local_df
from tests.support import assert_same_rows, make_flight, collect_sorted_rows

OLD = datetime(2024, 2, 1)
CUTOFF = datetime(2024, 2, 6, 12)
MIB = 1024**2


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **datasets):
        for name, rows in datasets.items():
            df = create_local_df(spark, rows, DATASET_SCHEMAS[name])
            df.write.parquet(dataset_path(str(tmp_path), name))
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def add_row_numbers(*flights):
    return [(row_number, *row.values()) for row_number, row in enumerate(flights)]


COMMITS = [
    (0, OLD, "add", "live", "mon", 1),
    (0, OLD, "add", "large", "tue", 100 * MIB),
    (0, OLD, "add", "small", "tue", 2),
    *((0, OLD, "add", path, "mon", 4) for path in ("gone", "just gone", "back")),
    *((1, OLD, "remove", path, "mon", 4) for path in ("gone", "back")),
    (2, CUTOFF, "remove", "just gone", "mon", 4),
    (2, CUTOFF, "add", "back", "mon", 8),
]
SCORED_DATASETS = {
    "flights": add_row_numbers(
        *(
            make_flight("2024-01-01", arrdelayminutes=minutes)
            for minutes in (15.0, 14.0, 60.0, 0.0)
        ),
        make_flight("2024-01-02", arrdelayminutes=0.0),
        make_flight("2024-01-02", arrdelayminutes=None),
    ),
    "model_scores": [
        (record_id, "m", "cls", score)
        for record_id, score in enumerate([0.9, 0.6, 0.6, 0.1, 0.5, 0.7])
    ],
}


def test_vacuum_expired_files(run):
    old_paths = ("live", "gone", "just gone", "back", "stray", "_log/0", "day/.crc")
    file_listing = [*((path, 5, OLD) for path in old_paths), ("fresh stray", 5, CUTOFF)]
    actual = run(
        upkeep.vacuum_expired_files, silver_commits=COMMITS, silver_files=file_listing
    )
    assert actual == [("gone", 5, "removed"), ("stray", 5, "untracked")]


def test_small_file_report(run):
    assert run(upkeep.small_file_report, silver_commits=COMMITS) == [
        ("mon", 2, 9, 2, 9, True),
        ("tue", 2, 100 * MIB + 2, 1, 2, False),
    ]


def test_roc_curve(run):
    expected = [
        ("m", 0.9, 1, 0, 1 / 2, 0.0, 1.0),
        ("m", 0.6, 2, 1, 1.0, 1 / 3, 2 / 3),
        ("m", 0.5, 2, 2, 1.0, 2 / 3, 2 / 4),
        ("m", 0.1, 2, 3, 1.0, 1.0, 2 / 5),
    ]
    assert_same_rows(run(evaluation.roc_curve, **SCORED_DATASETS), expected)


def test_daily_model_quality(run):
    expected = [
        ("m", "2024-01-01", 4, 0.5, 4 / 5, 3.5 / 4),
        ("m", "2024-01-02", 1, 0.0, 0.0, None),
    ]
    assert_same_rows(run(evaluation.daily_model_quality, **SCORED_DATASETS), expected)


def test_score_flights(run):
    weights = [
        ("logreg", "intercept", 0, 1, -1),
        ("logreg", "dep_hour", 5, 2, 1),
        ("logreg", "origin=AAA", 0, 1, math.log(3)),
        ("ridge", "distance", 100, 200, 4),
        ("ridge", "day_of_week", 0, 1, -2),
    ]
    flights = add_row_numbers(
        make_flight(),
        make_flight("2024-01-07", origin="ZZZ"),
        make_flight(distance=None),
    )
    actual = run(models.score_flights, flights=flights, model_weights=weights)
    assert_same_rows(actual, [(0, 3 / 4, 1, 6.0), (1, 1 / 2, 0, -6.0)])


def test_top_features(run):
    coefficients = {"intercept": 99, "z": -8, **dict.fromkeys("abcdefghijkl", 1)}
    weights = [("m", name, 0, 1, weight) for name, weight in coefficients.items()]
    tied_rows = [
        ("m", rank, name, 1.0, 1 / 20) for rank, name in enumerate("abcdefghi", start=2)
    ]
    assert run(models.top_features, model_weights=weights) == [
        ("m", 1, "z", -8.0, 8 / 20),
        *tied_rows,
    ]
