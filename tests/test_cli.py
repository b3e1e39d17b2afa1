import pytest

from holdshort.cli import main
from holdshort.plans.lakehouse import Storage, count_table_rows
from holdshort.sources.table import Table
from tests.support import HEADER, csv_line, make_flight, collect_sorted_values


@pytest.fixture
def export(tmp_path):
    """Create a directory with one CSV file of 200 synthetic flights and one malformed line."""
    flights = (
        make_flight(
            f"2024-01-0{1 + i % 3}",
            i,
            deptime=f"{i % 24:02d}00",
            arrdelayminutes=i % 24,
        )
        for i in range(200)
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "export.csv").write_text(
        "\n".join([HEADER, *map(csv_line, flights), "2024,x"])
    )
    return str(input_dir)


@pytest.fixture
def storage(tmp_path):
    return Storage(str(tmp_path / "lakehouse"))


def test_named_run_is_idempotent_and_its_models_can_score(
    spark, export, storage, capsys
):
    for _ in range(2):
        assert main(["run", export, storage.root, "--load", "january"]) == 0
        assert list(count_table_rows(spark, storage).values()) == [
            200,
            200,
            24,
            200,
            200,
        ]
    assert collect_sorted_values(Table(spark, storage.quarantine).read(), "line") == [
        "2024,x"
    ]

    assert main(["runs", storage.root]) == 0
    assert "roc_auc" in capsys.readouterr().out
    assert main(["score", export, storage.root]) == 0
    predictions = collect_sorted_values(
        Table(spark, storage.gold("scores")).read(), "prediction"
    )
    assert predictions == sorted(int(i % 24 >= 15) for i in range(200))


def test_stages_can_run_individually(spark, export, storage, capsys):
    commands = [
        ["summary", export],
        ["watch", export, storage.root],
        ["explain", storage.root],
        ["silver", storage.root, "--partition-by", "year"],
        ["maintain", storage.root],
        ["gold", storage.root, "--mart", "by_weekday", "day_of_week"],
        ["train", storage.root, "--features", "dep_hour", "origin"],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("total_batches", "PushedFilters", "origin=AAA")
    )
    assert Table(spark, storage.silver).version().partition_by == ("year",)
    assert collect_sorted_values(
        Table(spark, storage.gold("by_weekday")).read(), "day_of_week"
    ) == [1, 2, 3]


@pytest.mark.usefixtures("spark")
def test_known_error_logs_message_and_returns_nonzero_exit_code(
    export, storage, caplog
):
    assert main(["bronze", export, storage.root, "--strict"]) == 1
    assert main(["score", export, storage.root]) == 1
    assert "cannot be read" in caplog.text and "no finished run" in caplog.text
