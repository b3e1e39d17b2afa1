"""The malformed lines in these tests are synthetic."""

import csv as python_csv
import gzip
from random import Random

import pytest

from holdshort.errors import SchemaMismatchError
from holdshort.sources import csv
from holdshort.sources.csv_types import infer_schema
from holdshort.sources.small import create_local_df
from tests.support import (
    HEADER,
    to_csv_fields,
    csv_line,
    make_flight,
    collect_sorted_rows,
    collect_sorted_values,
)

VALID_LINE = csv_line(make_flight())


def parse_lines(spark, lines):
    df = create_local_df(
        spark, [("a.csv", line) for line in lines], "file_name STRING, line STRING"
    )
    return csv.parse_fields(csv.split_flight_lines(df))


def make_export(spark, export_dir, files):
    for name, lines in files.items():
        content = "\r\n".join(lines).encode()
        (export_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return csv.Export.at(spark, str(export_dir))


def test_assigns_first_matching_rejection_reason(spark):
    expected = {
        VALID_LINE: None,
        csv_line(make_flight(), distance='"12.5"', year='""'): None,
        VALID_LINE + ",": "field_count",
        VALID_LINE.rpartition(",")[0]: "field_count",
        csv_line(make_flight(), distance='"500'): "field_count",
        csv_line(make_flight(None), distance="1e3"): "bad_number",
        csv_line(make_flight(), distance="NaN"): "bad_number",
        csv_line(make_flight(), year="2024.0"): "bad_number",
        csv_line(make_flight(), year="2147483648"): "bad_number",
        csv_line(make_flight(), flightdate='""'): "missing_date",
        csv_line(make_flight("2023-02-29")): "bad_date",
        csv_line(make_flight("2024-1-05")): "bad_date",
    }
    parsed_df = parse_lines(spark, [HEADER, "", *expected])
    assert dict(parsed_df.select("line", "reason").collect()) == expected


def test_text_parsing_matches_python_csv_module(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("a ,\"\\\t#é遅'", k=rng.randint(1, 8))) for _ in range(3000)
    ]
    lines = [csv_line(make_flight(remarks=text)) for text in (*texts, '","' * 20_000)]
    expected = sorted(fields[16] for fields in python_csv.reader(lines))
    assert (
        collect_sorted_values(
            csv.get_valid_records(parse_lines(spark, lines)), "remarks"
        )
        == expected
    )


def test_flight_record_round_trips_through_csv(spark):
    (row,) = csv.get_valid_records(parse_lines(spark, [VALID_LINE])).collect()
    assert row.asDict() == make_flight()


def test_infers_unknown_column_types_and_preserves_known_types(spark, tmp_path):
    invalid_line = csv_line(make_flight(), year="n/a")
    lines = [
        f"{HEADER},Gate No,Load,Wheels.Off,",
        f"{invalid_line},12,1,0705,",
        f"{VALID_LINE},-3,0.5,1200,",
    ]
    schema = infer_schema(make_export(spark, tmp_path, {"a.csv": lines})).simpleString()
    assert schema.startswith("struct<year:int,")
    assert schema.endswith(
        ",gate no:bigint,load:double,wheels.off:string,column_24:string>"
    )


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    columns = HEADER.split(",")
    fields = list(to_csv_fields(make_flight()).values())
    files = {
        "plain [1] {a}+%41.csv": [f"\ufeff{HEADER}", VALID_LINE],
        "reversed.csv.gz": [",".join(columns[::-1]).upper(), ",".join(fields[::-1])],
        "quoted.csv": [",".join(f'"{column}"' for column in columns), "", VALID_LINE],
        "wider.csv": [f"Line,{HEADER}", f"7,{VALID_LINE}", VALID_LINE],
        "empty.csv": [],
    }
    export = make_export(spark, tmp_path, files)
    parsed_df = csv.parse_fields(export.split(), infer_schema(export))
    expected = [(*make_flight().values(), line) for line in (7, None, None, None)]
    assert collect_sorted_rows(csv.get_valid_records(parsed_df)) == expected
    assert collect_sorted_rows(csv.rejected(parsed_df), "line", "reason") == [
        (VALID_LINE, "field_count")
    ]


@pytest.mark.parametrize(
    "header", [HEADER.removeprefix("Year,"), f"{HEADER},YEAR", VALID_LINE, ""]
)
def test_rejects_header_with_missing_or_duplicate_columns(spark, tmp_path, header):
    with pytest.raises(SchemaMismatchError, match="b.csv"):
        make_export(
            spark,
            tmp_path,
            {"a.csv": [HEADER, VALID_LINE], "b.csv": [header, VALID_LINE]},
        )
