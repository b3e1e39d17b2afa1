"""Declared schemas for the flight export and related datasets."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CARRIER = "marketing_airline_network"
FLIGHT_NUMBER = "flight_number_marketing_airline"
RECORD_ID = "record_id"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that spaces and dots are safe in SQL."""
    return "`" + name.replace("`", "``") + "`"


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# HHMM times are strings: parsing '0705' as a number would drop the hour's leading zero.
FLIGHT_SCHEMA = _build_schema(
    year=IntegerType(),
    flightdate=StringType(),
    marketing_airline_network=StringType(),
    flight_number_marketing_airline=LongType(),
    tail_number=StringType(),
    origin=StringType(),
    origincityname=StringType(),
    dest=StringType(),
    destcityname=StringType(),
    crsdeptime=StringType(),
    deptime=StringType(),
    depdelayminutes=DoubleType(),
    crsarrtime=StringType(),
    arrtime=StringType(),
    arrdelayminutes=DoubleType(),
    cancelled=DoubleType(),
    remarks=StringType(),
    diverted=DoubleType(),
    airtime=DoubleType(),
    distance=DoubleType(),
)

# One term of a linear model: a value x adds weight * (x - center) / spread to the margin.
WEIGHT_SCHEMA = _build_schema(
    feature=StringType(), center=DoubleType(), spread=DoubleType(), weight=DoubleType()
)

LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)

DATASET_SCHEMAS = {
    "flights": StructType([StructField(RECORD_ID, LongType()), *FLIGHT_SCHEMA]),
    "flight_updates": StructType(
        [StructField("delivered_on", DateType()), *FLIGHT_SCHEMA]
    ),
    "flight_csv_lines": LINE_SCHEMA,
    "flight_wide_csv_lines": LINE_SCHEMA,
    "model_scores": _build_schema(
        record_id=LongType(), model=StringType(), task=StringType(), score=DoubleType()
    ),
    "model_weights": StructType([StructField("model", StringType()), *WEIGHT_SCHEMA]),
    "silver_commits": _build_schema(
        commit_version=LongType(),
        committed_at=TimestampNTZType(),
        file_action=StringType(),
        file_path=StringType(),
        flightdate=StringType(),
        size_bytes=LongType(),
    ),
    "silver_files": _build_schema(
        file_path=StringType(), size_bytes=LongType(), modified_at=TimestampNTZType()
    ),
}
