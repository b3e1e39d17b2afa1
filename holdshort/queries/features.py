"""Feature preparation queries: sampling, splits, folds, scaling, encoding and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES, is_delayed
from holdshort.models.encoding import Encoding
from holdshort.models.examples import ALL_FEATURES, LABEL_COLUMN, complete
from holdshort.operators import splits
from holdshort.operators.cleaning import clean
from holdshort.operators.marts import select_features
from holdshort.plans import experiments
from holdshort.queries import sql
from holdshort.sources.datasets import read_dataset
from holdshort.sources.schemas import FLIGHT_NUMBER, RECORD_ID

STANDARDIZED_NAMES = {
    "distance": "distance_z",
    FLIGHT_NUMBER: "flight_number_z",
    "dep_hour": "dep_hour_z",
    "day_of_week": "day_of_week_z",
}


def _read_feature_rows(
    spark: SparkSession,
    data_dir: str,
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    flights = clean(read_dataset(spark, data_dir, "flights"))
    return select_features(flights, threshold_minutes, keep=[RECORD_ID])


def sample_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample exactly 100,000 feature rows, labelled using the experiments' threshold."""
    features_df = _read_feature_rows(spark, data_dir, experiments.THRESHOLD_MINUTES)
    return splits.sample(features_df, experiments.SAMPLE_SIZE, RECORD_ID)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned flight to train or test in an exact, reproducible 80/20 split."""
    return splits.with_split(_read_feature_rows(spark, data_dir), RECORD_ID).select(
        RECORD_ID, "split"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 80/20 train/test split, stratified by the delay label."""
    split_df = splits.with_split(
        _read_feature_rows(spark, data_dir), RECORD_ID, stratify_by=LABEL_COLUMN
    )
    return split_df.select(RECORD_ID, LABEL_COLUMN, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign rows to three folds of equal size within each class."""
    folds_df = splits.with_folds(
        _read_feature_rows(spark, data_dir), 3, RECORD_ID, stratify_by=LABEL_COLUMN
    )
    return folds_df.select(RECORD_ID, LABEL_COLUMN, "fold")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of all rows using training set statistics."""
    split_df = splits.with_fixed_split(_read_feature_rows(spark, data_dir), RECORD_ID)
    encoding = Encoding.fit(splits.get_train_rows(split_df), list(STANDARDIZED_NAMES))
    scaled_cols = (
        encoding.standardized(name).alias(alias)
        for name, alias in STANDARDIZED_NAMES.items()
    )
    return split_df.select(RECORD_ID, "split", *scaled_cols)


_STANDARDIZED_COLUMNS = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM training))
        / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training) AS {alias}"""
    for name, alias in STANDARDIZED_NAMES.items()
)

STANDARDIZE_FEATURES_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}, training AS (SELECT * FROM clean WHERE record_id % 5 <> 0)
SELECT record_id, if(record_id % 5 = 0, 'test', 'train') AS split, {_STANDARDIZED_COLUMNS} FROM clean
"""


def one_hot_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the updates' origins using the export's categories; unseen ones are all zeros."""
    encoding = Encoding.fit(clean(read_dataset(spark, data_dir, "flights")), ["origin"])
    updates_df = clean(read_dataset(spark, data_dir, "flight_updates"))
    vector_size = lit(len(encoding.positions)).alias("vector_size")
    origins_df = updates_df.select(
        "delivered_on", "flightdate", FLIGHT_NUMBER, "origin", vector_size
    )
    return encoding.with_position(origins_df, "origin", "hot_index")


ONE_HOT_ORIGIN_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}, {sql.CLEAN_UPDATES_CTE},
categories AS (
    SELECT origin, (row_number() OVER (ORDER BY origin) - 1)::INT AS hot_index
    FROM clean WHERE origin IS NOT NULL GROUP BY origin
)
SELECT delivered_on, flightdate, flight_number_marketing_airline, origin,
    (SELECT count(*) FROM categories)::INT AS vector_size, hot_index
FROM updates LEFT JOIN categories USING (origin)
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature vector entry, using an encoding fitted on the training set."""
    examples = splits.with_fixed_split(
        complete(_read_feature_rows(spark, data_dir)), RECORD_ID
    )
    encoding = Encoding.fit(splits.get_train_rows(examples), ALL_FEATURES)
    return encoding.entries(examples, keep=[RECORD_ID])


FEATURE_VECTORS_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE},
examples AS (
    SELECT * FROM clean
    WHERE distance IS NOT NULL AND {FLIGHT_NUMBER} IS NOT NULL AND origin IS NOT NULL
),
training AS (SELECT * FROM examples WHERE record_id % 5 <> 0),
categories AS (
    SELECT origin, (row_number() OVER (ORDER BY origin) + 3)::INT AS position
    FROM training GROUP BY origin
)
SELECT record_id, unnest([0, 1, 2, 3]) AS position, unnest({list(STANDARDIZED_NAMES)}) AS feature,
    unnest([distance_z, flight_number_z, dep_hour_z, day_of_week_z]) AS value
FROM (SELECT record_id, {_STANDARDIZED_COLUMNS} FROM examples)
UNION ALL
SELECT record_id, position, 'origin=' || origin, 1 FROM examples JOIN categories USING (origin)
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced weights at the experiment and mart delay thresholds."""
    thresholds = lit([experiments.THRESHOLD_MINUTES, DELAY_THRESHOLD_MINUTES])
    labelled_df = (
        clean(read_dataset(spark, data_dir, "flights"))
        .withColumn("threshold_minutes", explode(thresholds))
        .withColumn(LABEL_COLUMN, is_delayed(col("threshold_minutes")))
    )
    return splits.compute_class_weights(
        labelled_df, LABEL_COLUMN, by=["threshold_minutes"]
    )


CLASS_WEIGHTS_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE},
classes AS (
    SELECT threshold_minutes, (arrdelayminutes >= threshold_minutes)::INT AS is_delayed,
        count(*) AS row_count
    FROM (SELECT arrdelayminutes, unnest([1, 15]) AS threshold_minutes FROM clean) GROUP BY ALL
)
SELECT *, avg(row_count) OVER (PARTITION BY threshold_minutes) / row_count AS weight FROM classes
"""
