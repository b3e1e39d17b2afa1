"""Builders for small synthetic corpora, and assertions shared across test modules."""

import random
import re

import duckdb
from pyspark.sql.functions import lit

from holdshort.sources.datasets import dataset_path
from holdshort.sources.small import create_local_df
from tests.support import assert_same_rows, collect_sorted_rows

# The operators' own column names and aliases, added to every test table to catch name collisions.
CONFLICTING_COLUMNS = (
    "block bucket carried component_id copies count decision deleted digit document grade group "
    "group_size guess hash_high host keep_id kept key label length line n_shingles name node "
    "page_hash position posterior rank rate rest row salt score slot text_hash verdict word"
).split()

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "north": "ka ri to mu ne sha ki ro".split(),
    "south": "él ou ain ver tion que lé mi".split(),
    "east": "да не по ст ов ли ка ро".split(),
}


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows, schema="doc_id long, text string"):
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def prose(seed, words=60, language="north"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def assert_matches_sql(df, query, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{dataset_path(data_dir, 'documents')}'"
        )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
