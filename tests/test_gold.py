from holdshort.plans import silver
from holdshort.plans.gold import DelayMart, FeatureMart, build_gold
from tests.support import make_flight, make_dataframe, collect_sorted_rows


def test_marts_respect_config_and_are_overwritten_after_silver_updates(
    spark, table, tmp_path
):
    marts = [
        DelayMart(f"{tmp_path}/by_origin", ["origin"]),
        FeatureMart(f"{tmp_path}/features", 1),
    ]
    for number, delay_minutes in enumerate([0.0, 1.0]):
        silver.merge(
            make_dataframe(
                spark, [make_flight(number=number, arrdelayminutes=delay_minutes)]
            ),
            table,
        )
        delays, features = build_gold(spark, table.path, marts)
    assert [row.asDict() for row in delays.read().collect()] == [
        {"origin": "AAA", "avg_arr_delay": 0.5, "avg_dep_delay": 5.0}
    ]
    assert collect_sorted_rows(features.read(), "arrdelayminutes", "is_delayed") == [
        (0.0, 0),
        (1.0, 1),
    ]
