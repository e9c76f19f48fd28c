import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from motevault.operators.ranking import number_rows, number_rows_by_range
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.mark.parametrize("max_group_rows", [1, 50, 10_000])
def test_row_numbers_are_independent_of_partitioning(spark, max_group_rows):
    rng = random.Random(2)
    groups = defaultdict(list)
    for _ in range(1000):
        key = rng.choice(["hot", None, f"key {rng.randrange(40)}"])
        groups[key].append(rng.choice([7, rng.randrange(100)]))
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]

    numbered_df = number_rows(
        make_df(spark, rows, "key string, value int"),
        ["key"],
        [F.desc("value")],
        max_group_rows,
    )
    assert_same_rows(
        collect_rows(numbered_df),
        [
            (key, value, row_no, len(values))
            for key, values in groups.items()
            for row_no, value in enumerate(sorted(values, reverse=True), 1)
        ],
    )


def test_duplicate_rows_are_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id div 4000 AS key", "id div 4000 AS value"
    )
    numbered_df = number_rows_by_range(duplicates_df, ["key"], ["value"])
    assert len(numbered_df.inputFiles()) >= 4
    assert sorted(collect_rows(numbered_df, "row_no")) == [
        (row_no,) for row_no in range(1, 4001)
    ]
