"""Tests for data skew handling.

Groups too large for one task use a separate code path, which must produce the same results.
"""

import math
import random

import pytest
from pyspark.sql.functions import lit

from skysift.models.noise_floor import gyro_noise_floor
from skysift.operators.ranks import (
    LOWER_MEDIAN,
    UPPER_MEDIAN,
    Quantile,
    with_mean_ranks,
    with_quantiles,
)
from skysift.operators.skew import MAX_GROUP_ROWS, transform_by_group_size
from skysift.plain_sql import load_sql
from skysift.reports.profile import sensor_profile
from skysift.sources.dataset import read_telemetry
from tests.compare import assert_same_rows, dataset_path, run_sql
from tests.samples import nulls_first, values

parametrize_group_limit = pytest.mark.parametrize(
    "limit", [MAX_GROUP_ROWS, 2], ids=["in one task", "spread"]
)


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float | None]]:
    rng = random.Random(4)
    return {
        "all different": [rng.gauss(0, 1) for _ in range(20_000)],
        "few values": [float(rng.randrange(3)) for _ in range(5_001)],
        "two halves": [1.0] * 500 + [9.0] * 500,
        "constant": [4.0] * 100,
        "pair": [1.0, 2.0],
        "only nulls": [None] * 10,
        None: [None, 3.0, -1.0, None, 3.0, 8.0],
    }


@pytest.fixture
def rows(spark, groups):
    pairs = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    return spark.createDataFrame(pairs, "key string, value double")


def test_routes_groups_by_size(rows, groups):
    routed_df = transform_by_group_size(
        rows,
        ["key"],
        lambda small_df: small_df.withColumn("largest", lit(0)),
        lambda large_df, max_group_size: large_df.withColumn(
            "largest", lit(max_group_size)
        ),
        limit=1000,
    )
    expected = [(k, 20_000 if len(g) > 1000 else 0, len(g)) for k, g in groups.items()]
    assert values(routed_df.groupBy("key", "largest").count()) == sorted(
        expected, key=nulls_first
    )


@parametrize_group_limit
def test_quantiles_are_exact(rows, groups, limit):
    expected = []
    for key, group_values in groups.items():
        ordered = sorted(value for value in group_values if value is not None) or [None]
        indices = (
            (len(ordered) - 1) // 2,
            len(ordered) // 2,
            math.ceil(0.95 * len(ordered)) - 1,
        )
        expected.append(
            (key, *(ordered[index] for index in indices), len(group_values))
        )

    quantiles = {"lower": LOWER_MEDIAN, "upper": UPPER_MEDIAN, "p95": Quantile(95)}
    actual_df = (
        with_quantiles(rows, ["key"], "value", quantiles, limit)
        .groupBy("key", *quantiles)
        .count()
    )
    assert values(actual_df) == sorted(expected, key=nulls_first)


@parametrize_group_limit
def test_ties_get_mean_rank(rows, limit):
    ranked_pdf = with_mean_ranks(rows, ["key"], ["value"], limit).toPandas()
    assert len(ranked_pdf) == rows.count()
    assert ranked_pdf["value_rank"].equals(
        ranked_pdf.groupby("key", dropna=False)["value"].rank()
    )


@pytest.mark.parametrize("limit", [0, 1100])
def test_sensor_profile_with_skew_handling_matches_sql(spark, odd_dataset, limit):
    profile_df = sensor_profile(read_telemetry(spark, odd_dataset), limit=limit)
    assert_same_rows(profile_df, run_sql(load_sql("sensor_profile"), odd_dataset))


def test_noise_floor_with_skew_handling_matches_sql(spark):
    noise_floor_df = gyro_noise_floor(
        read_telemetry(spark, dataset_path("sf0.01")), limit=30
    )
    assert_same_rows(
        noise_floor_df, run_sql(load_sql("gyro_noise_floor"), dataset_path("sf0.01"))
    )
