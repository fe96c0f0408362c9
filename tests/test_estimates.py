"""Tests that sketches and samples stay within their stated error bounds of the exact results."""

import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import greatest, lit

from cabflow.operators.sampling import sample_per_group
from cabflow.plans.indicators import flows, queries
from tests.compare import run_sql_definition, run_sql


def test_approx_active_vehicles_per_day_and_month(spark, awkward):
    exact = run_sql(
        awkward,
        """SELECT partition_month, origin_province, origin_district, trip_date,
                  count(*), count(DISTINCT id)
           FROM od_archive GROUP BY 1, 2, 3, ROLLUP (trip_date)""",
    )
    expected = {row[:5]: row[5] for row in zip(*exact.to_pydict().values())}
    actual = queries.approx_active_vehicles(spark, awkward).collect()
    assert Counter(row[:5] for row in actual) == Counter(list(expected))
    assert all(abs(row.vehicles - expected[row[:5]]) <= 2 for row in actual)


def test_approx_active_vehicles_at_high_cardinality(spark):
    rides_df = spark.range(150_000).selectExpr(
        "string(id % 100000) AS id",
        "date_add(date'2023-01-01', int(id / 50000)) AS trip_date",
        *(
            f"'' AS {name}"
            for name in ("partition_month", "origin_province", "origin_district")
        ),
    )
    for row in flows.approx_active_vehicles(rides_df).collect():
        assert math.isclose(
            row.vehicles, 50_000 if row.trip_date else 100_000, rel_tol=0.03
        )


def test_speed_quantiles_are_within_rank_error_bound(spark, medium):
    points_by_month = (
        run_sql_definition(medium, "speed_points")
        .to_pandas()
        .groupby("partition_month")
    )
    actual = queries.approx_speed_quantiles(spark, medium).collect()
    assert (
        len({row[:3] for row in actual}) == len(actual) == len(points_by_month) * 2 * 5
    )
    for row in actual:
        values = np.sort(points_by_month.get_group(row.partition_month)[row.measure])
        quantile, n = row.percent / 100, len(values)
        low = math.floor((quantile - 0.001) * n)
        high = math.ceil((quantile + 0.001) * n)
        assert (
            row.points == n
            and values[low - 1] - 1e-9 <= row.estimate <= values[high - 1] + 1e-9
        )


def test_speed_sample_matches_hourly_distribution(spark, medium):
    keys = ["partition_month", "hour"]
    points = run_sql_definition(medium, "speed_points").to_pandas()
    samples = (
        queries.sample_speed_points(spark, medium).toArrow().to_pandas().groupby(keys)
    )
    assert len(samples) == len(points.groupby(keys))
    for key, group in points.groupby(keys):
        sample = samples.get_group(key)
        assert len(sample) == min(500, len(group))
        assert np.allclose(sample["weight"], len(group) / len(sample))
        row_counts = [
            Counter(map(tuple, pdf[points.columns].to_numpy()))
            for pdf in (sample, group)
        ]
        assert row_counts[0] <= row_counts[1]
        for column in ("speed", "trip_date", "lat"):
            sampled, population = np.sort(sample[column]), np.sort(group[column])
            cdfs = [
                np.searchsorted(arr, population, "right") / len(arr)
                for arr in (sampled, population)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.12


def test_duplicate_rows_are_sampled_independently_and_deterministically(spark):
    df = spark.range(4000).select(
        lit("g").alias("g"), greatest("id", lit(1999)).alias("n")
    )
    first, second = (
        sorted(row.n for row in sample_per_group(input_df, ["g"], 500).collect())
        for input_df in (df, df.repartition(3))
    )
    assert first == second and len(first) == 500 and 200 < first.count(1999) < 300
