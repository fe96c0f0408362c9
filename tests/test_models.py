"""Test that models beat their baselines on the holdout set without data leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from cabflow.plans.inputs import rides, trips
from cabflow.plans.models import (
    behaviour,
    demand,
    destinations,
    durations,
    occupancy,
    queries,
)
from cabflow.plans.models.holdout import get_latest_week, read_report
from tests.compare import assert_same_rows, run_sql_definition, run_sql
from tests.made_up import DAY, LAT, LON, make_df, move, stay


def split(pdf: pd.DataFrame, condition: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_holdout = pdf["trip_date"] > pdf["trip_date"].max() - timedelta(7)
    return pdf[~is_holdout].query(condition), pdf[is_holdout].query(condition)


def overwrite_test_week(df, **values):
    is_holdout = col("trip_date") >= get_latest_week(df).first
    overrides = {
        name: when(is_holdout, value).otherwise(col(name))
        for name, value in values.items()
    }
    return df.withColumns(overrides)


@pytest.fixture(scope="module")
def archived_trips(medium):
    pdf = run_sql_definition(medium, "parsed_trips").to_pandas()
    is_usable = (pdf["mobility_type"] == "MOVE") & (pdf["total_points"] > 2)
    return pdf.assign(usable=is_usable & pdf["points"].notna())


@pytest.fixture(scope="module")
def archived_rides(medium):
    sql = "SELECT *, destination_province || '/' || destination_district AS label FROM od_archive"
    return run_sql(medium, sql).to_pandas()


def test_duration_model_beats_baseline_without_leakage(
    spark, medium, archived_trips, tmp_path
):
    train, test = split(
        archived_trips, "usable and passenger == 1 and total_distance > 0"
    )
    scored_df = queries.predict_trip_duration(spark, medium, str(tmp_path))
    result = scored_df.toPandas()
    error = (result["actual_minutes"] - result["predicted_minutes"]).abs().median()
    baseline = (test["total_time"] - train["total_time"].median()).abs().median()
    assert len(result) == len(test) and (result["predicted_minutes"] >= 0).all()
    assert error <= 0.65 * baseline
    assert read_report(spark, str(tmp_path)) == pytest.approx(
        {"median_error": error, "baseline_median_error": baseline}
    )

    altered_df = overwrite_test_week(
        trips(spark, medium), total_time=1.0, overall_speed=999.0
    )
    rerun_df = durations.predict_trip_duration(altered_df, str(tmp_path / "again"))
    assert_same_rows(
        *(df.drop("actual_minutes").toArrow() for df in (rerun_df, scored_df))
    )


def test_occupancy_model_meets_auc_threshold(spark, medium, archived_trips, tmp_path):
    result = queries.infer_occupancy(spark, medium, str(tmp_path)).toPandas()
    assert len(result) == len(split(archived_trips, "usable")[1])
    assert result["busy_probability"].between(0, 1).all()
    busy, vacant = (
        result["busy_probability"][result["passenger"] == n].to_numpy() for n in (1, 0)
    )
    auc = (np.sign(busy[:, None] - vacant).mean() + 1) / 2
    assert auc >= 0.78
    report = read_report(spark, str(tmp_path))
    assert 25 < report.pop("iterations") < 1000
    assert report == pytest.approx({"area_under_roc": auc})


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    single_ride_df = make_df(
        spark, "trip_archive", [move(0, [(LAT, LON), (13.71, LON), (13.72, LON)])]
    )
    assert durations.predict_trip_duration(single_ride_df, str(tmp_path)).first()[
        3:
    ] == (2, None)
    assert occupancy.infer_occupancy(single_ride_df, str(tmp_path)).first()[3:] == (
        1,
        None,
    )


def test_duration_model_trains_on_single_ride(spark, tmp_path):
    path = [(LAT, LON), (13.71, LON), (13.72, LON)]
    rows = [
        move(0, path, trip_date=DAY - timedelta(7)),
        move(0, [*path, (95.0, 181.0)]),
    ]
    scored_df = durations.predict_trip_duration(
        make_df(spark, "trip_archive", rows), str(tmp_path)
    )
    assert [row.predicted_minutes for row in scored_df.collect()] == pytest.approx([2])


def test_demand_forecast_beats_baseline_without_leakage(
    spark, medium, archived_rides, tmp_path
):
    train, test = split(archived_rides, "origin_province != ''")
    district_cols = ["origin_province", "origin_district"]
    hourly_mean = (
        train.groupby(district_cols).size() / 24 / train["trip_date"].nunique()
    )
    forecast_df = queries.forecast_pickups(spark, medium, str(tmp_path))
    result = forecast_df.toPandas().set_index(
        ["province", "district", "trip_date", "hour"]
    )
    actual = test.groupby([*district_cols, "trip_date", "origin_hour"]).size()
    assert result.index.is_unique and len(result) == len(hourly_mean) * 7 * 24
    assert list(result["actual_pickups"]) == [
        actual.get(key, 0) for key in result.index
    ]

    error, baseline = (
        np.sqrt(np.mean((result["actual_pickups"] - predicted) ** 2))
        for predicted in (
            result["predicted_pickups"],
            [hourly_mean[key[:2]] for key in result.index],
        )
    )
    assert error <= 0.9 * baseline and (result["predicted_pickups"] >= 0).all()
    assert read_report(spark, str(tmp_path)) == pytest.approx(
        {"rms_error": error, "baseline_rms_error": baseline}
    )

    altered_df = overwrite_test_week(rides(spark, medium), origin_hour=3)
    rerun_df = demand.forecast_pickups(altered_df, str(tmp_path / "again"))
    assert_same_rows(
        *(df.drop("actual_pickups").toArrow() for df in (rerun_df, forecast_df))
    )


def test_destination_model_beats_baseline_without_leakage(
    spark, medium, archived_rides, tmp_path
):
    train, test = split(archived_rides, "trip_sequence >= 0")
    scored_df = queries.predict_destination(spark, medium, str(tmp_path))
    result = scored_df.collect()
    label_counts = train["label"].value_counts()
    assert sorted(row.actual for row in result) == sorted(test["label"])
    assert all(len(set(row.predicted) & set(label_counts.index)) == 3 for row in result)
    hit_rate = np.mean([row.actual in row.predicted for row in result])
    baseline = test["label"].isin(label_counts.index[:3]).mean()
    assert hit_rate >= baseline + 0.01
    assert read_report(spark, str(tmp_path)) == pytest.approx(
        {"hit_rate": hit_rate, "baseline_hit_rate": baseline}
    )

    altered_df = overwrite_test_week(
        rides(spark, medium), destination_district="Elsewhere"
    )
    rerun_df = destinations.predict_destination(altered_df, str(tmp_path / "again"))
    assert sorted(rerun_df.drop("actual").collect()) == sorted(
        scored_df.drop("actual").collect()
    )


def test_work_pattern_clusters_are_compact_and_deterministic(
    spark, medium, archived_rides, tmp_path, request
):
    result = sorted(
        queries.vehicle_work_patterns(spark, medium, str(tmp_path)).collect()
    )
    counts = pd.crosstab(archived_rides["id"], archived_rides["origin_hour"])
    counts = counts[counts.sum(axis=1) >= 20]
    assert [row[:2] for row in result] == list(counts.sum(axis=1).items())
    profiles = np.array([r.profile for r in result])
    segments = np.array([r.segment for r in result])
    np.testing.assert_allclose(profiles, counts.div(counts.sum(axis=1), axis=0))

    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((profiles - centroids[segments]) ** 2).mean() <= 0.45 * profiles.var(
        axis=0
    ).mean()
    stored = sorted(spark.read.parquet(str(tmp_path / "segments")).collect())
    np.testing.assert_allclose([row.profile for row in stored], centroids)

    request.getfixturevalue("tight_limits")
    assert sorted(queries.vehicle_work_patterns(spark, medium).collect()) == result


def test_injected_anomalies_are_flagged_as_unusual_days(spark, tmp_path):
    rng = random.Random(4)

    def make_vehicle_day(vehicle_id, num_moves=10, step_degrees=0.005):
        rows = [stay(0, rng.randint(9000, 12_000), id=vehicle_id)]
        for n in range(num_moves):
            path = [
                (LAT + step * step_degrees * rng.uniform(0.9, 1.1), LON)
                for step in range(4)
            ]
            rows.append(move(20_000 + n * 300, path, id=vehicle_id, passenger=n % 2))
        return rows

    rows = [
        row for n in range(40) for row in make_vehicle_day(f"t{n}", rng.randint(8, 12))
    ]
    rows += (
        make_vehicle_day("rerun") * 5
        + make_vehicle_day("teleporting", step_degrees=0.5)
        + make_vehicle_day("restless", num_moves=150)
    )
    scored_df = behaviour.unusual_vehicle_days(
        make_df(spark, "trip_archive", rows), str(tmp_path)
    )
    anomalies = dict(
        scored_df.where("is_unusual").select("id", "main_reason").collect()
    )
    assert set(anomalies) == {"teleporting", "restless"} and scored_df.count() == 43
    assert anomalies["teleporting"] == "high driving_speed"
