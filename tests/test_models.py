"""Test models against brute-force references, ground truth and held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import unix_millis

from skysift.functions.time import DAY_MS
from skysift.models import (
    attitude,
    instability,
    maintenance,
    sensitivity,
    signatures,
    states,
)
from skysift.models.fitting import fit_classifier, fit_clusters, load_model, save_model
from skysift.operators.features import run_window_features
from skysift.operators.skew import MAX_GROUP_ROWS
from skysift.plain_sql import load_sql
from skysift.schema import WINDOW_KEY
from skysift.sources.dataset import read_table, read_telemetry
from tests.brute_force import (
    area_under_curve,
    huber_loss,
    min_huber_loss,
    reference_k_means_cost,
    squared_distances,
)
from tests.compare import assert_same_rows, dataset_path, run_sql
from tests.samples import T0, make_telemetry_df, sample, values, window

BEHAVIOUR_SQL = f"""
    SELECT flight_id, window_ms, emi_avg AS a, ln(1 + roll_std) AS b, ln(1 + pitch_std) AS c,
           ln(1 + gx_std) AS d,
           count >= 10 AND emi_max < 0.8 AND gx_std < 80 AND roll_std <= 2.5 AND pitch_std <= 2.5
               AS calm
    FROM ({load_sql("window_metrics")}) WHERE isfinite(a + b + c + d)
"""


def align_with_behaviour_features(
    result_df, data_dir: str
) -> tuple[pd.DataFrame, np.ndarray]:
    """Join a per-window result to the reference windows; return the rows and their four features."""
    result_pdf = result_df.withColumn(
        "window_ms", unix_millis("window_start")
    ).toPandas()
    windows_pdf = run_sql(BEHAVIOUR_SQL, data_dir).to_pandas()
    joined_pdf = result_pdf.merge(windows_pdf, on=["flight_id", "window_ms"])
    assert len(joined_pdf) == len(result_pdf) == len(windows_pdf)
    return joined_pdf, joined_pdf[list("abcd")].to_numpy()


def assert_good_clustering(features: np.ndarray, labels: np.ndarray) -> None:
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert np.all(
        np.diff([points[labels == state, 0].mean() for state in range(4)]) > 0
    )
    distances = squared_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    best_cost = min(reference_k_means_cost(points, seed) for seed in range(10))
    assert distances[np.arange(labels.size), labels].sum() <= 1.5 * best_cost


def test_flight_state_clustering_cost_is_close_to_reference_k_means(
    spark, large_or_odd
):
    result_pdf, features = align_with_behaviour_features(
        states.run_flight_states(spark, large_or_odd), large_or_odd
    )
    assert_good_clustering(features, result_pdf["state"].to_numpy())


def test_four_close_points_among_many_rows_get_four_clusters(spark):
    points_df = spark.range(100_001).selectExpr("id % 2 * 100D + id % 4 / 1000 AS x")
    labelled_df = fit_clusters(points_df, ["x"], 4).transform(points_df)
    assert [
        cluster for _, cluster in values(labelled_df.select("x", "cluster").distinct())
    ] == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "levels", [[0.1], [0.1, 0.5], [0.1] * 300 + [0.2, 0.3, 0.9]], ids=len
)
def test_few_distinct_windows_get_separate_states_reproduced_by_saved_model(
    spark, lake, levels
):
    rows = [
        sample(T0 + 100 * index, emi_noise=level) for index, level in enumerate(levels)
    ]
    windows_df = states.behaviour_windows(make_telemetry_df(spark, rows))
    expected = [
        (100 * i, sorted(set(levels)).index(level)) for i, level in enumerate(levels)
    ]
    assert (
        values(states.flight_states(windows_df, lake), "window_start", "state")
        == expected
    )
    relabelled_df = load_model(lake, states.MODEL).transform(windows_df)
    assert values(relabelled_df, "window_start", "cluster") == expected


def test_anomaly_distance_is_mahalanobis_distance_from_normal_windows(
    spark, large_or_odd
):
    distances_df = states.run_unusual_windows(spark, large_or_odd)
    result_pdf, features = align_with_behaviour_features(distances_df, large_or_odd)
    assert result_pdf["normal"].equals(result_pdf["calm"])
    centred = features - features[result_pdf["calm"]].mean(axis=0)
    inv_cov = np.linalg.inv(np.cov(features[result_pdf["calm"]].T, bias=True))
    assert np.allclose(
        result_pdf["distance"], np.sqrt((centred @ inv_cov * centred).sum(axis=1))
    )


@pytest.mark.parametrize(
    ("rows", "emi"),
    [(9, 0.5), (10, 0.5), (10, -1e300)],
    ids=["no normal window", "pitch mirrors roll", "garbled readings"],
)
def test_distance_is_null_when_covariance_is_not_invertible(spark, rows, emi):
    rng, samples = random.Random(1), []
    for start in range(T0, T0 + 2000, 100):
        angles = [0.0, rng.random()]
        noise = {"gx": [0.0, rng.random()], "emi_noise": rng.random() * emi}
        samples += window(start, rows, roll=angles, pitch=angles, **noise)
    distances_df = states.score_window_anomalies(
        states.behaviour_windows(make_telemetry_df(spark, samples))
    )
    assert values(distances_df, "distance") == [(None,)] * 20


@pytest.mark.parametrize("limit", [MAX_GROUP_ROWS, 60], ids=["in one task", "spread"])
def test_robust_regression_minimizes_huber_loss(spark, odd_dataset, limit):
    features_df = run_window_features(spark, odd_dataset).fillna("none", "flight_id")
    flight_groups = (
        features_df.toPandas()
        .query("abs(emi_avg + roll_jitter) < inf")
        .groupby("flight_id")
    )
    eligible_pdf = flight_groups.filter(
        lambda group: len(group) >= 20 and np.ptp(group["emi_avg"]) > 0.01
    )

    fits = sensitivity.robust_emi_slope(run_window_features(spark, odd_dataset), limit)
    fits = values(fits.fillna("none", "flight_id"))
    assert len(fits) > 5
    for fit, (flight_id, group) in zip(
        fits, eligible_pdf.groupby("flight_id"), strict=True
    ):
        x = group["emi_avg"].to_numpy()
        y = group["roll_jitter"].to_numpy()
        assert fit[:2] == (flight_id, len(group))
        assert fit[4] == pytest.approx(huber_loss(x, y, *fit[2:4]))
        assert fit[4] <= 1.0001 * min_huber_loss(x, y)


def test_instability_is_predicted_for_every_held_out_example(spark, odd_dataset):
    expected_sql = f"""
        WITH w AS ({load_sql("window_metrics")})
        SELECT w.flight_id, w.window_start, later.perf_anomaly IS TRUE AS label
        FROM w JOIN w later ON later.flight_id = w.flight_id AND later.window_ms = w.window_ms + 200
        WHERE w.window_start >= '2025-03-08'
    """
    predictions_df = instability.run_predict_instability(spark, odd_dataset)
    assert_same_rows(
        predictions_df.drop("probability"), run_sql(expected_sql, odd_dataset)
    )
    assert predictions_df.toPandas()["probability"].between(0, 1).all()


@pytest.mark.parametrize(
    ("name", "per_label", "area"), [("sf0.01", 40, 0.7), ("sf0.1", 400, 0.8)]
)
def test_instability_model_meets_auc_threshold_on_held_out_days(
    spark, name, per_label, area
):
    predictions_pdf = instability.run_predict_instability(
        spark, dataset_path(name)
    ).toPandas()
    assert predictions_pdf["label"].value_counts().min() >= per_label
    assert (
        area_under_curve(predictions_pdf["label"], predictions_pdf["probability"])
        >= area
    )


def test_instability_features_do_not_leak_future_data(spark):
    def build_features(future_samples: list[dict]):
        past_samples = window(rows=50, roll=[0.0, 1.0, 3.0], emi_noise=[0.2, 0.4, 0.1])
        examples_df = instability.instability_examples(
            make_telemetry_df(spark, past_samples + future_samples)
        )
        return examples_df.where(unix_millis("window_start") < T0 + 500).drop("label")

    unstable_samples = window(
        T0 + 500, 50, roll=[0.0, 50.0], gx=[0.0, 900.0], emi_noise=1.0
    )
    assert_same_rows(build_features(unstable_samples), build_features([]))


def test_every_held_out_flight_gets_a_risk_score(spark, odd_dataset):
    expected_sql = f"""
        SELECT flight_id, fault_found FROM ({load_sql("current_log_entries")})
        WHERE logged_ts >= '2025-03-08 00:00:00+00'
          AND flight_id IN (SELECT flight_id FROM telemetry)
    """
    predictions_df = maintenance.run_predict_maintenance(spark, odd_dataset)
    assert_same_rows(predictions_df.drop("risk"), run_sql(expected_sql, odd_dataset))
    risks = predictions_df.toPandas()["risk"]
    assert len(risks) and risks.between(0, 1).all()


def test_maintenance_model_meets_auc_threshold_on_held_out_flights(spark):
    predictions_pdf = (
        maintenance.run_predict_maintenance(spark, dataset_path("sf0.1"))
        .dropna()
        .toPandas()
    )
    assert predictions_pdf["fault_found"].value_counts().min() >= 25
    assert (
        area_under_curve(predictions_pdf["fault_found"], predictions_pdf["risk"]) >= 0.8
    )


@pytest.mark.parametrize(("labels", "rate"), [([], 1 / 2), ([True] * 3, 4 / 5)])
def test_latest_saved_model_predicts_base_rate_when_a_class_is_missing(
    spark, lake, labels, rate
):
    for train_labels in ([False], labels):
        train_df = spark.createDataFrame(
            [(1.0, label) for label in train_labels], "x double, y boolean"
        )
        save_model(fit_classifier(train_df, ["x"], "y", penalty=0.1), lake, "model")
    assert values(
        load_model(lake, "model").transform(spark.range(1)), "probability"
    ) == [(rate,)]


def make_banked_turn_sample(
    time_ms: int, roll_error: float = 0.0, **overrides: float
) -> dict:
    """What perfect sensors read in a steady turn through north, banked by 20 degrees."""
    yaw_rate = 15.0
    yaw = (330 + 15 * time_ms / 1000) % 360
    sin = math.sin(math.radians(20))
    cos = math.cos(math.radians(20))
    mag_forward = 20 * math.cos(math.radians(yaw))
    mag_right = -20 * math.sin(math.radians(yaw))
    mag_down = 45
    readings = dict(ay=9.81 * sin, az=9.81 * cos, gy=yaw_rate * sin, gz=yaw_rate * cos)
    readings |= dict(
        mx=mag_forward,
        my=mag_right * cos + mag_down * sin,
        mz=mag_down * cos - mag_right * sin,
    )
    return sample(T0 + time_ms, roll=20 + roll_error, yaw=yaw, **readings | overrides)


def test_fused_attitude_stays_accurate_when_onboard_attitude_drifts(spark):
    samples = [make_banked_turn_sample(ms) for ms in range(0, 14_000, 20)]
    samples += [
        make_banked_turn_sample(ms, 25.0, emi_noise=0.9)
        for ms in range(14_000, 15_000, 20)
    ]
    samples[300:302] = [
        make_banked_turn_sample(6000, gx=2000.0),
        make_banked_turn_sample(6020, az=math.nan),
    ]
    fused_pdf = (
        attitude.fuse_attitude(make_telemetry_df(spark, samples))
        .orderBy("window_start")
        .toPandas()
    )

    assert np.allclose(
        fused_pdf[["fused_roll", "fused_pitch", "yaw_drift"]], [20, 0, 0], atol=1e-6
    )
    assert np.allclose(fused_pdf["fused_yaw"], [row["yaw"] for row in samples[4::5]])
    assert np.allclose(fused_pdf["roll_drift"], [0] * 140 + [25] * 10, atol=1e-6)
    assert list(fused_pdf["under_emi"]) == [False] * 140 + [True] * 10


@pytest.mark.parametrize(("own_roll", "offset"), [(50.0, 30.0), (None, math.nan)])
def test_fused_roll_is_independent_of_onboard_roll(spark, own_roll, offset):
    samples = [
        make_banked_turn_sample(ms) | {"roll": own_roll} for ms in range(0, 4000, 20)
    ]
    fused_pdf = attitude.fuse_attitude(make_telemetry_df(spark, samples)).toPandas()
    assert np.allclose(fused_pdf["fused_roll"], 20)
    assert np.allclose(
        fused_pdf[["roll_drift", "roll_offset"]].astype(float), offset, equal_nan=True
    )
    assert (
        set(fused_pdf["drifting"]) == {own_roll is not None}
        and not fused_pdf["under_emi"].any()
    )


def test_fusion_corrects_gyro_scale_and_tolerates_magnetic_disturbance(spark):
    samples = [make_banked_turn_sample(ms) for ms in range(50_000, 74_000, 20)]
    for row in samples:
        row |= {"gy": row["gy"] / 2, "gz": row["gz"] / 2}
    for row in samples[450:550]:
        row |= {"mx": row["mx"] + 30, "emi_noise": 0.9}
    fused_pdf = attitude.fuse_attitude(make_telemetry_df(spark, samples)).toPandas()
    assert fused_pdf["roll_error"].max() < 1e-6 and fused_pdf["yaw_error"].max() < 0.5


def test_fused_attitude_matches_onboard_in_trial_flights_except_under_emi(spark):
    trials_df = read_table(spark, dataset_path("sf0.1"), "trial_telemetry")
    fused_pdf = attitude.fuse_attitude(trials_df).toPandas()
    low_emi_pdf, high_emi_pdf = (
        group for _, group in fused_pdf.groupby(fused_pdf["emi_max"] > 0.8)
    )
    assert (low_emi_pdf[["roll_error", "pitch_error", "yaw_error"]].median() < 1).all()
    assert (
        low_emi_pdf["drifting"].mean() < 0.1 and high_emi_pdf["drifting"].mean() > 0.5
    )


def test_onboard_attitude_drifts_mostly_under_emi(spark):
    fused_pdf = attitude.run_fuse_attitude(spark, dataset_path("sf0.1")).toPandas()
    low_emi_drift_share, high_emi_drift_share = fused_pdf.groupby(
        fused_pdf["emi_max"] > 0.8
    )["drifting"].mean()
    assert low_emi_drift_share < 0.1 and high_emi_drift_share > 5 * low_emi_drift_share


def test_fusion_reports_every_window_and_no_invalid_angle(spark, odd_dataset):
    fused_df = attitude.run_fuse_attitude(spark, odd_dataset)
    windows_df = run_window_features(spark, odd_dataset).dropna(subset="flight_id")
    assert_same_rows(fused_df.select(*WINDOW_KEY), windows_df.select(*WINDOW_KEY))
    assert fused_df.where(
        "abs(fused_roll) > 180 OR fused_yaw NOT BETWEEN 0 AND 360"
    ).isEmpty()


def test_signatures_distinguish_two_synthetic_emi_sources(spark, lake):
    # A mast causes a brief RSSI drop. A power line causes a longer magnetic disturbance.
    sources = {
        "mast": {"rows": 20, "emi_noise": 0.85, "rssi": -30.0},
        "power line": {"rows": 150, "emi_noise": 0.95, "mx": [30.0, 34.0]},
    }
    samples = [sample(T0, flight_id="not logged", emi_noise=0.85, rssi=None)]
    log_entries = []
    for index, site in enumerate([*sources] * 3):
        start = T0 + index * DAY_MS
        flight_id = f"F{index}"
        samples += window(start, 30, flight_id)
        samples += window(start + 300, flight_id=flight_id, **sources[site])
        log_entries.append((index, flight_id, site if index else site.upper()))
    flight_log_df = spark.createDataFrame(
        log_entries, "entry_id long, flight_id string, site string"
    )
    episodes_df = signatures.compute_episode_features(make_telemetry_df(spark, samples))
    signatures_df = signatures.interference_signatures(
        episodes_df, flight_log_df, lake, signatures=2
    )
    assert values(
        signatures_df, "site", "signature", "recurring", "rssi_change", "field_change"
    ) == [
        (None, 0, False, None, None),
        ("mast", 0, True, -30.0, 0.0),
        ("power line", 1, True, 0.0, 32.0),
    ]


def test_every_episode_gets_a_signature(spark, odd_dataset):
    episode_count = signatures.compute_episode_features(
        read_telemetry(spark, odd_dataset)
    ).count()
    signatures_pdf = signatures.run_interference_signatures(
        spark, odd_dataset
    ).toPandas()
    assert signatures_pdf["episodes"].sum() == episode_count > 0
    assert np.allclose(
        signatures_pdf.groupby("site", dropna=False)["site_share"].sum(), 1
    )
