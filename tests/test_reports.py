"""Test reports on synthetic signals with known expected results."""

import math
from datetime import UTC, datetime

import pytest

from skysift.functions.time import DAY_MS
from skysift.operators.features import window_features
from skysift.operators.quality import score_windows
from skysift.operators.timeline import SLICE_MS
from skysift.reports import fleet, incidents, link, motion, scores, sensors
from tests.samples import T0, make_telemetry_df, sample, values, window

SLICE_BOUNDARY_MS = T0 + SLICE_MS


def test_heading_jitter_uses_shortest_angular_distance(spark):
    yaw_by_flight = {
        "steady": [90.0, 100.0],
        "through north": [359.0, 1.0],
        "opposite": [10.0, 190.0],
        "spinning": [100.0, 200.0, 360.0],
        "unwrapped": [-1.0, 721.0],
    }
    samples = [
        row
        for flight_id, yaw in yaw_by_flight.items()
        for row in window(T0, len(yaw), flight_id, yaw=yaw)
    ]
    jitter_df = sensors.heading_jitter(make_telemetry_df(spark, samples))
    assert values(jitter_df, "flight_id", "heading_jitter", "false_alarm") == [
        ("opposite", 90.0, False),
        ("spinning", pytest.approx(100 * math.sqrt(2 / 3)), False),
        ("steady", 5.0, False),
        ("through north", 1.0, True),
        ("unwrapped", 1.0, True),
    ]


def test_stuck_sensor_run_spans_null_readings_but_not_time_gaps(spark):
    low_rate = [
        sample(SLICE_BOUNDARY_MS - 70_000 + 1000 * step, ax=2.0) for step in range(80)
    ]
    with_nulls = window(SLICE_BOUNDARY_MS + 10_001, 40, ax=[2.0, None])
    too_short = window(SLICE_BOUNDARY_MS + DAY_MS, 19, ax=3.0) * 2
    stuck_df = sensors.detect_stuck_sensors(
        make_telemetry_df(spark, low_rate + with_nulls + too_short), ["ax"]
    )
    assert values(stuck_df, "first_ms", "points") == [
        (SLICE_BOUNDARY_MS - 70_000, 80),
        (SLICE_BOUNDARY_MS + 10_001, 20),
    ]


def test_spike_detection_uses_neighbours_across_window_boundary(spark):
    samples = window(SLICE_BOUNDARY_MS - 100, 12, gx=[10.0] * 10 + [2000.0, 10.0])
    despiked_df = sensors.despike_gyro(make_telemetry_df(spark, samples))
    assert values(despiked_df, "points", "glitches", "gx_std_clean", "rescued") == [
        (2, 1, 0.0, True),
        (10, 0, 0.0, False),
    ]


def test_resampling_interpolates_only_short_gaps_and_wraps_yaw(spark):
    points = [(-15, 0.0, 350.0), (5, 4.0, 30.0), (106, 9.0, 0.0), (110, 1.0, 0.0)]
    samples = [
        sample(SLICE_BOUNDARY_MS + ms, roll=roll, yaw=yaw) for ms, roll, yaw in points
    ]
    resampled_df = motion.resample_attitude(make_telemetry_df(spark, samples))
    assert values(resampled_df, "grid_ms", "roll", "yaw", "interpolated") == [
        (SLICE_BOUNDARY_MS - 10, 1.0, 0.0, True),
        (SLICE_BOUNDARY_MS, 3.0, 20.0, True),
        (SLICE_BOUNDARY_MS + 110, 1.0, 0.0, False),
    ]


def test_vibration_peak_is_detected_despite_missing_samples(spark):
    offsets_ms = [ms for ms in range(0, 1000, 5) if ms % 85]
    vibrating_samples = [
        sample(T0 + ms, az=9.8 + 2 * math.sin(math.tau * 23 * ms / 1000))
        for ms in offsets_ms
    ]
    constant_samples = [sample(T0 + 1000 + ms, az=9.8) for ms in offsets_ms]
    peaks_df = motion.compute_vibration_spectrum(
        make_telemetry_df(spark, vibrating_samples + constant_samples)
    )
    assert values(peaks_df, "peak_hz", "peak_amplitude") == [
        (23, pytest.approx(2, rel=0.05))
    ]


def test_command_response_lag_matches_injected_delay(spark):
    commands = [math.sin(step * step) for step in range(300)]
    samples = window(
        SLICE_BOUNDARY_MS - 1500, 300, cmd_elev=commands, gy=[0.0] * 12 + commands
    )
    lags_df = motion.compute_command_response_lag(make_telemetry_df(spark, samples))
    assert values(lags_df, "axis", "lag_ms", "corr") == [
        ("pitch", 120, pytest.approx(1))
    ]


def test_packet_loss_excludes_duplicates_and_sequence_resets(spark):
    samples = [sample(T0 + index, seq) for index, seq in enumerate([1, 2, 2, 6, 0, 2])]
    assert values(link.compute_packet_loss(make_telemetry_df(spark, samples))) == [
        ("A", 6, 1, 1, 2, 4, 3, 4 / 9)
    ]


def test_link_reports_tolerate_corrupt_sequence_numbers_and_rssi(spark):
    rows = [sample(T0 + index, index % 2 * 2**62, rssi=-1e300) for index in range(6)]
    assert values(
        link.compute_packet_loss(make_telemetry_df(spark, rows)), "loss_events", "lost"
    ) == [(3, None)]
    assert values(
        link.compute_loss_by_signal(make_telemetry_df(spark, rows)),
        "rssi_band",
        "losses",
    ) == [(None, 3)]


def test_clock_offset_is_classified_by_typical_and_minimum_delay(spark):
    delays = {
        "ahead": [-5000, -2001, 0],
        "behind": [2001, 9000],
        "ok": [-9000, 10, 2011],
    }
    samples = [
        sample(T0, 0, flight_id, delay)
        for flight_id in delays
        for delay in delays[flight_id]
    ]
    offsets_df = link.compute_clock_offsets(make_telemetry_df(spark, samples))
    assert values(offsets_df, "flight_id", "clock", "stragglers") == [
        (status, status, 1) for status in delays
    ]


def test_strict_score_penalizes_dropouts_but_not_pauses(spark):
    window_starts = [
        SLICE_BOUNDARY_MS - 100,
        SLICE_BOUNDARY_MS + 10_000,
        SLICE_BOUNDARY_MS + 20_200,
    ]
    scored_df = score_windows(
        make_telemetry_df(
            spark, [row for start in window_starts for row in window(start)]
        )
    )
    rescored_df = scores.compute_dropout_aware_quality(scored_df)
    assert values(rescored_df) == [("A", 3, 1, 100, 10_000, 100, 300 / 103)]


def test_multi_window_incident_is_extracted_once_around_its_start(spark):
    incident_samples = window(
        SLICE_BOUNDARY_MS - 100, 30, emi_noise=0.9, roll=[0.0, 9.0]
    )
    samples_df = make_telemetry_df(
        spark,
        window(SLICE_BOUNDARY_MS - 2100, 200)
        + incident_samples
        + window(SLICE_BOUNDARY_MS + 200, 200),
    )
    starts_df = incidents.find_incident_starts(window_features(samples_df))
    offsets = values(incidents.incident_extracts(samples_df, starts_df), "offset_ms")
    assert offsets == [(ms,) for ms in range(-1000, 1000, 10)]


def test_calibration_takes_effect_mid_window(spark):
    flight_log_df = spark.createDataFrame(
        [("A", 1, 5), ("A", 2, 7)], ["flight_id", "entry_id", "aircraft_id"]
    )
    valid_from = datetime.fromtimestamp((T0 + 50) / 1000, UTC)
    calibrations_df = spark.createDataFrame(
        [
            (1, 7, valid_from, 9.0, 9.0),
            (2, 7, valid_from, 2.0, None),
            (3, 5, valid_from, 9.0, 9.0),
        ],
        ["calibration_id", "aircraft_id", "valid_from", "gain", "bias"],
    )
    samples_df = make_telemetry_df(spark, window(emi_noise=[0.75] * 5 + [0.5] * 5))
    assert values(
        fleet.compute_calibrated_emi(samples_df, flight_log_df, calibrations_df)
    ) == [("A", 10, 5, 0.75, 1, 0, 1)]
