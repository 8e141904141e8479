"""Brute-force reference implementations used to compute expected test results."""

from collections.abc import Iterable, Mapping
from operator import itemgetter

import numpy as np
import pandas as pd

from skysift.schema import SAMPLE_KEY
from skysift.streaming.alerts import Hysteresis
from tests.samples import T0, nulls_first


def reference_gaps(rows: Iterable[Mapping]) -> list[tuple]:
    """Compute each sample's key and sequence gap in a single pass over the sorted samples."""
    last_seq_by_flight, gaps = {}, []
    for flight_id, timestamp, seq in sorted(
        map(itemgetter(*SAMPLE_KEY), rows), key=nulls_first
    ):
        prev_seq = None
        if timestamp is not None:
            prev_seq, last_seq_by_flight[flight_id] = (
                last_seq_by_flight.get(flight_id),
                seq,
            )
        gaps.append(
            (
                flight_id,
                timestamp,
                seq,
                None if None in (seq, prev_seq) else seq - prev_seq,
            )
        )
    return sorted(gaps, key=nulls_first)


def reference_alerts(windows: list[tuple], hysteresis: Hysteresis) -> list[tuple]:
    """Compute alert transitions per flight from time-ordered ``(start, flight_id, is_poor)``."""
    states, transitions = {}, []
    for start, flight_id, is_poor in windows:
        is_open, streak = states.get(flight_id, (False, 0))
        streak = streak + 1 if is_poor != is_open else 0
        if streak == (hysteresis.clear_after if is_open else hysteresis.raise_after):
            is_open, streak = is_poor, 0
            transitions.append(
                (flight_id, start - T0, "raised" if is_poor else "cleared")
            )
        states[flight_id] = is_open, streak
    return sorted(transitions, key=nulls_first)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC, the probability that a random positive outscores a random negative."""
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_k_means_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    labels = None
    while not np.array_equal(labels, labels := distances.argmin(axis=1)):
        distances = squared_distances(points, labels)
    return distances.min(axis=1).sum()


def huber_loss(x: np.ndarray, y: np.ndarray, intercept, slope) -> np.ndarray:
    abs_error = np.abs(y - np.asarray(intercept)[..., None] - slope * x)
    return np.where(
        abs_error <= 0.5, abs_error**2 / 2, 0.5 * (abs_error - 0.25)
    ).mean(axis=-1)


def minimize_convex(loss_fn, low: float = -1e4, high: float = 1e4) -> float:
    """Find the minimum value of a convex function by iterative grid refinement."""
    for _ in range(14):
        grid = np.linspace(low, high, 11)
        losses = loss_fn(grid)
        low, high = grid[np.clip(np.argmin(losses) + np.array([-1, 1]), 0, 10)]
    return min(losses)


def min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    def minimize_over_intercept(slope: float) -> float:
        return minimize_convex(lambda intercepts: huber_loss(x, y, intercepts, slope))

    return minimize_convex(lambda slopes: list(map(minimize_over_intercept, slopes)))
