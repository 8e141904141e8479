"""Data quality rules and default topic and database names shared by all jobs."""

import math
from dataclasses import dataclass

TELEMETRY_TOPIC = "flight-telemetry"
DATABASE = "flight"


@dataclass(frozen=True)
class Rules:
    """Window durations, allowed lateness, thresholds and score weights."""

    # Samples are scored in short windows, then the scores are aggregated over longer windows.
    window_ms: int = 100
    lateness_ms: int = 2_000
    summary_ms: int = 600_000
    summary_lateness_ms: int = 900_000

    # Windowed streams drop samples whose event time exceeds their ingestion time by more than this.
    # Otherwise one aircraft with a fast clock advances the watermark, making all other flights late.
    max_lead_ms: float = math.inf

    # A good window has at least min_samples rows and stays below both caps.
    min_samples: int = 10
    gyro_noise_cap: float = 80.0
    emi_cap: float = 0.8

    # Points awarded for passing each of the three checks above.
    completeness_points: int = 40
    noise_points: int = 30
    emi_points: int = 30

    # Thresholds above which attitude jitter is an anomaly and interference is a spike.
    anomaly_jitter: float = 2.5
    spike_level: float = 0.8

    def __post_init__(self) -> None:
        if min(self.window_ms, self.summary_ms) <= 0:
            raise ValueError("window lengths must be positive")
        if min(self.lateness_ms, self.summary_lateness_ms, self.max_lead_ms) < 0:
            raise ValueError("allowances for lateness and lead cannot be negative")

    @property
    def full_score(self) -> int:
        """The score of a window that passes every quality check."""
        return self.completeness_points + self.noise_points + self.emi_points


RULES = Rules()
