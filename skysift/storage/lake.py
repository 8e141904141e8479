"""Directory layout of a deployment's data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from skysift.schema import WINDOW_KEY
from skysift.storage.scratch import new_scratch_path
from skysift.storage.tables import LiveTable, VersionedTable

BRONZE = "bronze"
SILVER = "silver"
QC_WINDOWED = "qc_windowed"
QC_SUMMARY = "qc_flight_summary"
FEATURES = "features"

GOLD_TABLES = (QC_WINDOWED, QC_SUMMARY, FEATURES)
LAYER_TABLES = (BRONZE, SILVER, *GOLD_TABLES)


@dataclass(frozen=True)
class Lake:
    """Tables, checkpoints and models under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Lake":
        """Return an empty lake in the cluster's shared storage, for a one-off run."""
        return cls(spark, new_scratch_path(spark, label))

    def live(self, name: str) -> LiveTable:
        """Return the named streaming table. Tables keyed by window can be repaired by upsert."""
        keys = WINDOW_KEY if name in (QC_WINDOWED, FEATURES) else ()
        return LiveTable(self.spark, f"{self.root}/live/{name}", keys)

    def table(self, name: str) -> VersionedTable:
        """Return the named versioned table, which batch jobs write to."""
        return VersionedTable(self.spark, f"{self.root}/tables/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes the named table."""
        return f"{self.root}/checkpoints/{name}"

    def model(self, name: str) -> str:
        """Return the path where a fitted model is saved."""
        return f"{self.root}/models/{name}"
