"""Schema, column groups and keys for telemetry samples."""

from collections.abc import Sequence

from pyspark.sql.types import DoubleType, LongType, StringType, StructType

# Reading names as the aircraft sends them, in message order.
ACCELEROMETER = ("ax", "ay", "az")
GYROSCOPE = ("gx", "gy", "gz")
MAGNETOMETER = ("mx", "my", "mz")
ATTITUDE = ("roll", "pitch", "yaw")
COMMANDS = ("cmd_ail", "cmd_elev", "cmd_rud")
RADIO = ("rssi", "emi_noise")
READINGS = ACCELEROMETER + GYROSCOPE + MAGNETOMETER + ATTITUDE + COMMANDS + RADIO

# Sent by newer aircraft only.
AIR_DATA = ("altitude", "airspeed")

SAMPLE_FIELDS = ("timestamp", "seq", "flight_id", *READINGS)
SAMPLE_KEY = ("flight_id", "timestamp", "seq")
FLIGHT_KEY = ("flight_id",)
WINDOW_KEY = ("flight_id", "window_start")


def build_sample_schema(extra_readings: Sequence[str] = ()) -> StructType:
    """Build the sample schema: timestamp, sequence number, flight ID and readings.

    The timestamp is in epoch milliseconds. All fields are nullable.
    """
    schema = StructType().add("timestamp", LongType()).add("seq", LongType())
    schema.add("flight_id", StringType())
    for name in (*READINGS, *extra_readings):
        schema.add(name, DoubleType())
    return schema


SAMPLE_SCHEMA = build_sample_schema()
