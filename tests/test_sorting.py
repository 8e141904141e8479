"""Test the compaction sort's shuffle output, storage format and preservation of values."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from skysift.session import session_settings
from tests.samples import values


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_table_compression_uses_session_codec_or_defaults_to_zstd(
    spark, lake, settings, codec
):
    with session_settings(spark, settings):
        lake.table("t").replace(spark.range(10).coalesce(1))
    (path,) = Path(lake.root).rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == codec
