import uuid
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from skysift.session import build_session
from skysift.storage.lake import Lake
from tests.compare import dataset_path
from tests.odd_dataset import write_edge_case_dataset
from tests.samples import Inbox

# Every example runs a Spark job, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Hour and day boundaries must be UTC in any session time zone, so test in UTC+05:45.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Some tests lose shuffle output far more often than the default retry limit allows.
            "spark.stage.maxConsecutiveAttempts": "50",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def database() -> str:
    return f"flight_{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["large", "odd"])
def large_or_odd(request, odd_dataset) -> str:
    return odd_dataset if request.param == "odd" else dataset_path("sf0.1")
