import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.brute_force import ReferenceTopicModel
from textinfer.plans.inputs import QueryInputs
from textinfer.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Speed up small jobs with C1-only JIT, small memory pages and larger code caches.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "500",
            # Dates and hours must be computed in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, small_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, small_dir, tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"), small_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> QueryInputs:
    return QueryInputs(spark, awkward_dir)


@pytest.fixture(scope="session")
def topic_model(awkward):
    return awkward.topic_model()


@pytest.fixture(scope="session")
def slow_model(small_dir) -> ReferenceTopicModel:
    return ReferenceTopicModel(small_dir, "topic_model/1")
