import pyarrow.parquet as pq
import pytest

from tests.helpers import setting


@pytest.fixture(scope="package")
def spark(spark):
    """Disable auto-broadcast so that joins without a broadcast hint shuffle, as they do at scale."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield spark


@pytest.fixture(scope="package")
def sample_rows(small_dir) -> list[tuple[int, str]]:
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]
