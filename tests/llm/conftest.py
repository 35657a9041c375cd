import pytest

from tablemill.llm.blocks import BLOCK_SIZE_SETTING
from tablemill.llm.packets import DIRECT_BITS_SETTING
from tablemill.session import changed_settings


@pytest.fixture(autouse=True)
def small_blocks(spark):
    """Split the small test corpora into multiple batches and blocks to simulate a large corpus."""
    conf = {
        BLOCK_SIZE_SETTING: "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        "spark.sql.shuffle.partitions": "4",
    }
    with changed_settings(spark, conf):
        yield


@pytest.fixture
def through_relays(spark):
    """Force the two-hop record routing used for corpora with a very large number of shards."""
    with changed_settings(spark, {DIRECT_BITS_SETTING: "1"}):
        yield
