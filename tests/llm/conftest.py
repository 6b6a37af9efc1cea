import pytest

from slatehouse.llm.joins import BROADCAST_BYTES_SETTING
from slatehouse.session import temporary_settings


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate a corpus whose results are too large to broadcast."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield
