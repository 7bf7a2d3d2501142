from __future__ import annotations

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import configured
from wakeline.session import BROADCAST_BYTES, MIN_SLICE_ROWS, build_session


@pytest.fixture(scope="session")
def spark():
    # Use a non-UTC time zone to expose any dependence on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tests", "local[*,3]", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset with ties, boundary values and malformed data."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def crowded(spark):
    """Force the large-table code paths on small inputs: split keys into slices and disable broadcast joins."""
    with configured(
        spark,
        {
            MIN_SLICE_ROWS: 5,
            BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture(params=["whole", "sliced"])
def any_size(request):
    """Run a test against both the small-table and the large-table code paths."""
    if request.param == "sliced":
        request.getfixturevalue("crowded")
