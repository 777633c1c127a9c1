import os
from pathlib import Path

import pytest

from tests.rough_archive import write_fuzzed_archive
from tidehouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            # Generated code is too short-lived in tests to benefit from the optimising JIT (C2).
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            # Keep small test datasets spread across multiple tasks, as large datasets would be.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shop_archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_archive(tmp_path_factory) -> str:
    return write_fuzzed_archive(tmp_path_factory.mktemp("rough"))


@pytest.fixture(params=["shop_archive", "rough_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)
