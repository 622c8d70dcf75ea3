from __future__ import annotations

import os

import pytest

from pitwall.session import (
    DIRECT_FIELD,
    SERIAL_CLAIMS,
    SLICE_ROWS,
    SMALL_BYTES,
    build_session,
)
from tests import worlds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/New_York",
            # Checksum files would double the cost of the many tiny writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset, a realistic season of about 30,000 laps."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_world():
    return worlds.make_edge_case_dataset(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd_world, tmp_path_factory):
    return worlds.write(odd_world, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def club_dir(tmp_path_factory):
    return worlds.write(worlds.make_small_dataset(), tmp_path_factory.mktemp("club"))


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower the size thresholds so that small inputs use the plans for hot keys and large tables."""
    configure(
        {
            SMALL_BYTES.key: 0,
            SLICE_ROWS.key: 3,
            SERIAL_CLAIMS.key: 8,
            DIRECT_FIELD.key: 2,
        }
    )


@pytest.fixture(params=["plain", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
