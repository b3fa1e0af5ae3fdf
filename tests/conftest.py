"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starmart.plans.loader import Loader
from starmart.session import build_session
from starmart.sources.tables import Sources
from starmart.storage.scratch import get_application_folder
from starmart.storage.warehouse import Warehouse
from tests.shops import SMALL_SHOP, generate_edge_case_tables, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    get_application_folder(session).discard()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case extracts with many invalid rows, ties and extreme values."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def awkward_warehouse(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    """Return a warehouse loaded from the edge-case extracts, for read-only tests."""
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("warehouse")))
    Loader(Sources.from_files(spark, awkward_dir), warehouse).load_all()
    return warehouse


@pytest.fixture(scope="session")
def spread(spark):
    """Return a session with partition coalescing and auto-broadcast off, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shop(tmp_path_factory):
    """Return a factory that writes minimal extracts, with table overrides, to a new directory."""
    return lambda **overrides: write_extracts(
        tmp_path_factory.mktemp("shop"), SMALL_SHOP | overrides
    )


@pytest.fixture(scope="session")
def sample_warehouse(spark, data_dir, tmp_path_factory) -> str:
    """Return the location of a warehouse loaded from the ``sf0.01`` sample extracts."""
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("warehouse")))
    Loader(Sources.from_files(spark, str(data_dir / "sf0.01")), warehouse).load_all()
    return warehouse.location
