"""Shared fixtures: a local Spark session, the test-data folders and DuckDB views of them.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from leaselens.session import build_session

RENTAL_TABLES = ["complexes", "listing_pages", "scrape_v1", "scrape_v2", "scrape_v3"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="leaselens-tests-")
    session = build_session(
        "local[4]", shuffle_partitions=4, app_name="leaselens-tests",
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="leaselens-run-")


def duckdb_over(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in RENTAL_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
