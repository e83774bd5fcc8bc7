from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from marketvane import Store, build_session, configure
from marketvane.operators.lookup import MAX_BROADCAST_BYTES
from marketvane.operators.series import MIN_BLOCK_ROWS
from marketvane.plans.catalog import discover_plans
from marketvane.streaming.replay import MIN_DELIVERIES
from tests.awkward_market import generate_edge_case_tables, write_tables
from tests.rows import sample_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-data code paths: series splitting and no broadcast joins."""
    session = configure(spark.newSession())
    session.conf.set(MIN_BLOCK_ROWS, "1")
    session.conf.set(MAX_BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_DELIVERIES, "3")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


class DataDirs(dict):
    """Data directories by name. Tests that request the sample data are skipped if it is missing."""

    def __missing__(self, market: str) -> str:
        return sample_dir({"sample": "sf0.001"}[market])


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the data directory for each ``market`` that the plans are tested on."""
    return DataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="module")
def run_plan(request, spark, strained, data_dirs) -> Iterator:
    """Run a test module's plans concurrently, since one small plan leaves most cores idle."""

    def execute_plan(plan: str, market: str) -> pa.Table:
        session = strained if market == "awkward" else spark
        return discover_plans()[plan](session, data_dirs[market]).toArrow()

    pool = ThreadPoolExecutor(max_workers=min(6, os.cpu_count() or 1))
    submit_plan = cache(lambda plan, market: pool.submit(execute_plan, plan, market))
    for test in request.session.items:
        if test.module is request.module and "result" in test.fixturenames:
            submit_plan(test.callspec.params["plan"], test.callspec.params["market"])
    yield submit_plan
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(run_plan, plan: str, market: str) -> pa.Table:
    """Return the output of the test's ``plan`` for its ``market``."""
    return run_plan(plan, market).result()


@pytest.fixture
def data_dir(data_dirs: dict[str, str], market: str) -> str:
    return data_dirs[market]
