import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from flawmap.distributed.broadcasts import MAX_BROADCAST_BYTES_SETTING
from flawmap.distributed.scans import MIN_SLICE_ROWS_SETTING
from flawmap.queries.catalog import QUERIES
from flawmap.session import build_session
from flawmap.storage.warehouse import Warehouse
from tests.support.archives import write_archive, write_edge_case_archive
from tests.support.results import dicts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A non-UTC session that forces large-scale code paths on tiny inputs by slicing groups and disabling broadcasts."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Anchorage")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def archives(spark, tmp_path_factory):
    """Map each test archive name to its directory."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "large": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
        "odd": write_edge_case_archive(tmp_path_factory.mktemp("odd")),
        "empty": write_archive(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def answer(request, spark, strained_spark, archives):
    """`answer(query, archive)` gives a query's rows.

    Small queries mostly wait for Spark to plan them, so those of all selected tests that have these two
    parameters run ahead on a few threads.
    """

    def run_query(query, archive):
        return dicts(
            QUERIES[query](
                strained_spark if archive == "odd" else spark, archives[archive]
            )
        )

    pool = ThreadPoolExecutor(max_workers=4)
    submit_query = cache(lambda query, archive: pool.submit(run_query, query, archive))
    for test in request.session.items:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if {"query", "archive"} <= parameters.keys():
            submit_query(parameters["query"], parameters["archive"])
    yield lambda query, archive: submit_query(query, archive).result()
    pool.shutdown(cancel_futures=True)
