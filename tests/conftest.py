"""Fixtures that run the tests concurrently in one small, shared Spark application.

On tables this small, Spark's run time is dominated by single-threaded query planning. Tests that need only ``spark``,
``tmp_path`` and their parameters are therefore submitted to a thread pool up front, each with its own session, and
pytest reports them in the usual order. Set ``TEST_THREADS=1`` to run them sequentially.
"""

from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from plenaria import build_session
from plenaria.sources.files import Folder
from tests.support.stops import publish_unless_doomed

_SPARK_STARTUP_KEY = pytest.StashKey[Future]()

_SPARK_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.log.level": "ERROR",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.shuffle.partitions": "2",
    # Queries must not depend on the session time zone, so the tests use one with an unusual offset.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Codegen and AQE cost more than they save here. Disabling AQE also keeps rows spread across partitions.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session")
def application() -> Iterator[SparkSession]:
    session = build_session(_SPARK_SETTINGS)
    with patch.object(Folder, "publish", publish_unless_doomed):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def head_start(request, application, tmp_path_factory) -> Iterator[None]:
    num_threads = int(os.environ.get("TEST_THREADS", os.cpu_count()))
    pool = ThreadPoolExecutor(num_threads)
    fixture_factories = {
        "spark": application.newSession,
        "tmp_path": lambda: tmp_path_factory.mktemp("ahead"),
    }
    for item in request.session.items if num_threads > 1 else ():
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        required_fixtures = (
            inspect.signature(item.function).parameters.keys() - parameters.keys()
        )
        if (
            "spark" in required_fixtures
            and required_fixtures <= fixture_factories.keys()
        ):
            fixture_values = {
                name: fixture_factories[name]() for name in required_fixtures
            }
            item.stash[_SPARK_STARTUP_KEY] = pool.submit(
                item.function, **parameters, **fixture_values
            )
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def spark(application, head_start) -> SparkSession:
    return application.newSession()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _SPARK_STARTUP_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_SPARK_STARTUP_KEY].result()
    return True
