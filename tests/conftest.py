from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lendlake import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from full JIT optimisation.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        # Small inputs must still span several partitions and Arrow batches, as large ones do.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        # Results must not depend on the time zone, so use one with a DST transition on 2024-03-10.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture(scope="session")
def finished_cases() -> dict[Callable, dict[str, Future]]:
    return {}


@pytest.fixture
def side_by_side(request: pytest.FixtureRequest, finished_cases: dict) -> Callable:
    """Run `check` concurrently for every selected `name` of a test and return the current case's cached result.

    Small Spark jobs spend most of their time waiting for the scheduler, so this saves minutes.
    """

    def get_result(check: Callable[[str], object]) -> object:
        if request.function not in finished_cases:
            cases = [
                item.callspec.params
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                finished_cases[request.function] = {
                    case["name"]: pool.submit(check, case["name"]) for case in cases
                }
        return finished_cases[request.function][
            request.node.callspec.params["name"]
        ].result()

    return get_result
