import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, Row, SparkSession

from tests import odd_data
from tests.support import get_executed_plan, settings, write_data_folder

# Nothing counts as small and no partitions are merged, as with large inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_RECORDED_QUERY = "tests.recordedQuery"
_get_case_key = itemgetter("query", "data", "session")


class QueryRun(NamedTuple):
    data_dir: str
    columns: list[str]
    rows: list[Row]
    plans: list[str]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "1000",
        # On tiny inputs the time goes into compiling and describing plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # No result may depend on the session's zone, so the tests run in an awkward one.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    yield session
    session.stop()


@pytest.fixture
def large_input_plans(spark):
    """Makes tiny tables take the salted, sliced and stored paths."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def plain_session(spark):
    """A session that the ``large_input_plans`` of another test don't affect."""
    return spark.newSession()


@pytest.fixture(scope="session")
def large_input_session(spark):
    session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def started_queries(request):
    """Starts the queries of a module's tests side by side; each keeps only one core busy.

    For large inputs, the plans of the result and of all tables written on the way are recorded.
    """
    plans = defaultdict(list)
    write = DataFrameWriter.parquet

    def record(rows):
        if name := rows.sparkSession.sparkContext.getLocalProperty(_RECORDED_QUERY):
            plans[name].append(get_executed_plan(rows))

    def record_and_write(writer, path):
        record(writer._df)
        write(writer, path)

    def run(query, data_dir, session):
        is_large = session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
        name = query.__name__ if is_large else None
        session.sparkContext.setLocalProperty(_RECORDED_QUERY, name)
        result = query(session, data_dir)
        record(result)
        return QueryRun(data_dir, result.columns, result.collect(), plans[name])

    tests = (test for test in request.session.items if test.module is request.module)
    cases = [
        _get_case_key(test.callspec.params)
        for test in tests
        if "outcome" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield {
            (query, *names): pool.submit(
                run, query, *map(request.getfixturevalue, names)
            )
            for query, *names in dict.fromkeys(cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_queries, query, data, session):
    """The future run of ``query``. The parameters ``data`` and ``session`` name fixtures."""
    return started_queries[query, data, session]


@pytest.fixture(params=["small_input", "large_input"])
def either_plan(request):
    if request.param == "large_input":
        request.getfixturevalue("large_input_plans")


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    return odd_data.tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "root")
