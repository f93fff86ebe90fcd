from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import write_edge_case_forecast
from tests.support import NO_COALESCE_CONF, configured
from workhorizon.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs, so the optimising (C2) JIT compiler is not worth its cost.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, {key: value}))


@pytest.fixture
def partitions_apart(spark):
    with configured(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    """Run a test with broadcast joins, then with shuffle joins to simulate large lookup tables."""
    if request.param == "shuffled":
        request.getfixturevalue("partitions_apart")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def writes(monkeypatch):
    """Record the output path of every subsequent Parquet write."""
    paths = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return paths


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_forecast(folder)
    return str(folder)
