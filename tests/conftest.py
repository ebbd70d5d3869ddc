import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from metaferry.session import build_session, configured
from metaferry.sources.catalog import Catalog
from tests.support import CLUSTER_LIKE_CONF, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # The tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample exports `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def exports(spark, tmp_path):
    """Provide a function that adds export rows to the test's data directory and returns its path."""
    return lambda **rows_by_export: write_exports(tmp_path / "exports", rows_by_export)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def source(spark, tmp_path) -> Catalog:
    """Return an empty live catalog isolated from other tests."""
    return Catalog(
        spark, schema_prefix=f"old_{uuid.uuid4().hex[:8]}_", root=f"{tmp_path}/old"
    )


@pytest.fixture
def destination(spark, tmp_path) -> Catalog:
    return Catalog(
        spark, schema_prefix=f"new_{uuid.uuid4().hex[:8]}_", root=f"{tmp_path}/new"
    )
