from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from casemart.operators.enrichment import WordList
from casemart.plans.warehouse import Warehouse
from casemart.runtime import create_local_df
from casemart.session import build_session
from tests import odd_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Force large-scale query plans on small inputs: no auto-broadcast, no partition coalescing, small Arrow batches."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def folders(
    odd_folder: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    empty_folder = odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)
    return {"given": get_data_dir("sf0.01"), "odd": odd_folder, "empty": empty_folder}


@pytest.fixture(params=["given", "odd", "empty"])
def folder(request: pytest.FixtureRequest, folders: dict[str, str]) -> str:
    """Return the input directory, parametrized over the sample, edge-case and empty datasets."""
    return folders[request.param]


@pytest.fixture(scope="session")
def word_list(spark: SparkSession) -> WordList:
    return WordList(
        create_local_df(spark, odd_tables.LEXICON.items(), "term string, weight int")
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
