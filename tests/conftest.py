import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgersift.gold.build import publish_mart
from ledgersift.metrics import consumer
from ledgersift.session import build_session
from ledgersift.settings import DEFAULTS, Settings
from ledgersift.silver.build import publish_layer, snapshot_for
from ledgersift.sources.feeds import FEEDS
from ledgersift.sources.views import deploy_views
from ledgersift.sources.warehouse import Warehouse
from tests.support.exports import Export
from tests.support.odd_rows import add_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small export with edge-case rows and files added to every table."""
    return add_edge_case_rows(Export.read(small_dir)).write(
        tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def export(small_dir: str) -> Export:
    """A copy of the small export that a test can modify."""
    return Export.read(small_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(warehouse: Warehouse) -> Settings:
    return Settings(output_dir=warehouse.root)


@pytest.fixture(scope="session")
def published(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    """The warehouse backing the ``silver`` and ``gold`` fixtures. Tests must treat it as read-only."""
    return Warehouse(spark, str(tmp_path_factory.mktemp("published")))


@pytest.fixture(scope="session")
def silver(
    spark: SparkSession, odd_dir: str, published: Warehouse
) -> dict[str, DataFrame]:
    return publish_layer(snapshot_for(spark, odd_dir, FEEDS), DEFAULTS, published)


@pytest.fixture(scope="session")
def gold(silver: dict[str, DataFrame], published: Warehouse) -> dict[str, DataFrame]:
    return publish_mart(silver, published)


@pytest.fixture
def mart_copy(
    gold: dict[str, DataFrame], published: Warehouse, tmp_path: Path
) -> Warehouse:
    """A copy of Silver and Gold, without raw feeds, that a test can safely corrupt."""
    return Warehouse(
        published.spark, str(shutil.copytree(published.root, tmp_path / "copy"))
    )


@pytest.fixture
def consumer_views(
    gold: dict[str, DataFrame], published: Warehouse, warehouse: Warehouse
) -> None:
    deploy_views(warehouse, consumer.build_view_definitions(published))
