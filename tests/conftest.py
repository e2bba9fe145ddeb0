import os

import pytest
from pyspark.sql import SparkSession

from shoplake import schemas
from tests_support import GOLDEN_CUSTOMERS, GOLDEN_ITEMS, GOLDEN_ORDERS, GOLDEN_RETURNS, clean_all



@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    """The smallest scale of the shared test tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{os.environ['TEST_DATA_DIR']}/odd"


@pytest.fixture(scope="session")
def golden_raw(spark):
    return {
        "orders": spark.createDataFrame(GOLDEN_ORDERS, schemas.ORDERS),
        "order_items": spark.createDataFrame(GOLDEN_ITEMS, schemas.ORDER_ITEMS),
        "customers": spark.createDataFrame(GOLDEN_CUSTOMERS, schemas.CUSTOMERS),
        "returns": spark.createDataFrame(GOLDEN_RETURNS, schemas.RETURNS),
    }


@pytest.fixture(scope="session")
def golden(golden_raw):
    """The golden shop cleaned and enriched."""
    return clean_all(golden_raw)
