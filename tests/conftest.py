import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from stockyard.session import DEFAULT_CONF, ship_package


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    builder = (SparkSession.builder.master("local[4]").appName("stockyard-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-")
