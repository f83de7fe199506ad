import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("valuelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # Only where the cluster names no shared folder, as on a laptop.
        folder = tempfile.mkdtemp(prefix="valuelens-tests-")
        session.stop()
        session = builder.config("spark.checkpoint.dir", folder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Each test run stores its tables under a fresh root.
    session.conf.set("valuelens.store.root", tempfile.mkdtemp(
        prefix="store-", dir=_local(session.conf.get("spark.checkpoint.dir"))))
    yield session
    session.stop()



def _local(path: str) -> str:
    path = path[len("file:"):] if path.startswith("file:") else path
    os.makedirs(path, exist_ok=True)
    return path
