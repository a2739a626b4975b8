import math
import os
import tempfile

import duckdb
import pytest

from lectern.session import build_session
from lectern.tables import CONSULTATION_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "lectern-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in CONSULTATION_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(base, name)}'")
    return con


def normalize(value):
    """Comparable form of a Spark or DuckDB value: rows and lists become tuples."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> list:
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(con, sql) -> list:
    return sorted((normalize(tuple(r)) for r in con.sql(sql).fetchall()), key=repr)


@pytest.fixture(scope="session")
def sf1() -> str:
    return f"{data_root()}/sf0.1"
