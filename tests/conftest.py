import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TICK_TABLES = ("trade_ticks", "tick_messages", "landing_lines", "listed_symbols", "price_board", "feed_runs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ticklake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ticklake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.local.dir", f"{scratch}/local")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TICK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(df: pd.DataFrame, drop=()) -> pd.DataFrame:
    df = df.drop(columns=[c for c in drop if c in df.columns])
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda x: float(x) if hasattr(x, "as_tuple") else x)
    return df.sort_values(list(df.columns), kind="stable", na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, drop=()):
    a, b = normalise(actual, drop), normalise(expected, drop)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    for c in a.columns:
        x, y = a[c], b[c]
        same = (x.isna() & y.isna()) | (x == y)
        assert same.all(), f"column {c}: {(~same).sum()} rows differ, e.g. {x[~same].iloc[0]!r} vs {y[~same].iloc[0]!r}"
