import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="settleflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("settleflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    return data_folder(request.param)


def read_pandas(folder: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].dt.tz_convert("UTC") if df[c].dt.tz is not None else df[c].dt.tz_localize("UTC")
    return df


def spark_rows(df) -> list[dict]:
    out = []
    for r in df.collect():
        d = r.asDict()
        for k, v in d.items():
            if hasattr(v, "tzinfo") and hasattr(v, "hour"):
                d[k] = pd.Timestamp(v).tz_localize("UTC") if v.tzinfo is None else pd.Timestamp(v)
        out.append(d)
    return out


def keyed(records, key):
    out = {}
    for r in records:
        k = tuple(r[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = r
    return out


def assert_same_rows(actual, expected, key, columns):
    a = keyed(actual, key)
    e = keyed(expected, key)
    assert set(a) == set(e), (sorted(set(a) - set(e))[:5], sorted(set(e) - set(a))[:5])
    for k in e:
        for c in columns:
            av, ev = a[k][c], e[k][c]
            if isinstance(ev, pd.Timestamp) or isinstance(av, pd.Timestamp):
                assert pd.Timestamp(av) == pd.Timestamp(ev), (k, c, av, ev)
            else:
                assert av == ev, (k, c, av, ev)
