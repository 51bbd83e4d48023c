import glob
import os

import duckdb
import pytest

from placekit.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8, driver_memory="8g")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def duck(folder: str, sql: str):
    """Runs SQL in DuckDB with every table of the folder registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def norm_rows(pdf, columns):
    import math

    def norm(v):
        if v is None:
            return None
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if hasattr(v, "tolist"):
            v = v.tolist()
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if isinstance(v, bool):
            return v
        if isinstance(v, int):
            return float(v)
        return v

    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(norm(None if (not hasattr(x, "tolist") and not isinstance(x, list)
                                         and x is not None and x != x) else x) for x in rec))
    return sorted(out, key=repr)
