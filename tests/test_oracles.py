"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from murmur.oracles import ORACLE_SQL
from murmur.plans import feed_jobs, market_jobs, ops_jobs, post_jobs

TABLES = ("feed_messages", "fetched_posts", "price_ticks", "exchange_payloads", "service_ops", "training_history")
JOB_MODULES = (feed_jobs, post_jobs, market_jobs, ops_jobs)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return repr(tuple(round(v, 4) if isinstance(v, float) else v for v in row))


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=sort_key)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def ducks(data_root):
    cons = {}
    for folder in FOLDERS:
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            continue
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
        cons[folder] = (path, con)
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, ducks, folder, name):
    if folder not in ducks:
        pytest.skip(f"no {folder} tables")
    path, duck = ducks[folder]
    if job(name) is None:
        pytest.skip("a stream query; compared with its SQL by the stream tests")
    df = job(name)(spark, path)
    got = canon(tuple(r) for r in df.collect())
    rel = duck.sql(ORACLE_SQL[name])
    want = canon(rel.fetchall())
    assert list(df.columns) == list(rel.columns)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not all(same(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:3]
