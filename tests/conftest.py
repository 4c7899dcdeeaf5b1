"""Shared fixtures: one local Spark session, DuckDB over the test tables, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import tempfile

import duckdb
import pytest

from areamail.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """Folder of one test data set under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, extra_conf={
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="areamail-test-checkpoint-"),
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="areamail-test-warehouse-"),
    })
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view under its own name."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    if got != expected:
        only_got = [r for r in got if r not in expected][:5]
        only_exp = [r for r in expected if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected\n"
                             f"only in result: {only_got}\nonly expected: {only_exp}")


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """The DataFrame holds the same multiset of rows, and the same column names, as the SQL."""
    result = duck(folder).sql(sql)
    assert [c.lower() for c in result.columns] == df.columns
    assert_same_rows(rows_of(df), [tuple(_norm(v) for v in r) for r in result.fetchall()])


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
