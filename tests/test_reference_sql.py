"""Each DuckDB statement in ``arenaflow/plans/sql`` restates one job; both must return the same
rows on the sample tables and on the copy with nulls, repeats and broken documents."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from arenaflow import jobs
from arenaflow.plans.reference_sql import reference_sql

SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    expected = _rows(_duck(folder, SQL[name]))
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == expected
