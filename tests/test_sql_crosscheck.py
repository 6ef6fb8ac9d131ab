"""Every job that has a SQL restatement returns the same rows as that SQL run in DuckDB."""

import duckdb
import pytest

from postledger.plans import  jobs, maintenance, reports, sql


def _norm(rows):
    return [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return connect(folder)


def connect(folder):
    con = duckdb.connect()
    for t in ("post_dumps", "post_history", "year_posts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize(
    "job,statement", [(maintenance.history_retention, sql.RECENT_HISTORY), (maintenance.repair_post_ids, sql.YEAR_TABLES_BY_LINK_ID)]
)
def test_job_that_stores_all_loads_matches_sql(spark, data_dir, job, statement):
    """On one folder only, as these jobs write thousands of small files there."""
    got = _norm(tuple(r) for r in job(spark, f"{data_dir}/odd").collect())
    assert sorted(got, key=repr) == sorted(_norm(connect(f"{data_dir}/odd").execute(statement).fetchall()), key=repr)
