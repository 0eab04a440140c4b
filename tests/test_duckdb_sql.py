"""Every analysis that has DuckDB SQL beside it agrees with DuckDB running that SQL.

Runs at sf0.01 and on the ``odd`` tables (nulls, repeated rows, repeated keys, text variants).
"""

import pytest

from tests.oracle import assert_matches_sql
from tillroll import jobs
from tillroll.plans import (
    pizza_checks,
    retail_checks,
    retail_extremes,
    retail_large,
    retail_ratios,
    retail_summaries,
    retail_trends,
)

MODULES = [
    retail_checks,
    retail_summaries,
    retail_ratios,
    retail_extremes,
    retail_trends,
    retail_large,
    pizza_checks,
]


def duckdb_cases():
    cases = []
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                cases.append(pytest.param(getattr(jobs, name), getattr(module, attr), id=name))
    return cases


CASES = duckdb_cases()


def test_every_duckdb_sql_has_a_job():
    assert len(CASES) >= 60


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_duckdb_sql_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_duckdb_sql_odd(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)
