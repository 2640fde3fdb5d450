"""Every job that has a SQL statement beside it must return the same rows."""

import pytest

from cartwise.plans import audit, browsing, cleaning, evaluation, features, live, profiling, timeseries
from conftest import assert_same_rows, data_dir, duck

MODULES = [audit, browsing, cleaning, evaluation, features, live, profiling, timeseries]


def _cases():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_") and attr != "SCORED_SQL":
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    out.append((f"{mod.__name__.split('.')[-1]}.{job.__name__}", job, getattr(mod, attr)))
    return out


CASES = _cases()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    folder = data_dir(sf)
    assert_same_rows(job(spark, folder), duck(sql, folder), rel=1e-7)
