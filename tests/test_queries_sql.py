"""Every job that has reference SQL gives the same rows as DuckDB, on sf0.01 and on the
small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from clickcast.plans import features, history, reports, rules, training
from tests.conftest import assert_same_rows, folder

MODULES = (rules, reports, features, training, history)


def _cases():
    cases = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name.isupper():
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    cases.append((module.__name__.rsplit(".", 1)[-1], name[: -len("_SQL")].lower(), job,
                                  getattr(module, name)))
    return cases


CASES = _cases()


def test_every_module_has_references():
    assert {c[0] for c in CASES} == {"rules", "reports", "features", "training", "history"}
    assert len(CASES) >= 35


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[f"{c[0]}.{c[1]}" for c in CASES])
def test_job_matches_reference(spark, case, scale):
    _, _, job, sql = case
    data = folder(scale)
    digits = 3 if case[1] == "single_field_logistic" else 6
    assert_same_rows(job(spark, data), sql, data, digits=digits)
