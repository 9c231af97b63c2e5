"""Every report and job against its reference SQL, run in DuckDB on the same files.

Each job's reference SQL lives beside its code as ``<NAME>_SQL``.  The jobs
run on the smallest scale folder and on the odd-rows copy, which carries
NULL keys, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import duck_for
from rowcheck import diff_rows
from shelfwise.plans import jobs
from shelfwise.plans import promotion_checks as PC
from shelfwise.plans import promotions as P
from shelfwise.plans import quality as QC
from shelfwise.plans import runs as RUN
from shelfwise.plans import sales_metrics as M
from shelfwise.plans import sales_questions as Q
from shelfwise.plans import sales_reports as D
from shelfwise.plans import writes as W
from shelfwise.streaming import jobs as S

MODULES = [Q, D, M, QC, P, PC, W, RUN, S]


def _cases() -> list[tuple[str, str]]:
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    out.append((name, getattr(mod, attr)))
    return sorted(out)


CASES = _cases()


def test_cases_cover_the_reports():
    assert len(CASES) >= 75


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, odd_dir, folder, name, sql):
    root = small_dir if folder == "small" else odd_dir
    got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
    want = duck_for(root).sql(sql).fetchall()
    assert diff_rows(got, want) is None, diff_rows(got, want)
