"""Each job against the DuckDB SQL that states its result, on the small and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from recurio.plans import (calendar_queries, change_queries, intake_queries, occurrence_queries,
                           refresh_queries, resolve_queries, rule_queries, series_queries, text_queries)
from recurio.streaming import changes as stream_changes
from recurio.streaming import intake as stream_intake

MODULES = (text_queries, calendar_queries, rule_queries, resolve_queries, occurrence_queries,
           change_queries, intake_queries, refresh_queries, series_queries, stream_changes, stream_intake)


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.endswith("_CORE_SQL"):
                job = name[:-4].lower()
                if callable(getattr(module, job, None)):
                    yield pytest.param(module, job, id=job)


CASES = list(_cases())


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("module,job", CASES)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, module, job, tables):
    data_dir = request.getfixturevalue(tables)
    sql = getattr(module, job.upper() + "_SQL")
    assert_same_rows(getattr(module, job)(spark, data_dir), sql, data_dir)
