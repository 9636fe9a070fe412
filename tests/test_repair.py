"""Repaired rule texts: examples, and the whole job against a plain Python version.

All misspelled texts here are made up for the tests.
"""

from __future__ import annotations

import re
import unicodedata

import pytest

from conftest import duck, normalised
from recurio.functions import vocab
from recurio.operators.repair import with_repaired_text
from recurio.operators.resolve import resolve_schedules
from recurio.plans import resolve_queries
from recurio.plans.calendar_queries import load_calendar


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def repaired(text: str) -> str:
    text = " ".join(unicodedata.normalize("NFKC", text).lower().split())
    for pattern, names, most in ((r"on ([a-z0-9_]+)", vocab.WEEKDAY_NAMES, 2),
                                 (r"effective [0-9]{2}-([^\W\d_]+)-[0-9]{2}", vocab.MONTH_ABBREVIATIONS, 1)):
        found = re.search(pattern, text)
        if found:
            near = sorted((edits(found[1], name), name) for name in names)
            if near[0][0] <= most and near[0][0] < near[1][0]:
                text = text[:found.start(1)] + near[0][1] + text[found.end(1):]
    return text


EXAMPLES = {
    "Occurs every 2 weeks on  WENSDAY effective 05-okt-25": "occurs every 2 weeks on wednesday effective 05-oct-25",
    "Occurs every day effective 05-sept-25 ": "occurs every day effective 05-sep-25",
    "every day effective 05-mai-25": "every day effective 05-mai-25",
    "every day effective ０５-Jun-25": "every day effective 05-jun-25",
    "on sunda on mondy": "on sunday on mondy",
    "on xunday": "on sunday",
    "": "",
}


def test_examples(spark):
    rows = spark.createDataFrame([(t,) for t in [*EXAMPLES, None]], "recurrence_text string")
    found = {r.recurrence_text: r.repaired_text for r in with_repaired_text(rows).collect()}
    assert found == {**EXAMPLES, None: None}
    assert {t: repaired(t) for t in EXAMPLES} == EXAMPLES


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_job_equals_resolving_repaired_texts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"SELECT rule_id FROM ({resolve_queries.RESOLVE_RECURRENCE_DATES_SQL}) WHERE derived_date IS NULL"
    undated = duck(data_dir).execute(f"SELECT rule_id, recurrence_text FROM schedule_rules WHERE recurrence_text IS NOT NULL AND rule_id IN ({sql})").fetchall()
    texts = spark.createDataFrame([(i, repaired(t)) for i, t in undated], "rule_id long, recurrence_text string")
    expected = (resolve_schedules(texts, load_calendar(spark, data_dir), keep=("rule_id", "recurrence_text"))
                .where("derived_date IS NOT NULL").drop("derived_date_text"))
    got = normalised(resolve_queries.repair_rule_texts(spark, data_dir).collect())
    assert got == normalised(expected.collect()) and got
