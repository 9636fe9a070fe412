"""Shared pieces of the DuckDB reference SQL that the queries are tested against.

The reference SQL states each query's result the plain way (series, range
joins, explicit CASE lists) so that it does not share the closed forms the
Spark jobs use.  DuckDB's regexes (RE2) also match ``\\d`` and ``\\w`` as ASCII.
"""

from __future__ import annotations

from recurio.functions import vocab


def case_position(expr: str, words: tuple[str, ...]) -> str:
    """SQL CASE giving the 1-based position of ``expr`` in ``words``, else NULL."""
    arms = " ".join(f"WHEN '{w}' THEN {i}" for i, w in enumerate(words, start=1))
    return f"(CASE {expr} {arms} END)"


def text_type_case(lt: str) -> str:
    arms = " ".join(f"WHEN regexp_matches({lt}, '{rx}') THEN '{label}'"
                    for rx, label in vocab.TEXT_PATTERNS)
    return f"(CASE {arms} ELSE 'unknown' END)"


def valid_date(y: str, m: str, d: str) -> str:
    return (f"(CASE WHEN {y} IS NOT NULL AND {m} IS NOT NULL AND {d} IS NOT NULL "
            f"THEN try_cast(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END)")


def parsed_cte(source: str = "schedule_rules", prefix: str = "") -> str:
    """CTEs ending in ``{prefix}parsed``: one row per rule of ``source`` with its text fields."""
    eff = "regexp_extract(lt, 'effective (\\d{2})-([a-z]{3})-(\\d{2})', %d)"
    return f"""
{prefix}parsed_base AS (
  SELECT r.*, lower(r.recurrence_text) AS lt FROM {source} r
), {prefix}parsed_parts AS (
  SELECT *,
    {text_type_case('lt')} AS pattern_type,
    try_cast(nullif(regexp_extract(lt, 'day (\\d+) of every', 1), '') AS INTEGER) AS day_num,
    try_cast(nullif({eff % 1}, '') AS INTEGER) AS eff_day,
    {case_position(f"nullif({eff % 2}, '')", vocab.MONTH_ABBREVIATIONS)} AS eff_month_num,
    try_cast(nullif({eff % 3}, '') AS INTEGER) + 2000 AS eff_year,
    regexp_extract(lt, 'on (\\w+)', 1) AS weekday_text
  FROM {prefix}parsed_base
), {prefix}parsed AS (
  SELECT *,
    {valid_date('eff_year', 'eff_month_num', 'eff_day')} AS effective_date,
    {case_position('weekday_text', vocab.WEEKDAY_NAMES)} AS target_dow
  FROM {prefix}parsed_parts
)"""


# One row per schedule rule with every text field parsed, the DuckDB way.
PARSED_RULES_CTE = parsed_cte()
