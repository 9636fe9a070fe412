"""Table-level classification and extraction of rule text.

Each operator adds columns to every row and drops none; all of them are one
projection over the input, so they pipeline into the scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurio.functions import text as tx
from recurio.functions import vocab
from recurio.functions.dates import make_valid_date

ALL_FIELDS = ("pattern_type", "day_num", "effective_date", "eff_day", "eff_month_num", "eff_year",
              "end_condition", "until_date", "occurrence_count", "weekday_text", "target_dow",
              "week_interval", "long_effective_date")


def parse_text(df: DataFrame, *fields: str, text: str = "recurrence_text") -> DataFrame:
    """Add the named text fields (see :data:`ALL_FIELDS`), read from the lower-cased ``text``.

    The work is staged over a few projections - lower-case once, run each
    regex once, then convert - so that every value is computed once per row
    and the generated code stays small however many fields are asked for.
    Fields that later filters test (``pattern_type``, ``effective_date``,
    ``day_num``, ``target_dow``) are shallow expressions over the lower-cased
    text, so a filter pushed down to the scan costs one regex per field.
    """
    want = set(fields)
    unknown = want - set(ALL_FIELDS)
    if unknown:
        raise ValueError(f"unknown text fields: {sorted(unknown)}")
    lt = F.col("_lt")
    eff = want & {"eff_day", "eff_month_num", "eff_year"}
    longf = "long_effective_date" in want
    wday = want & {"weekday_text", "target_dow"}
    helpers = ["_lt"]

    raw: dict[str, Column] = {}
    if eff:
        raw.update({f"_eff{g}": tx.extract_or_null(lt, vocab.EFFECTIVE_RE, g) for g in (1, 2, 3)})
    if longf:
        raw.update({f"_long{g}": tx.extract_or_null(lt, vocab.LONG_EFFECTIVE_RE, g) for g in (1, 2, 3)})
    ends = want & {"end_condition", "until_date", "occurrence_count"}
    if ends:
        raw["_until_text"] = tx.extract_or_null(lt, vocab.UNTIL_RE)
        raw["_count_text"] = tx.extract_or_null(lt, vocab.OCCURRENCES_RE)
    if wday:
        raw["weekday_text"] = tx.weekday_text(lt)
    direct = {"pattern_type": tx.pattern_type_by_text, "day_num": tx.day_of_month,
              "effective_date": tx.effective_date, "week_interval": tx.week_interval}
    raw.update({name: fn(lt) for name, fn in direct.items() if name in want})
    helpers += [c for c in raw if c.startswith("_")]

    parts: dict[str, Column] = {}
    if eff:
        parts.update({"eff_day": tx.to_int(F.col("_eff1")),
                      "eff_month_num": tx.lookup_position(F.col("_eff2"), vocab.MONTH_ABBREVIATIONS),
                      "eff_year": tx.to_int(F.col("_eff3")) + F.lit(2000)})
    if longf:
        parts.update({"_long_day": tx.to_int(F.col("_long1")),
                      "_long_month": tx.lookup_position(F.col("_long2"), vocab.MONTH_NAMES),
                      "_long_year": tx.to_int(F.col("_long3"))})
    if "end_condition" in want:
        parts["end_condition"] = F.coalesce(F.col("_until_text"), F.col("_count_text"))
    if "occurrence_count" in want:
        parts["occurrence_count"] = tx.to_int(F.col("_count_text"))
    if "until_date" in want:
        u = F.split(F.col("_until_text"), "-")
        parts.update({"_until_day": tx.to_int(F.try_element_at(u, F.lit(1))),
                      "_until_month": tx.lookup_position(F.try_element_at(u, F.lit(2)), vocab.MONTH_ABBREVIATIONS),
                      "_until_year": tx.to_int(F.try_element_at(u, F.lit(3))) + F.lit(2000)})
    if "target_dow" in want:
        parts["target_dow"] = tx.weekday_number(F.col("weekday_text"))
    helpers += [c for c in parts if c.startswith("_")]

    dates: dict[str, Column] = {}
    if longf:
        dates["long_effective_date"] = make_valid_date(F.col("_long_year"), F.col("_long_month"),
                                                       F.col("_long_day"))
    if "until_date" in want:
        dates["until_date"] = make_valid_date(F.col("_until_year"), F.col("_until_month"),
                                              F.col("_until_day"))

    out = df.withColumn("_lt", tx.lowered(text)).withColumns(raw)
    if parts:
        out = out.withColumns(parts)
    if dates:
        out = out.withColumns(dates)
    made = [*(["eff_day", "eff_month_num", "eff_year"] if eff else []), *(["weekday_text"] if wday else [])]
    return out.drop(*helpers, *[c for c in made if c not in want])


def classify_by_text(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """Eight pattern types from the text alone, first match wins; never NULL."""
    return parse_text(df, "pattern_type", text=text)


def extract_day_of_month(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """``day_num``: N in 'day N of every'; NULL if absent or beyond INT; no range check."""
    return parse_text(df, "day_num", text=text)


def extract_effective_date(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """``effective_date`` from 'effective dd-mmm-yy' (2000 + yy); NULL if absent or impossible."""
    return parse_text(df, "effective_date", text=text)


def extract_effective_parts(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """``eff_day, eff_month_num, eff_year`` of the effective phrase, unchecked as a date."""
    return parse_text(df, "eff_day", "eff_month_num", "eff_year", text=text)


def extract_end_condition(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """``end_condition``: the 'until' date text, else the 'for N occurrences' count."""
    return parse_text(df, "end_condition", text=text)


def extract_weekday(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """``weekday_text`` after the first 'on ' and its ISO number ``target_dow``."""
    return parse_text(df, "weekday_text", "target_dow", text=text)


def extract_week_interval(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """``week_interval``: N in 'every N weeks', 2 for 'every two weeks' / 'every other week'."""
    return parse_text(df, "week_interval", text=text)


def extract_long_effective_date(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """``long_effective_date`` from 'effective d monthname yyyy'."""
    return parse_text(df, "long_effective_date", text=text)


def flag_invalid_monthly(df: DataFrame, text: str = "recurrence_text") -> DataFrame:
    """``is_invalid``: the day number or any effective-date part is missing (impossible dates pass)."""
    parsed = parse_text(df, "day_num", "eff_day", "eff_month_num", "eff_year", text=text)
    invalid = (F.col("day_num").isNull() | F.col("eff_day").isNull()
               | F.col("eff_month_num").isNull() | F.col("eff_year").isNull())
    return parsed.withColumn("is_invalid", invalid).drop("day_num", "eff_day", "eff_month_num", "eff_year")


def classify_by_frequency(df: DataFrame, frequency: str = "frequency",
                          text: str = "recurrence_text") -> DataFrame:
    """``pattern_type`` from the upstream frequency label (exact) and the text."""
    return df.withColumn("pattern_type", tx.frequency_pattern_type(F.col(frequency), tx.lowered(text)))


def extract_pattern_value(df: DataFrame, frequency: str = "frequency",
                          text: str = "recurrence_text") -> DataFrame:
    """``pattern_type`` and its parameter ``pattern_value`` from the label and the text."""
    lt = tx.lowered(text)
    ptype = tx.frequency_pattern_type(F.col(frequency), lt)
    return (df.withColumn("pattern_type", ptype)
            .withColumn("pattern_value", tx.frequency_pattern_value(F.col("pattern_type"), lt)))
