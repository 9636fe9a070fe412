"""Column expressions that read recurrence-rule text.

All of them work on the lower-cased text, are built-in Spark expressions
(JVM-side, inside whole-stage codegen) and never fail on bad input: a missing
or malformed part gives NULL, whatever ``spark.sql.ansi.enabled`` says.

Java regexes match ``\\d`` and ``\\w`` against ASCII only, and a space in a
pattern is one U+0020, so tabs, doubled or non-breaking spaces and full-width
digits never match.  Patterns carry no word boundaries on purpose: in
"effective 05-jun-2025" the two-digit year reads as 20.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recurio.functions import vocab
from recurio.functions.dates import make_valid_date


def lowered(text: Column | str) -> Column:
    """The text lower-cased; NULL stays NULL."""
    return F.lower(_col(text))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract(lt: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match; '' on a miss, NULL for NULL text."""
    return F.regexp_extract(lt, pattern, group)


def extract_or_null(lt: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match, NULL on a miss or NULL text."""
    return F.nullif(extract(lt, pattern, group), F.lit(""))


def to_int(digits: Column) -> Column:
    """Digits as INT; NULL when empty, NULL or beyond the INT range."""
    return digits.try_cast("int")


def lookup_position(word: Column, words: tuple[str, ...]) -> Column:
    """1-based position of ``word`` in ``words``, NULL when absent or NULL."""
    pos = F.array_position(F.array(*[F.lit(w) for w in words]), word)
    return F.nullif(pos, F.lit(0)).cast("int")


def pattern_type_by_text(lt: Column) -> Column:
    """Text pattern type: the first of the text patterns that matches, else 'unknown'."""
    expr = None
    for regex, label in vocab.TEXT_PATTERNS:
        cond = lt.rlike(regex)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(vocab.UNKNOWN_PATTERN))


def day_of_month(lt: Column) -> Column:
    """N in 'day N of every' as INT; leading zeros dropped, no range check."""
    return to_int(extract_or_null(lt, vocab.DAY_OF_MONTH_RE))


def effective_day(lt: Column) -> Column:
    return to_int(extract_or_null(lt, vocab.EFFECTIVE_RE, 1))


def effective_month_num(lt: Column) -> Column:
    return lookup_position(extract_or_null(lt, vocab.EFFECTIVE_RE, 2), vocab.MONTH_ABBREVIATIONS)


def effective_year(lt: Column) -> Column:
    return to_int(extract_or_null(lt, vocab.EFFECTIVE_RE, 3)) + F.lit(2000)


def effective_date(lt: Column) -> Column:
    """Short-form 'effective dd-mmm-yy' as a DATE in 2000-2099; NULL if absent or impossible.

    Spark's datetime parser is strict (31-feb fails), reads English month
    tokens in any case and maps a two-digit year to 2000-2099; ``try_to_date``
    turns a failed parse into NULL.
    """
    return F.try_to_date(extract_or_null(lt, vocab.EFFECTIVE_DATE_RE), "dd-MMM-yy")


def long_effective_date(lt: Column) -> Column:
    """Long-form 'effective d monthname yyyy' as a DATE; NULL unless a full English month name."""
    day = to_int(extract_or_null(lt, vocab.LONG_EFFECTIVE_RE, 1))
    month = lookup_position(extract_or_null(lt, vocab.LONG_EFFECTIVE_RE, 2), vocab.MONTH_NAMES)
    year = to_int(extract_or_null(lt, vocab.LONG_EFFECTIVE_RE, 3))
    return make_valid_date(year, month, day)


def end_condition(lt: Column) -> Column:
    """The 'until' date text, else the 'for N occurrences' count, as lower-case text."""
    return F.coalesce(extract_or_null(lt, vocab.UNTIL_RE), extract_or_null(lt, vocab.OCCURRENCES_RE))


def short_date(s: Column) -> Column:
    """A 'dd-mmm-yy' string as a DATE in 2000-2099; NULL if NULL, malformed or impossible."""
    parts = F.split(s, "-")
    return make_valid_date(to_int(F.try_element_at(parts, F.lit(3))) + F.lit(2000),
                           lookup_position(F.try_element_at(parts, F.lit(2)), vocab.MONTH_ABBREVIATIONS),
                           to_int(F.try_element_at(parts, F.lit(1))))


def until_date(lt: Column) -> Column:
    """The 'until dd-mmm-yy' date as a DATE; NULL if absent or impossible."""
    return short_date(extract_or_null(lt, vocab.UNTIL_RE))


def occurrence_count(lt: Column) -> Column:
    """N in 'for N occurrences' as INT."""
    return to_int(extract_or_null(lt, vocab.OCCURRENCES_RE))


def weekday_text(lt: Column) -> Column:
    """The word after the first 'on '; '' when there is none, NULL for NULL text."""
    return extract(lt, vocab.WEEKDAY_RE)


def weekday_number(word: Column) -> Column:
    """ISO weekday (Monday = 1) of a full English weekday name, else NULL."""
    return lookup_position(word, vocab.WEEKDAY_NAMES)


def week_interval(lt: Column) -> Column:
    """N in 'every N weeks'; 2 for 'every two weeks' or 'every other week'; else NULL."""
    digits = extract(lt, vocab.WEEK_INTERVAL_RE)
    return (F.when(digits != F.lit(""), to_int(digits))
            .when(lt.contains("every two weeks") | lt.contains("every other week"), F.lit(2)))


def frequency_pattern_type(frequency: Column, lt: Column) -> Column:
    """Pattern type from the upstream frequency label (compared exactly) and the text."""
    business = (lt.contains("every business day") | lt.contains("first business day")
                | lt.contains("last business day"))
    first_or_last = lt.contains("first business day") | lt.contains("last business day")
    return (F.when(frequency == "Daily",
                   F.when(business, "business_day").when(lt.contains("every day"), "daily"))
            .when(frequency == "Annually", "annual")
            .when(frequency == "Every 6 Months", "half_yearly")
            .when(frequency == "Every other Week", "bi_weekly")
            .when(frequency == "Monthly", F.when(first_or_last, "business_day").otherwise("monthly"))
            .when(frequency == "Quarterly", "quarterly")
            .when(frequency == "One-Time", "one_time"))


def frequency_pattern_value(pattern_type: Column, lt: Column) -> Column:
    """The parameter of a label-based pattern type, as text ('' on a regex miss)."""
    loose_day = extract(lt, vocab.LOOSE_DAY_RE)
    business_value = (F.when(lt.contains("every business day"), "every")
                      .when(lt.contains("first business day"), "first")
                      .when(lt.contains("last business day"), "last"))
    monthly_value = F.when((loose_day == "") & lt.contains("first of"), F.lit("1")).otherwise(loose_day)
    return (F.when(pattern_type == "business_day", business_value)
            .when(pattern_type == "daily", F.lit("every"))
            .when(pattern_type.isin("annual", "half_yearly", "quarterly"), loose_day)
            .when(pattern_type == "monthly", monthly_value)
            .when(pattern_type == "bi_weekly", extract(lt, vocab.WEEKDAY_RE)))
