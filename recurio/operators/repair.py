"""Repairing rule texts that people typed: odd spaces and digits, misspelled weekdays and months."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurio.functions import vocab

# Everything before the word to correct, the word, and everything after it.
WEEKDAY_PARTS = r"^(.*?on )(\w+)(.*)$"
MONTH_PARTS = r"^(.*?effective \d{2}-)(\p{L}+)(-\d{2}.*)$"


def plain_characters(text: Column) -> Column:
    """Unicode's compatibility form (NFKC): full-width digits, ligatures and odd spaces become plain ones.

    Spark has no function for it, so texts with other than ASCII characters go through Python in
    Arrow batches.
    """
    @F.pandas_udf("string")
    def normalised(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    return F.coalesce(normalised(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` for a costly value that ``use`` names several times."""
    return F.transform(F.array(value), use)[0]


def nearest_name(word: Column, names: Sequence[str], most_edits: int) -> Column:
    """The one of ``names`` that is nearest to ``word``; ``word`` itself if that is too far or there are two."""
    by_edits = F.array_sort(F.array(*[F.struct(F.levenshtein(word, F.lit(n)).alias("edits"), F.lit(n).alias("name")) for n in names]))
    return _computed_once(by_edits, lambda e: F.when(
        (e[0]["edits"] <= most_edits) & (e[0]["edits"] < e[1]["edits"]), e[0]["name"]).otherwise(word))


def _corrected(text: Column, parts: str, names: Sequence[str], most_edits: int) -> Column:
    def correct(text: Column) -> Column:
        before, word, after = (F.regexp_extract(text, parts, i) for i in (1, 2, 3))
        return F.when(text.rlike(parts), F.concat(before, _computed_once(word, lambda w: nearest_name(w, names, most_edits)), after)
                      ).otherwise(text)

    return _computed_once(text, correct)


def with_repaired_text(df: DataFrame, text: str = "recurrence_text", out: str = "repaired_text") -> DataFrame:
    """Add ``text`` in plain lower-case characters with single spaces, its weekday and effective month corrected.

    The weekday is the word after the first 'on ', up to two edits from a full name; the month is
    the one of the first short effective date, up to one edit from its abbreviation.
    """
    spaced = F.trim(F.regexp_replace(F.lower(plain_characters(F.col(text))), r"(?U)\s+", " "))
    dated = _corrected(_corrected(spaced, WEEKDAY_PARTS, vocab.WEEKDAY_NAMES, 2), MONTH_PARTS, vocab.MONTH_ABBREVIATIONS, 1)
    return df.withColumn(out, dated)
