"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when one of its measures exceeds a cutoff.  The cutoffs are not
set by hand: for each stratum (a language), labelled documents show how many good ones all
rules together would reject, and an exact binomial test says whether the true share of
wrongly rejected documents is below ``max_loss``.  The cutoffs are tightened in a fixed order,
one rule at a time, and each step rejects all that the one before it does.  So testing stops
by itself at the first step that fails, and only the strata have to share the error rate
``alpha``: with probability 1 - alpha the promise holds in every one of them.  A stratum
without a proven step has no cutoffs.  Everything is built-in Spark expressions, over whole
texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurio.llm.corpus import SPACES, stored, text_of

# Each rule's measure, and the shares that are tried as its cutoff, the loosest first.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
CUTOFFS = [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02]


def tightening() -> list[dict[str, float]]:
    """The cutoffs in use after each step.

    Every rule starts with the loosest one.  Symbols are tightened next, since prose has few of
    them; the two rules on repetition, which good texts also have, follow in turns.
    """
    order = [(rule, CUTOFFS[0]) for rule in RULES] + [("symbols", cutoff) for cutoff in CUTOFFS[1:]]
    order += [(rule, cutoff) for cutoff in CUTOFFS[1:] for rule in ("repeated_lines", "repeated_words")]
    steps = [{}]
    for rule, cutoff in order:
        steps.append(steps[-1] | {rule: cutoff})
    return steps[1:]


def exceeds(cutoffs: dict[str, Column | float]) -> Column:
    """Whether a document's measures exceed any of the cutoffs; a NULL cutoff rejects nothing."""
    rejected = F.lit(False)
    for rule, cutoff in cutoffs.items():
        rejected = rejected | F.coalesce(F.expr(RULES[rule]) > cutoff, F.lit(False))
    return rejected


def sorted_windows(words: Column) -> Column:
    """The hashes of all windows of three words with their positions, equal windows side by side."""
    n = F.size(words)
    return F.sort_array(F.transform(
        F.when(n >= 3, F.slice(words, 1, n - 2)).otherwise(F.array().cast("array<string>")),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))


def measure(documents: DataFrame) -> DataFrame:
    """Counts over every whole text, by which the rules judge it.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A NULL
    text has no words.  Words are runs of characters other than ASCII white space.
    Returns ``doc_id``, ``lang``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    line) and ``n_repeat_words`` (words in windows of three that occur again).
    """
    text = text_of("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.ltrim(F.translate(line, "\t\x0b\x0c\r", "    "))) > 0)
    split = documents.select(
        "doc_id", "lang", F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "").alias("words"),
        F.length(F.regexp_replace(text, f"[{SPACES}]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"), lines.alias("lines"))
    windows = split.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        sorted_windows(F.col("words")).alias("windows"))
    same = lambda w, other: F.coalesce(w.h == F.get("windows", other).h, F.lit(False))
    found = windows.withColumn("found", F.sort_array(F.transform(
        F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w.i)))
    covered = F.aggregate(
        "found", F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda seen, i: F.struct((seen.words + F.least(F.lit(3), i - seen.last)).alias("words"), i.alias("last")),
        lambda seen: seen.words)
    return found.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                        covered.cast("long").alias("n_repeat_words"))


def binomial_tail(rejected: Column, good: Column, rate: float) -> Column:
    """The exact probability of at most ``rejected`` among ``good`` when each has chance ``rate``.

    Terms are summed as logarithms, since the first ones of a large sample are below the
    smallest double.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    first = good * F.log(F.lit(1 - rate))
    counts = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<long>"))

    def add(seen, k):
        term = seen.term + F.log((good - k + 1) / k) + odds
        high, low = F.greatest(seen.total, term), F.least(seen.total, term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    return F.exp(F.aggregate(counts, F.struct(first.alias("term"), first.alias("total")), add, lambda seen: seen.total))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, max_loss: float = 0.01, alpha: float = 0.05) -> DataFrame:
    """The strictest proven cutoffs of each stratum: ``lang`` and a column for each rule, NULL where it has none.

    ``labels`` has ``doc_id`` and ``quality`` (1 for documents that must stay); rows with a
    NULL label or without a document are ignored.
    """
    steps = tightening()
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    counts = good.groupBy("lang").agg(F.count(F.lit(1)).alias("good"), F.array(*[
        F.count_if(exceeds(cutoffs)) for cutoffs in steps]).alias("rejected"))
    # One row per language, however many documents there are.
    shared = counts.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy()))
    each = shared.select("lang", "good", "strata", F.posexplode("rejected").alias("step", "rejected"))
    proven = each.where(binomial_tail(F.col("rejected"), F.col("good"), max_loss) <= alpha / F.col("strata"))
    in_use = F.array(*[F.struct(*[F.lit(cutoffs.get(rule)).cast("double").alias(rule) for rule in RULES]) for cutoffs in steps])
    strictest = proven.groupBy("lang").agg(F.max("step").alias("step"))
    return strictest.select("lang", F.get(in_use, "step").alias("in_use")).select("lang", "in_use.*")


def judge(documents: DataFrame, labels: DataFrame, max_loss: float = 0.01, alpha: float = 0.05) -> DataFrame:
    """Apply fixed base rules and the proven cutoffs to every document.

    Returns the columns of :func:`measure` with ``base_failed`` (fewer than 50 words, or more
    than half of them in repeated windows) and ``kept``.
    """
    measured = stored(measure(documents))
    cutoffs = choose_cutoffs(measured, labels, max_loss, alpha).withColumnRenamed("lang", "stratum")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejected = exceeds({rule: F.col(rule) for rule in RULES})
    judged = measured.join(cutoffs, measured["lang"].eqNullSafe(F.col("stratum")), "left")
    return judged.select(*measured.columns, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
