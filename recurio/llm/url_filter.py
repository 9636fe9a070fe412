"""URL filtering by listed rules, and by gradient-boosted trees where no rule speaks.

The trees see only the address: its lengths, depth, digits, hyphens, entropy, parameters,
and how often training addresses under the same suffix were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.llm.corpus import stored

FEATURES = ["url_length", "host_length", "host_depth", "path_depth", "longest_label", "digit_ratio", "hyphens",
            "entropy", "parameters", "suffix_rate"]
# Words in host names that mark advertising, gambling, adult and spam sites.
UNWANTED = ["ads", "adult", "bets", "casino", "pills", "porn", "spam", "track", "viagra", "win", "xxx"]


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of each ``url``.

    The host follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A to Z in lower
    case; the path goes on to ``?``, ``#`` or the end.  Both are empty for a NULL url or one without ``://``.
    """
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; NULL when none fits.

    A rule is a host, a slash and the start of a path, like ``example.com/en/``; it fits the
    host and all its subdomains when the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):     # later ones win
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def features(addresses: DataFrame) -> DataFrame:
    """``addresses`` with all lexical features but the suffix statistics, and the ``suffix`` itself."""
    url, labels = F.coalesce("url", F.lit("")), F.split("host", r"\.")
    letters = F.split("host", "")
    shares = F.transform(F.array_distinct(letters),
                         lambda c: F.size(F.filter(letters, lambda d: d == c)) / F.greatest(F.size(letters), F.lit(1)))
    return addresses.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_depth": F.size(labels).cast("double"),
        "path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "longest_label": F.array_max(F.transform(labels, F.length)).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "parameters": F.when(url.contains("?"), F.regexp_count(url, F.lit("[?&]"))).otherwise(0).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


class UrlModel:
    """Trees and suffix statistics fitted on labelled addresses."""

    def __init__(self, labelled: DataFrame, max_rows: int = 20_000):
        """``labelled`` has ``url``, ``host``, ``path`` and ``blocked`` (0 or 1).

        Fits on at most about ``max_rows`` rows, chosen by a hash of the url.  A table with one
        kind of label only, or without rows, gives a model that always answers with the share of
        blocked rows (0 without rows).
        """
        spark: SparkSession = labelled.sparkSession
        n = labelled.count()
        share = min(1.0, max_rows / max(n, 1))
        chosen = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
        rows = stored(features(chosen).select("suffix", "blocked", *FEATURES[:-1]).repartition(4))
        self.base = rows.agg(F.avg("blocked")).first()[0] or 0.0
        # Suffixes are shrunk towards the overall rate; the table is as small as the sample.
        rates = rows.groupBy("suffix").agg(((F.sum("blocked") + 10 * self.base) / (F.count(F.lit(1)) + 10)).alias("rate"))
        self.rates = {r["suffix"]: r["rate"] for r in rates.collect()}
        self.trees = None
        if 0 < self.base < 1:
            ready = self._vectors(rows).select("features", F.col("blocked").cast("double").alias("label")).cache()
            self.trees = GBTClassifier(maxIter=10, maxDepth=3, seed=7, checkpointInterval=-1).fit(ready)
            ready.unpersist()
        self.spark = spark

    def _vectors(self, rows: DataFrame) -> DataFrame:
        rate = F.lit(float(self.base))
        if self.rates:
            known = F.create_map(*[F.lit(x) for pair in self.rates.items() for x in pair])
            rate = F.coalesce(F.try_element_at(known, F.col("suffix")), rate)
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.withColumn("suffix_rate", rate))

    def score(self, addresses: DataFrame, keep: list[str]) -> DataFrame:
        """Columns ``keep`` of ``addresses`` with ``block_probability``."""
        if self.trees is None:
            return addresses.select(*keep, F.lit(float(self.base)).alias("block_probability"))
        scored = self.trees.transform(self._vectors(features(addresses)).select(*keep, "features"))
        return scored.select(*keep, vector_to_array("probability")[1].alias("block_probability"))


def weak_labels(addresses: DataFrame) -> DataFrame:
    """Label addresses for training: blocked when a part of the host name is an :data:`UNWANTED` word."""
    return addresses.withColumn("blocked", F.arrays_overlap(
        F.split("host", r"[.\-]"), F.array(*map(F.lit, UNWANTED))).cast("int"))


def filter_urls(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5, max_rows: int = 20_000) -> DataFrame:
    """A verdict on every page: the longest fitting rule's, else the model's.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``block_probability``.
    """
    addresses = with_address(pages.select("page_id", "url"))
    model = UrlModel(weak_labels(addresses), max_rows)
    rule, listed = matching_rule(rules)
    judged = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return model.score(addresses, ["page_id", "host", "path"]).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(listed, judged).alias("verdict"), "block_probability")
