"""Learn the upstream frequency label from rule text, and predict it where it is missing.

A Spark ML pipeline: the lower-cased text (NULL read as empty) has its dates
and counts replaced by placeholders, is split into words, and word unigrams
plus bigrams are hashed into a sparse vector for a multinomial logistic
regression.  Training and scoring are distributed Spark jobs; nothing but
the fitted coefficients comes back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurio.functions import vocab

# Rules whose word vectors, about 100 MB, are fitted by one task; every iteration reads them again.
FIT_ROWS = 250_000

# Placeholders that keep a rule's shape but drop the values that say nothing
# about how often it recurs.
_NORMALISE = (
    (r"\d{1,2}-[a-z]{3}-\d{2,4}", " sdate "),
    (r"\d{1,2} [a-z]+ \d{4}", " ldate "),
    (r"day \d+", "day num"),
    (r"for \d+ occurrences", "for num occurrences"),
)


def labelled_rows(df: DataFrame, label: str = "frequency") -> DataFrame:
    """Rows whose label is one of the seven issued frequency labels."""
    return df.where(F.col(label).isin(*vocab.FREQUENCY_LABELS))


def unlabelled_rows(df: DataFrame, label: str = "frequency") -> DataFrame:
    """Rows whose label is missing or off-list."""
    return df.where(F.col(label).isNull() | ~F.col(label).isin(*vocab.FREQUENCY_LABELS))


def feature_pipeline(text: str = "recurrence_text", num_features: int = 1 << 16) -> Pipeline:
    """Text features and the classifier; expects the label already indexed in ``_label``."""
    prep = SQLTransformer(statement=(
        "SELECT *, " + _normalise_sql(text) + " AS _norm FROM __THIS__"))
    tokens = RegexTokenizer(inputCol="_norm", outputCol="_words", pattern="[^a-z0-9]+", minTokenLength=1)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    joined = SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                            family="multinomial", maxIter=50, regParam=0.001)
    return Pipeline(stages=[prep, tokens, bigrams, joined, tf, lr])


def _normalise_sql(text: str) -> str:
    t = f"lower(coalesce(`{text}`, ''))"
    for pattern, repl in _NORMALISE:
        escaped = pattern.replace("\\", "\\\\")
        t = f"regexp_replace({t}, '{escaped}', '{repl}')"
    return t


PREDICTED = "predicted_frequency"
_HELPERS = ("_norm", "_words", "_bigrams", "_terms", "_features", "rawPrediction", "probability",
            "_prediction")


@dataclass
class FrequencyModel:
    """A fitted text-to-label pipeline (its last stage turns class numbers back into labels)."""

    model: PipelineModel
    holdout_accuracy: float
    train_rows: int
    holdout_rows: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_frequency``, one of the seven labels, to every row of ``df``."""
        return self.model.transform(df).drop(*_HELPERS)


def fit_frequency_model(rules: DataFrame, holdout: F.Column, text: str = "recurrence_text",
                        label: str = "frequency") -> FrequencyModel:
    """Fit on labelled rows outside ``holdout`` and measure accuracy on labelled rows inside it."""
    labelled = labelled_rows(rules.select("rule_id", text, label), label).withColumn("_holdout", holdout)
    train = labelled.where(~F.col("_holdout"))
    test = labelled.where(F.col("_holdout"))
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(train)
    # The vectors are many times larger than the stored texts, so the size of a scan's parts says little about theirs.
    train_rows = train.count()
    parts = max(rules.sparkSession.sparkContext.defaultParallelism, 1 + train_rows // FIT_ROWS)
    fitted = feature_pipeline(text).fit(indexer.transform(train.repartition(parts, "rule_id")))
    to_label = IndexToString(inputCol="_prediction", outputCol=PREDICTED, labels=indexer.labels)
    fm = FrequencyModel(PipelineModel(stages=[*fitted.stages, to_label]), 0.0, 0, 0)
    scored = fm.predict(test)
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.sum((F.col(PREDICTED) == F.col(label)).cast("long")).alias("hits")).first()
    fm.holdout_rows = int(stats["n"])
    fm.holdout_accuracy = float(stats["hits"] or 0) / fm.holdout_rows if fm.holdout_rows else 0.0
    fm.train_rows = train_rows
    return fm
