"""Toxicity categories by a chain of linear classifiers.

Each category has a logistic model over the words of a whole text, in their order: a
later model also sees the probabilities of the earlier categories.  For training, those
come from models fitted without the document's own fold, so that later links learn
from probabilities as uncertain as they will be on new texts.

Only ``toxic`` is labelled.  The two kinds before it are found in the labelled sample: words that
are far more common in toxic documents are split into two groups that tend to occur apart.

Models are fitted on a bounded sample of labelled documents and over a bounded
vocabulary; every document is then scored over its whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurio.llm.corpus import SLICE_ROWS, by_slices, in_python, stored, text_of

CATEGORIES = ("toxic_kind_1", "toxic_kind_2", "toxic")
LIFT = 5            # how many times more common a word of a kind is in toxic documents
WORD = re.compile(r"[^\W\d_]+")
FOLDS = 3
PENALTY = 0.3


def words_of(text: str) -> set[str]:
    """The words of a text and, marked by a hyphen, their first four letters, which inflected forms share."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:4] + "-" for word in words}


@dataclass
class Chain:
    """Fitted models: ``weights[k]`` covers the vocabulary, earlier probabilities and a constant."""

    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """Probability of each category for rows of 0/1 word features."""
        out = np.zeros((len(present), 0))
        for weights in self.weights:
            out = np.column_stack([out, predict(np.column_stack([present, out]), weights)])
        return out


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the constant is not penalised."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.full(design.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (labels - p) - ridge * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(ridge), gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_chain(present: np.ndarray, labels: np.ndarray, vocabulary: dict[str, int]) -> Chain:
    """Fit one model per column of ``labels``, in order, with out-of-fold earlier probabilities."""
    fold = np.arange(len(present)) % FOLDS
    earlier, weights = np.zeros((len(present), 0)), []
    for target in labels.T:
        features = np.column_stack([present, earlier])
        weights.append(fit(features, target))
        held_out = np.zeros(len(present))
        for k in range(FOLDS):
            held_out[fold == k] = predict(features[fold == k], fit(features[fold != k], target[fold != k]))
        earlier = np.column_stack([earlier, held_out])
    return Chain(vocabulary, weights)


def toxic_kinds(present: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Two 0/1 columns: whether a toxic document has words of the first and of the second kind.

    ``present`` has a 0/1 column for each word.  Words much more common in toxic documents are
    divided by the sign of the leading eigenvector of their correlations within these documents.
    """
    bad = present[toxic == 1]
    specific = np.flatnonzero((bad.mean(0) > LIFT * present[toxic == 0].mean(0)) & (bad.sum(0) >= 3) & (bad.std(0) > 0))
    kinds = np.zeros((len(present), 2))
    if len(specific) > 1:
        leading = np.linalg.eigh(np.corrcoef(bad[:, specific], rowvar=False))[1][:, -1]
        first = leading * leading[np.abs(leading).argmax()] > 0
        for kind, own in enumerate((specific[first], specific[~first])):
            kinds[:, kind] = present[:, own].any(1) & (toxic == 1)
    return kinds


def _labelled_words(batch: pa.RecordBatch):
    for doc_id, text, toxic in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "toxic"))):
        yield doc_id, sorted(words_of(text)), toxic


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 10_000, max_words: int = 300) -> Chain:
    """Fit the chain on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with NULL are ignored).  Uses about
    ``max_documents`` documents, chosen by a hash of their id, and the ``max_words`` words whose
    document frequencies differ most between toxic and other documents, measured in
    standard errors.  Without labelled
    documents of both kinds the chain finds nothing toxic.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.select("doc_id", text_of("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    schema = pa.schema([("doc_id", pa.int64()), ("words", pa.list_(pa.string())), ("toxic", pa.int32())])
    sample = stored(in_python(texts, by_slices(_labelled_words, schema), "doc_id long, words array<string>, toxic int"))
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not size.get(0) or not size.get(1):
        return Chain({}, [np.array([*[0.0] * k, -30.0]) for k in range(len(CATEGORIES))])
    rate = lambda kind: F.count_if(F.col("toxic") == kind) / size[kind]
    top = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
           .agg((rate(1) - rate(0)).alias("gap"), (F.count(F.lit(1)) / sum(size.values())).alias("all"))
           .orderBy((F.abs("gap") / F.sqrt(F.col("all") * (1.01 - F.col("all")))).desc(), "word").limit(max_words))
    vocabulary = {r["word"]: i for i, r in enumerate(top.collect())}
    own = F.array(*map(F.lit, vocabulary))
    rows = sample.orderBy("doc_id").select(F.array_intersect("words", own).alias("words"), "toxic").collect()
    present = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, row in enumerate(rows):
        present[i, [vocabulary[w] for w in row["words"]]] = 1
    toxic = np.array([r["toxic"] for r in rows], float)
    return fit_chain(present, np.column_stack([toxic_kinds(present, toxic), toxic]), vocabulary)


def _scores(texts: list[str], chain: Chain) -> np.ndarray:
    present = np.zeros((len(texts), len(chain.vocabulary)), np.float32)
    for i, text in enumerate(texts):
        present[i, [chain.vocabulary[w] for w in words_of(text or "") & chain.vocabulary.keys()]] = 1
    return chain.probabilities(present)


def classify(documents: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """Score every whole text: ``doc_id``, one probability per category, and ``rejected``.

    A document is rejected when the last category, ``toxic``, reaches ``threshold``.  A NULL or
    empty text has no words.
    """
    def rows(batch):
        scores = _scores(batch["text"].to_pylist(), chain)
        return zip(batch["doc_id"].to_pylist(), *scores.T.tolist(), (scores[:, -1] >= threshold).tolist())

    fields = [("doc_id", pa.int64()), *((c, pa.float64()) for c in CATEGORIES), ("rejected", pa.bool_())]
    return in_python(documents.select("doc_id", "text"), by_slices(rows, pa.schema(fields)),
                     f"doc_id long, {', '.join(f'{c} double' for c in CATEGORIES)}, rejected boolean")


def without_toxic(documents: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns as they were, that :func:`classify` does not reject."""
    def keep(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield part.filter(pa.array(_scores(part["text"].to_pylist(), chain)[:, -1] < threshold))

    return in_python(documents, keep, documents.schema)
