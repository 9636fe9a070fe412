"""Whitening of embedding vectors, with covariances from sums of squares alone.

Covariances come by polarisation: ``var(a + b) = var(a) + var(b) + 2 cov(a, b)``.  So the only
thing to aggregate is a sum of squares for every dimension and for every sum of two dimensions.
Entries are made whole numbers first, which makes these sums exact in any order and on any
number of machines.  Values are centred before they are squared: on the whole number nearest to
the mean, which keeps squares small; the rest of the mean is taken off the finished sums, exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurio.llm.corpus import in_python

SCALE = 1024
OFFSET = 100_000
SAFE = 1 << 62          # 64-bit sums below this can't overflow
FLAT = 1e-12            # a component with less than this part of the variance has none


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``components`` has one column for each of the strongest components."""

    count: int                  # vectors in the fit
    centre: np.ndarray          # whole numbers nearest to the means
    rest: list[int]             # sums of the entries less ``centre``: count * (mean - centre)
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray       # part of the whole variance


def whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number entries of the usable vectors in ``batch``, for each length of vector."""
    column = batch["embedding"]
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
        # Missing entries have become NaN.  Entries that no double holds exactly count as infinite.
        usable = (np.abs(entries) < 2.0 ** 52 / SCALE).all(axis=1)
        yield rows[usable], np.floor(SCALE * entries[usable]).astype(np.int64) + OFFSET


def exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values``, as Python's unbounded integers if results of up to ``largest`` would not fit 64 bits."""
    return values if largest < SAFE else values.astype(object)


def _largest(values: np.ndarray) -> int:
    return int(np.abs(values).max()) if values.size else 0


def _sums(batches):
    """Number of vectors and sum of their entries, for each length of vector and dimension."""
    counts, totals = defaultdict(int), {}
    for batch in batches:
        for _, values in whole_vectors(batch):
            length = values.shape[1]
            counts[length] += len(values)
            totals[length] = totals.get(length, 0) + exact(values, _largest(values) * len(values)).sum(0).astype(object)
    for length, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([length] * length, pa.int32()), pa.array(range(length), pa.int32()),
             pa.array([counts[length]] * length, pa.int64()), pa.array(map(Decimal, total), pa.decimal128(38))],
            names=["length", "dim", "count", "total"])


def _square_sums(centre: np.ndarray):
    """Sums of squared centred values: of each dimension (``a = b``) and of each sum of two dimensions."""
    size = len(centre)

    def run(batches):
        squares = [np.zeros(size - a, object) for a in range(size)]
        for batch in batches:
            for _, values in whole_vectors(batch):
                if values.shape[1] != size:
                    continue
                values = values - centre
                values = exact(values, 4 * _largest(values) ** 2 * len(values))
                for a in range(size):
                    both = values[:, a:] + values[:, a:a + 1]
                    both[:, 0] = values[:, a]
                    squares[a] += (both * both).sum(0).astype(object)
        first, second = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first, pa.int32()), pa.array(second, pa.int32()),
             pa.array(map(Decimal, np.concatenate(squares)), pa.decimal128(38))], names=["a", "b", "squares"])
    return run


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit the whitening of ``vectors``, which has a column ``embedding`` of numbers; None without usable vectors.

    Two passes over the vectors; the driver receives one number for each pair of dimensions.
    Vectors that are NULL or hold NULL, NaN or infinite entries are left out, as are those whose
    length is not the most frequent one (the longer one on ties).
    """
    column = vectors.select("embedding")
    found = (in_python(column, _sums, "length int, dim int, count long, total decimal(38,0)")
             .groupBy("length", "dim").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
             .groupBy("length").agg(F.max("count").alias("count"), F.sort_array(F.collect_list(F.struct("dim", "total"))).alias("totals"))
             .orderBy(F.desc("count"), F.desc("length")).first())
    if found is None or not found["count"]:
        return None
    count, totals = found["count"], [int(total) for _, total in found["totals"]]
    centre = np.array([(2 * total + count) // (2 * count) for total in totals], np.int64)
    rest = [total - count * middle for total, middle in zip(totals, centre.tolist())]
    size = len(totals)
    squares = (in_python(column, _square_sums(centre), "a int, b int, squares decimal(38,0)")
               .groupBy("a", "b").agg(F.sum("squares").alias("squares")).toArrow())
    # count ** 3 times each variance, in whole numbers.
    spread = {(a, b): count * (count * int(s) - (rest[a] if a == b else rest[a] + rest[b]) ** 2)
              for a, b, s in zip(*(squares[c].to_pylist() for c in ("a", "b", "squares")))}
    covariance = np.empty((size, size))
    for (a, b), both in spread.items():
        twice = 2 * both if a == b else both - spread[a, a] - spread[b, b]
        covariance[a, b] = covariance[b, a] = twice / (2 * count ** 3)
    variances, directions = np.linalg.eigh(covariance)
    strongest = np.argsort(-variances, kind="stable")[:components]
    whole = sum(spread[a, a] for a in range(size)) / count ** 3
    return Whitening(count, centre, rest, directions[:, strongest], variances[strongest],
                     variances[strongest] / whole if whole else np.zeros(len(strongest)))


def transform(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Whitened vectors: ``vec_id``, ``deviation`` and ``whitened``, one entry for each component.

    ``deviation`` is the exact sum over dimensions of the squared ``count * entry - total`` (NULL
    where it exceeds a long).  Components without variance have NULL entries.  Vectors that the
    fit leaves out are not returned; rows that come twice are returned twice.
    """
    count, size = fitted.count, len(fitted.centre)
    varied = fitted.variances > FLAT * fitted.variances.max(initial=0)
    directions = fitted.components[:, varied] / np.sqrt(fitted.variances[varied])
    rest = np.array(fitted.rest, object)

    def run(batches):
        for batch in batches:
            for rows, values in whole_vectors(batch):
                if values.shape[1] != size:
                    continue
                values = values - fitted.centre
                largest = count * _largest(values) + max(map(abs, fitted.rest))
                far = exact(values, largest ** 2 * size) * count - (rest if largest ** 2 * size >= SAFE else rest.astype(np.int64))
                deviation = [d if d < 1 << 63 else None for d in (far * far).sum(1).tolist()]
                scores = np.full((len(values), len(varied)), np.nan)
                scores[:, varied] = (values - np.array([r / count for r in fitted.rest])) @ directions
                flat = pa.array(scores.ravel(), pa.float64(), from_pandas=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(rows)), pa.array(deviation, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(varied), pa.int32()), flat)],
                    names=["vec_id", "deviation", "whitened"])

    return in_python(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), run,
                     "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity, measured on all rows."""
    varied = np.flatnonzero(fitted.variances > FLAT * fitted.variances.max(initial=0)).tolist()
    entry = [F.col("whitened")[i] for i in varied]
    found = [F.abs(F.covar_pop(entry[a], entry[b]) - float(a == b)) for a in range(len(entry)) for b in range(a + 1)]
    return max(whitened.agg(*(f.alias(str(i)) for i, f in enumerate(found))).first()) if found else 0.0
