"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word stems.  The machine adds a weight for each term present and
the inner products of the factors of all pairs of terms, so it learns that two terms
are harmful together that are harmless apart, which single weights cannot say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.sampling import labelled_sample
from tallyline.llm.words import ALPHANUMERIC, mix, words

BUCKETS = 1 << 20
STEMS = (4, 6, 8)  # bytes
SAMPLE_TEXTS = 8_000  # documents of either label to learn from
LEAST_TEXTS = 3  # of them that a term has to occur in
BEYOND_CHANCE = 3.0  # standard errors by which a term's share has to differ between the labels
FACTORS = 4
STEPS = 600
BATCH = 1_000
RATE = 0.02


def row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` from each of ``ends`` to the next."""
    out = np.zeros((len(ends) - 1, values.shape[1]), values.dtype)
    filled = ends[:-1] < ends[1:]
    if filled.any():
        out[filled] = np.add.reduceat(values, ends[:-1][filled], axis=0)
    return out


@dataclass
class Machine:
    """Bias, and for each chosen term its weight and factors; ``place`` takes a bucket to its term, or to -1."""

    place: np.ndarray
    bias: float
    values: np.ndarray  # a row for each term: weight, factors

    def raw(self, term: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(score before the logistic function, summed factors) of texts, given the distinct terms of each in a row."""
        held = self.values[term]
        squares = (held[:, 1:] ** 2).sum(axis=1, keepdims=True)
        summed = row_sums(np.hstack([held, squares]), ends)
        factors = summed[:, 1:-1]
        return self.bias + summed[:, 0] + ((factors**2).sum(axis=1) - summed[:, -1]) / 2, factors


def terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of texts, text of each term, bucket of each term) of runs of texts; terms may repeat.

    Terms are words, and the stems of longer words.
    """
    for text in words(texts, ALPHANUMERIC, stems=STEMS):
        owner, length = text.text_of_word(), text.end - text.begin
        owners, codes = [owner], [text.code]
        for k, (size, stem) in enumerate(zip(STEMS, text.stems, strict=True)):
            longer = length > size
            owners.append(owner[longer])
            codes.append(mix(stem[longer] + np.uint64(k + 1)))
        yield text.row, text.texts, np.concatenate(owners), (np.concatenate(codes) >> np.uint64(44)).astype(np.int64)


def once(owner: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once for each text, in order of the texts."""
    pairs = np.unique(owner * BUCKETS + term)
    return pairs // BUCKETS, pairs % BUCKETS


def fit_machine(term: np.ndarray, ends: np.ndarray, toxic: np.ndarray, place: np.ndarray, steps: int = STEPS) -> Machine:
    """Minimise the logistic loss on batches of texts, by gradient steps with momentum and scaling (Adam)."""
    rng = np.random.default_rng(11)
    n, n_terms = len(toxic), int(place.max(initial=-1)) + 1
    rate = np.clip(toxic.mean(), 1 / (n + 2), 1 - 1 / (n + 2))
    values = np.hstack([np.zeros((n_terms, 1)), rng.normal(0, 0.05, (n_terms, FACTORS))]).astype(np.float32)
    machine = Machine(place, float(np.log(rate / (1 - rate))), values)
    everything = np.vstack([values, np.zeros((1, FACTORS + 1), np.float32)])  # the last row's weight is the bias
    everything[-1, 0] = machine.bias
    machine.values = everything[:-1]
    mean, square = np.zeros_like(everything), np.zeros_like(everything)
    left = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if len(left) < min(n, BATCH):
            left = np.concatenate([left, rng.permutation(n)])
        rows, left = left[: min(n, BATCH)], left[min(n, BATCH) :]
        size = ends[rows + 1] - ends[rows]
        stops = np.concatenate([[0], np.cumsum(size)])
        mine = term[np.repeat(ends[rows] - stops[:-1], size) + np.arange(stops[-1])]
        machine.bias = float(everything[-1, 0])
        raw, factors = machine.raw(mine, stops)
        error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[rows]) / len(rows)).astype(np.float32)
        pull = np.repeat(error, size)
        towards = np.repeat(np.hstack([np.ones((len(rows), 1), np.float32), factors]), size, axis=0)
        towards[:, 1:] -= machine.values[mine, 1:]
        slope = 1e-4 * everything
        for column in range(FACTORS + 1):
            slope[:-1, column] += np.bincount(mine, pull * towards[:, column], minlength=n_terms)
        slope[-1] = 0
        slope[-1, 0] = error.sum()
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope**2 - square)
        everything -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    machine.bias = float(everything[-1, 0])
    return machine


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, sizes, toxic = [], [], []
    seen = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        toxic.append(label)
        for row, n, owner, bucket in terms(batch.column(0)):
            owner, bucket = once(owner, bucket)
            found.append(bucket.astype(np.int32))
            sizes.append(np.bincount(owner, minlength=n))
            for value in (0, 1):
                seen[value] += np.bincount(bucket[label[row + owner] == value], minlength=BUCKETS).astype(np.int32)
    if not found:
        return
    toxic, bucket, sizes = np.concatenate(toxic), np.concatenate(found), np.concatenate(sizes)
    count = np.array([[(~toxic).sum()], [toxic.sum()]]) + 1.0
    share = (seen + 0.5) / count
    pooled = (seen.sum(axis=0) + 1) / count.sum()
    error = np.sqrt(pooled * (1 - pooled).clip(1e-9) * (1 / count).sum())
    chosen = np.flatnonzero((seen.sum(axis=0) >= LEAST_TEXTS) & (np.abs(share[1] - share[0]) > BEYOND_CHANCE * error))
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    term, owner = place[bucket], np.repeat(np.arange(len(sizes)), sizes)
    known = term >= 0
    ends = np.searchsorted(owner[known], np.arange(len(sizes) + 1))
    machine = fit_machine(term[known], ends, toxic, place)
    rows = machine.values.astype(np.float64).tolist()
    yield pa.RecordBatch.from_arrays(
        [pa.array([-1, *chosen.tolist()], pa.int64()), pa.array([[machine.bias], *rows], pa.list_(pa.float64()))], ["bucket", "weights"]
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Machine | None:
    """Fit the machine on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic int 0 or 1).

    Learns from ``SAMPLE_TEXTS`` documents of either label at most.  Returns None where no
    document has a label.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_TEXTS)
    rows = sample.mapInArrow(_fit, "bucket long, weights array<double>").collect()  # a row for each chosen term: fewer than there are buckets
    if not rows:
        return None
    bias = next(r.weights[0] for r in rows if r.bucket < 0)
    chosen = [r for r in rows if r.bucket >= 0]
    place = np.full(BUCKETS, -1, np.int32)
    place[[r.bucket for r in chosen]] = np.arange(len(chosen))
    return Machine(place, bias, np.array([r.weights for r in chosen], np.float32).reshape(-1, FACTORS + 1))


def score_toxicity(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """``docs`` (text string, any more columns) with score and predicted.

    ``score`` lies between 0 and 1 and is higher where the text is likelier toxic;
    ``predicted`` is 1 from 0.5 on, else 0.  A null, empty or wordless text gets the score of
    a text without any known term; without a machine every score is 0.  Input columns
    of the added names are replaced.
    """
    # Arrays only: a broadcast value is not sent with its class.  There are fewer terms than buckets.
    shared = docs.sparkSession.sparkContext.broadcast((machine.place, machine.bias, machine.values) if machine else None)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        machine = Machine(*shared.value)
        raw = np.full(len(texts), machine.bias)
        for row, n, owner, bucket in terms(texts):
            term = machine.place[bucket]
            known = term >= 0
            owner, term = once(owner[known], term[known].astype(np.int64))
            raw[row : row + n], _ = machine.raw(term, np.searchsorted(owner, np.arange(n + 1)))
        return pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    scored = docs.select(*kept, (score("text") if machine else F.lit(0.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
