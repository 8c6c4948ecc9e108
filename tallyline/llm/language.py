"""Language identification with string kernels.

Two pieces of text are as alike as the sets of their short byte n-grams: the
blended-spectrum presence kernel, scaled to 1 for equal sets.  A one-versus-rest
kernel ridge regression is fitted in the space that a few landmark pieces span
(Nyström).  The kernel is an inner product of presence vectors, so landmarks and
coefficients multiply into one matrix, and texts are scored in batches by a single
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.sampling import labelled_sample
from tallyline.llm.words import text_slices

GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 13
PIECE = 1_024  # bytes; longer texts are scored piece by piece
SAMPLE_TEXTS = 400  # documents of each language to learn from
SAMPLE_PIECES = 1_000  # pieces of them
LANDMARKS = 128  # pieces of each language
RIDGE = 0.1
SHARPNESS = 6.0
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """Bytes as the n-grams see them: a-z for A-Z, one blank for all else in ASCII."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


def _runs(texts: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """(first row, byte offsets, bytes, bytes that only go on behind them) of runs of texts; long texts come in parts."""
    most = max(GRAMS) - 1
    for row, offsets, data in text_slices(texts, limit):
        if len(offsets) > 2 or len(data) <= 2 * limit:
            yield row, offsets, data, 0
            continue
        for start in range(0, len(data), limit):  # a multiple of PIECE
            part = data[start : start + limit + most]
            beyond = max(0, len(part) - limit)
            yield row, np.array([0, len(part)]), part, beyond


def presence(texts: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, text of each piece, presence vectors scaled to length 1, bytes of each piece) of runs of texts."""
    letters = _letters()
    for row, offsets, data, beyond in _runs(texts, limit):
        size = np.diff(offsets)
        pieces = -(-(size - beyond) // PIECE)
        owner = np.repeat(np.arange(len(size)), pieces)
        first_piece = np.cumsum(pieces) - pieces
        place = np.arange(len(data)) - np.repeat(offsets[:-1], size)
        piece = np.repeat(first_piece, size) + place // PIECE
        to_end = np.repeat(size, size) - place
        folded = letters[data]
        seen = np.zeros((len(owner), BUCKETS), np.float32)
        gram = np.zeros(len(data), np.uint32)
        for n in GRAMS:
            gram = gram[: len(data) - n + 1] * np.uint32(0x01000193) + folded[n - 1 :]
            bucket = ((gram ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(19)
            whole = to_end[: len(gram)] >= n
            if beyond:  # what follows only completes the last piece's n-grams
                whole &= np.arange(len(gram)) < len(data) - beyond
            seen[piece[: len(gram)][whole], bucket[whole]] = 1
        seen /= np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))
        yield row, owner, seen, np.minimum(PIECE, np.repeat(size - beyond, pieces) - (np.arange(len(owner)) - first_piece[owner]) * PIECE)


def fit_kernel(pieces: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """The matrix that takes presence vectors to one score for each label."""
    marks = np.concatenate([np.flatnonzero(labels == label)[:LANDMARKS] for label in range(n_labels)])
    landmarks = pieces[marks]
    value, vector = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = value > 1e-6 * value.max()
    to_span = vector[:, kept] / np.sqrt(value[kept])  # inverse root of the landmarks' kernel matrix
    features = (pieces @ landmarks.T) @ to_span
    wanted = np.where(labels[:, None] == np.arange(n_labels), 1.0, -1.0)
    weight = 1 / np.bincount(labels, minlength=n_labels)[labels]  # languages count alike
    gram = features.T @ (features * weight[:, None]) + RIDGE / len(labels) * np.eye(features.shape[1])
    return (landmarks.T @ (to_span @ np.linalg.solve(gram, features.T @ (wanted * weight[:, None])))).astype(np.float32)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors, names = [], []
    rng = np.random.default_rng(7)
    for batch in batches:
        lang = np.array(batch.column(1).to_pylist(), object)
        for row, owner, seen, _ in presence(batch.column(0)):
            drawn = rng.permutation(len(owner))[: max(1, len(owner) // 2)]
            vectors.append(seen[drawn])
            names.append(lang[row + owner[drawn]])
    if not vectors or not sum(map(len, names)):
        return
    vectors, names = np.concatenate(vectors), np.concatenate(names).astype(str)
    known = np.unique(names)
    drawn = np.concatenate([rng.permutation(np.flatnonzero(names == name))[:SAMPLE_PIECES] for name in known])
    labels = np.searchsorted(known, names[drawn])
    weights = fit_kernel(vectors[drawn], labels, len(known))
    yield pa.RecordBatch.from_arrays([pa.array(known.tolist()), pa.array(weights.T.tolist(), pa.list_(pa.float32()))], ["lang", "weights"])


def learn_languages(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Fit the kernel on ``docs`` (doc_id, text) whose language ``labels`` (doc_id, lang) tells.

    Learns from ``SAMPLE_TEXTS`` documents of each language at most.  Returns the languages
    and their weight matrix, one column each.
    """
    sample = labelled_sample(docs, labels, "lang", SAMPLE_TEXTS)
    rows = sample.mapInArrow(_fit, "lang string, weights array<float>").collect()  # one row for each language
    return [r.lang for r in rows], np.array([r.weights for r in rows], np.float32).reshape(-1, BUCKETS).T


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` (text string, any more columns) with lang_pred, score and lead.

    Every piece of a text has a say in proportion to its length.  ``score`` lies between 0
    and 1, higher where the language stands out more among all.  ``lead`` is how far it is
    ahead of the second one (0 to about 2), which does not depend on how many languages were learned.
    A text that is null or has no letter gets ``und``, score 0 and lead 0, as does every text where no
    language was learned.
    Input columns of the added names are replaced.
    """
    names, weights = model
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # a fixed number of buckets for each language

    @F.arrow_udf("struct<best: int, score: double, lead: double>")
    def best(texts: pa.Array) -> pa.Array:
        total = np.zeros((len(texts), shared.value.shape[1]))
        count = np.zeros(len(texts))
        for row, owner, seen, size in presence(texts):
            np.add.at(total, row + owner, (seen @ shared.value) * size[:, None])
            np.add.at(count, row + owner, size)
        total /= np.maximum(count, 1)[:, None]
        odds = np.exp(SHARPNESS * total)
        odds /= odds.sum(axis=1, keepdims=True)
        # Scores lie about -1 (another language) and 1; a single language is compared with the former.
        ranked = np.sort(np.column_stack([total, np.full(len(total), -1.0)]), axis=1)
        columns = [odds.argmax(axis=1).astype(np.int32), odds.max(axis=1), ranked[:, -1] - ranked[:, -2]]
        return pa.StructArray.from_arrays([*map(pa.array, columns)], ["best", "score", "lead"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "lead")]
    if not names:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("lead"))
    spoken = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*kept, best("text").alias("_best"), spoken.alias("_spoken")).select(
        *kept,
        F.when(F.col("_spoken"), F.array(*map(F.lit, names))[F.col("_best.best")]).otherwise(UNKNOWN).alias("lang_pred"),
        *[F.when(F.col("_spoken"), F.col(f"_best.{c}")).otherwise(0.0).alias(c) for c in ("score", "lead")],
    )
