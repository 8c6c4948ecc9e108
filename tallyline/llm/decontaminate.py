"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document can hold a
window only if it holds all of its shingles, so one shingle is enough to look for:
the rarest in the whole corpus, its prefix in order of rarity.  Where a document has
that shingle, its offset and the window's length say where the window would lie; it
counts only if every word there agrees.

The benchmark is handled in blocks of at most ``BLOCK_BYTES`` of text, each of which is
sent to all tasks; documents are read where they lie and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import ALPHANUMERIC, Words, shingle_codes, words

BLOCK_BYTES = 16 << 20
SHINGLE = 5

MARKS = "struct<n_words: bigint, spans: array<bigint>, items: array<string>>"


@dataclass
class Windows:
    """The distinct windows of a block of items, with the shingle that each is looked up by."""

    text: Words  # all items of the block as one run of texts
    start: np.ndarray  # first word of each window
    length: np.ndarray
    width: np.ndarray  # words in its shingles
    items: list[str]
    owner_end: np.ndarray  # window i belongs to items owners[owner_end[i - 1] : owner_end[i]]
    owners: np.ndarray
    key: np.ndarray | None = None  # code of its rarest shingle
    offset: np.ndarray | None = None  # words before that shingle

    def widths(self) -> list[int]:
        return np.unique(self.width).tolist()

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, offset, code) of every shingle of the windows with shingles of ``width`` words."""
        window = np.flatnonzero(self.width == width)
        per_window = self.length[window] - width + 1
        window = np.repeat(window, per_window)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(per_window) - per_window, per_window)
        return window, offset, shingle_codes(self.text.code, width)[self.start[window] + offset]


def cut_windows(items: list[tuple[str, str]], size: int) -> Windows | None:
    """All windows of ``size`` words of ``items`` (id, text); a shorter text with words is one window."""
    parts = list(words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC, limit=1 << 62))
    if not parts or not len(parts[0].code):
        return None
    text = parts[0]
    length = np.minimum(text.counts, size)
    per_item = np.where(length > 0, text.counts - length + 1, 0)
    item = np.repeat(np.arange(len(items)), per_item)
    start = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + text.first[:-1][item]
    code = np.zeros(len(item), np.uint64)
    for n in np.unique(length[item]):
        of_length = length[item] == n
        code[of_length] = shingle_codes(text.code, int(n))[start[of_length]] ^ np.uint64(n)
    order = np.argsort(code, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(code[order]) != 0])
    one = order[first]
    return Windows(
        text, start[one], length[item][one], np.minimum(length[item][one], SHINGLE), [name for name, _ in items],
        np.r_[first[1:], len(order)], item[order],
    )


def _inside(text: Words, width: int) -> np.ndarray:
    """Which runs of ``width`` words starting at each word stay within one text."""
    n = max(len(text.code) - width + 1, 0)
    return np.arange(n) + width <= np.repeat(text.first[1:], text.counts)[:n]


def _lookup(codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``keys`` of those ``codes`` that occur there, -1 for the others."""
    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    return np.where(keys[at] == codes, at, -1)


def _count_shingles(docs: DataFrame, windows: Windows) -> dict[int, np.ndarray]:
    """How often each shingle of the windows occurs in all documents; one count per distinct shingle of the block."""
    keys = {width: np.unique(windows.shingles(width)[2]) for width in windows.widths()}
    shared = docs.sparkSession.sparkContext.broadcast(keys)  # no larger than the block

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {width: np.zeros(len(known), np.int64) for width, known in shared.value.items()}
        for batch in batches:
            for text in words(batch.column(0), ALPHANUMERIC):
                for width, known in shared.value.items():
                    at = _lookup(shingle_codes(text.code, width)[_inside(text, width)], known)
                    totals[width] += np.bincount(at[at >= 0], minlength=len(known))
        for width, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), width, np.int64)), pa.array(at.astype(np.int64)), pa.array(total[at])], ["width", "at", "n"]
            )

    found = docs.select("text").mapInArrow(count, "width long, at long, n long").groupBy("width", "at").agg(F.sum("n").alias("n"))
    counts = {width: np.zeros(len(known), np.int64) for width, known in keys.items()}
    table = found.toArrow()  # at most one row per shingle of the block
    for width in counts:
        rows = table.filter(pc.equal(table["width"], width))
        counts[width][rows["at"].to_numpy()] = rows["n"].to_numpy()
    return counts


def choose_prefixes(windows: Windows, counts: dict[int, np.ndarray]) -> Windows | None:
    """Give each window its rarest shingle; windows with a shingle that no document has are dropped."""
    key = np.zeros(len(windows.start), np.uint64)
    offset = np.zeros(len(windows.start), np.int64)
    rarest = np.zeros(len(windows.start), np.int64)
    for width in windows.widths():
        window, place, code = windows.shingles(width)
        seen = counts[width][np.searchsorted(np.unique(code), code)]
        order = np.lexsort((place, seen, window))
        first = order[np.r_[True, np.diff(window[order]) != 0]]
        key[window[first]], offset[window[first]], rarest[window[first]] = code[first], place[first], seen[first]
    left = np.flatnonzero(rarest > 0)
    if not len(left):
        return None
    left = left[np.lexsort((key[left], windows.width[left]))]
    begin = np.r_[0, windows.owner_end[:-1]]
    owned = windows.owner_end[left] - begin[left]
    owners = np.concatenate([windows.owners[begin[i] : windows.owner_end[i]] for i in left])
    return Windows(
        windows.text, windows.start[left], windows.length[left], windows.width[left], windows.items, np.cumsum(owned), owners,
        key[left], offset[left],
    )


def _same_words(text: Words, at: int, windows: Windows, window: int) -> bool:
    """Whether the window's words stand in ``text`` from word ``at`` on, letter by letter."""
    start = windows.start[window]
    for k in range(windows.length[window]):
        mine = text.data[text.begin[at + k] : text.end[at + k]].tobytes()
        if mine.lower() != windows.text.data[windows.text.begin[start + k] : windows.text.end[start + k]].tobytes().lower():
            return False
    return True


def find_windows(text: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence of the windows in a run of texts."""
    places, found = [], []
    limit = np.repeat(text.first[1:], text.counts)  # end of the text that each word is in
    floor = np.repeat(text.first[:-1], text.counts)
    for width in windows.widths():
        left, right = np.searchsorted(windows.width, [width, width + 1])
        keys = windows.key[left:right]
        codes = shingle_codes(text.code, width)
        place = np.flatnonzero(_lookup(codes, keys) >= 0)
        first = np.searchsorted(keys, codes[place], "left")
        many = np.searchsorted(keys, codes[place], "right") - first
        window = left + np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        word = np.repeat(place, many)
        start = word - windows.offset[window]
        fits = (start >= floor[word]) & (start + windows.length[window] <= limit[word])  # positional and length bounds
        start, window = start[fits], window[fits]
        for k in range(int(windows.length[window].max(initial=0))):
            longer = windows.length[window] > k
            same = np.ones(len(start), bool)
            same[longer] = text.code[start[longer] + k] == windows.text.code[windows.start[window[longer]] + k]
            start, window = start[same], window[same]
        places.append(start)
        found.append(window)
    start, window = np.concatenate(places), np.concatenate(found)
    exact = np.fromiter((_same_words(text, a, windows, w) for a, w in zip(start, window, strict=True)), bool, len(start))
    return start[exact], window[exact]


def _marker(docs: DataFrame, windows: Windows | None):
    """Column function of a text: its number of words, the spans of words that windows cover, and the items they are from."""
    # Plain values only: a broadcast value is not sent with its class.  It is no larger than a block of the benchmark.
    held = (vars(windows), vars(windows.text)) if windows else None
    shared = docs.sparkSession.sparkContext.broadcast(held and ({k: v for k, v in held[0].items() if k != "text"}, held[1]))

    @F.arrow_udf(MARKS)
    def mark(texts: pa.Array) -> pa.Array:
        windows = Windows(text=Words(**shared.value[1]), **shared.value[0]) if shared.value else None
        counts = np.zeros(len(texts), np.int64)
        spans, items = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        for text in words(texts, ALPHANUMERIC):
            counts[text.row : text.row + text.texts] = text.counts
            if windows is None:
                continue
            start, window = find_windows(text, windows)
            order = np.argsort(start, kind="stable")
            start, window = start[order], window[order]
            cuts = np.searchsorted(start, text.first)
            for i in np.flatnonzero(np.diff(cuts)):
                own, theirs = start[cuts[i] : cuts[i + 1]], window[cuts[i] : cuts[i + 1]]
                stop = np.maximum.accumulate(own + windows.length[theirs])
                opens = np.r_[True, own[1:] > stop[:-1]]
                closes = np.r_[opens[1:], True]
                spans[text.row + i] = (np.stack([own[opens], stop[closes]], axis=1) - text.first[i]).ravel().tolist()
                owners = {o for w in np.unique(theirs) for o in windows.owners[windows.owner_end[w - 1] if w else 0 : windows.owner_end[w]]}
                items[text.row + i] = sorted({windows.items[o] for o in owners})
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "spans", "items"],
        )

    return mark


def _covered(spans: Column) -> Column:
    """Number of words in an array of (start, stop, start, stop, ...) spans that may overlap."""
    pairs = F.sort_array(
        F.transform(F.sequence(F.lit(0), (F.size(spans) / 2 - 1).cast("int")), lambda i: F.struct(spans[2 * i].alias("a"), spans[2 * i + 1].alias("b")))
    )
    add = lambda done, span: F.struct(
        (done["n"] + F.greatest(span["b"] - F.greatest(span["a"], done["end"]), F.lit(0))).alias("n"), F.greatest(done["end"], span["b"]).alias("end")
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.when(F.size(spans) > 0, F.aggregate(pairs, zero, add, lambda done: done["n"])).otherwise(F.lit(0).cast("long"))


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """The items (item_id as text, text) in blocks of about ``block_bytes``, one at a time."""
    items = benchmark.filter("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    held, size = [], 0
    for name, text in items.distinct().toLocalIterator():
        held.append((name, text))
        size += len(text)
        if size >= block_bytes:
            yield held
            held, size = [], 0
    yield held


def mark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (text string, any more columns) with the passages of ``benchmark`` (item_id, text) in each text.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with
    A-Z in lower case.  A window is ``size`` consecutive words of an item, or a
    shorter item's whole text.

    Adds n_words, n_hit (words inside any occurrence of a window), items (sorted ids,
    as text, of the items with such windows) and contaminated (n_hit > 0); input
    columns of these names are replaced.  A null text has no words and holds no
    passage; items without words match nothing; a null item_id reads as empty text.
    Repeated rows are marked alike.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    marked = docs.select(*kept)
    empty = F.array()
    marked = marked.withColumns({"_spans": empty.cast("array<bigint>"), "_items": empty.cast("array<string>")})
    for block in benchmark_blocks(benchmark, block_bytes):
        windows = cut_windows(block, size) if block else None
        if windows is not None:
            windows = choose_prefixes(windows, _count_shingles(docs, windows))
        marked = marked.withColumn("_marks", _marker(docs, windows)("text")).withColumns(
            {
                "n_words": F.col("_marks.n_words"),
                "_spans": F.concat("_spans", "_marks.spans"),
                "_items": F.concat("_items", "_marks.items"),
            }
        )
    return marked.select(
        *kept,
        "n_words",
        _covered(F.col("_spans")).alias("n_hit"),
        F.array_sort(F.array_distinct("_items")).alias("items"),
        (F.size("_spans") > 0).alias("contaminated"),
    )
