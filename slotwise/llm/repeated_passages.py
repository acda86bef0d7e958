"""Remove passages that occurred earlier in the corpus, with an FM-index per shard.

A window is ``WINDOW`` consecutive words of a document. A word goes when it lies
in a window whose words also start at an earlier place.

Shards are made by content, so that every window meets its repeats in one shard
and each document is streamed past one index, not past all of them. A window is
filed under the smallest hash of the six-word runs in it. Neighbouring windows
mostly share it and travel together as one segment. A run that only one segment
has cannot belong to a repeated window, and those segments, the bulk of an
ordinary corpus, are dropped before any text moves. So are whole documents that
copy an earlier one: each of their windows is a repeat.

Inside a shard, the segments are indexed, and each is searched backwards, one
word at a time, through the wavelet matrix. The range of matches is widened to
the last 19 words before each step, so after it the range holds all
occurrences of one whole window. A window is reported when the first
of them is an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.exact_dedup import find_copies
from slotwise.llm.fm_index import FMIndex
from slotwise.llm.tables import read_table, saved
from slotwise.llm.word_hashes import grams, mix, words
from slotwise.session import ship_package

WINDOW = 20
RUN = 6
LONGEST = 63  # windows in one segment
INDEXED = 3_000_000  # bytes of text in one index
ROWS = 256


def segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place, key) of each segment of the texts.

    A place is the first word times 128, plus twice the number of windows, plus
    1 if the segment has its smallest run more than once and may repeat itself.
    """
    hashes, offsets = words(texts)
    runs = low = grams(hashes, RUN)
    span = WINDOW - RUN + 1  # runs in a window
    width = 1
    while width * 2 <= span:
        low = np.minimum(low[: len(low) - width], low[width:])
        width *= 2
    if len(low) > span - width:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    row = np.repeat(np.arange(len(texts)), np.maximum(0, np.diff(offsets) - WINDOW + 1))
    windows = np.maximum(0, np.diff(offsets) - WINDOW + 1)
    at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    key = low[offsets[row] + at] if len(row) else np.zeros(0, np.uint64)
    new = np.ones(len(row), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    # Long segments are cut, so that no text, however monotonous, makes one that is unbounded.
    since = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0)) if len(row) else at
    first = np.flatnonzero(new | (since % LONGEST == 0))
    count = np.diff(np.append(first, len(row)))
    start, low = offsets[row[first]] + at[first], key[first]
    left, right = np.full(len(first), span), np.zeros(len(first), dtype=np.int64)
    for d in range(span):
        left = np.where((left == span) & (runs[start + d] == low), d, left)
        right = np.where(runs[start + count - 1 + d] == low, d, right)
    twice = left != right + count - 1
    return row[first], at[first] * 128 + count * 2 + twice, mix(low).view(np.int64)


def find_segments(docs: DataFrame) -> DataFrame:
    """``id, key, place`` of every segment of the documents ``(id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                row, place, key = segments(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(key), pa.array(place)], names=["id", "key", "place"]
                )

    return docs.mapInArrow(run, "id long, key long, place long")


def cut_segments(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, id, place, words``: the words of the wanted segments, joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = part.column(2)
                keys, places = found.flatten().field(0), found.flatten().field(1)
                counts = found.value_lengths().to_numpy()
                bounds = iter(places.to_pylist())
                cut = []
                for text, n in zip(part.column(1), counts.tolist()):
                    tokens = text.as_py().encode().split()
                    for _ in range(n):
                        place = next(bounds)
                        cut.append(b" ".join(tokens[place >> 7 : (place >> 7) + ((place & 127) >> 1) + WINDOW - 1]))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
                yield pa.RecordBatch.from_arrays(
                    [keys, ids, places, pa.array(cut, pa.binary()).cast(pa.string())], names=["key", "id", "place", "words"]
                )

    listed = wanted.groupBy("id").agg(F.collect_list(F.struct("key", "place")).alias("found"))
    return docs.join(listed, "id").select("id", "text", "found").mapInArrow(run, "key long, id long, place long, words string")


def earlier_windows(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word of the indexed text, whether a window starts there that also starts at an earlier segment or word.

    ``codes`` are the words of all segments in corpus order, each segment closed by the symbol 1.
    """
    index = FMIndex(codes)
    repeated = np.zeros(len(codes), dtype=bool)
    # Ranges of suffixes that share 19 words, and the first occurrence of those that share 20.
    edges = np.flatnonzero(~index.same_prefix(WINDOW - 1))
    group = np.cumsum(~index.same_prefix(WINDOW - 1)) - 1
    edges = np.append(edges, index.n)
    whole = ~index.same_prefix(WINDOW)
    earliest = np.minimum.reduceat(index.suffixes, np.flatnonzero(whole))
    window = np.cumsum(whole) - 1

    order = np.argsort(starts - ends, kind="stable")  # longest first, so the ones still searched are a prefix
    starts, ends = starts[order], ends[order]
    low, high = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), index.n, dtype=np.int64)
    length = ends - starts
    for done in range(int(length[0]) if len(length) else 0):
        live = int(np.searchsorted(-length, -done))
        at = ends[:live] - 1 - done
        if done >= WINDOW:
            wide = group[low[:live]]
            low[:live], high[:live] = edges[wide], edges[wide + 1]
        low[:live], high[:live] = index.step(codes[at], low[:live], high[:live])
        if done >= WINDOW - 1:
            repeated[at] = earliest[window[low[:live]]] < at
    return repeated


def _first_rows(key: np.ndarray, document: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Rows that do not repeat the segment before them, as repeated documents do."""
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (document[1:] != document[:-1]) | (place[1:] != place[:-1])
    return new


class Shard:
    """Searches segments that arrive sorted by key, document and place.

    Keys are indexed together until an index is full. A key that alone is larger
    is indexed in turns, and fingerprints of its windows are carried on.
    """

    def __init__(self):
        self.key, self.seen = None, np.zeros(0, dtype=np.uint64)

    def search(self, table: pa.Table, goes_on: bool) -> pa.RecordBatch:
        """``id, start, stop``: runs of words to remove. ``goes_on``: the last key has more segments to come."""
        key, document, place = (table[c].to_numpy() for c in ("key", "id", "place"))
        new = _first_rows(key, document, place)
        table, key, document, place = table.filter(pa.array(new)), key[new], document[new], place[new]
        texts = table["words"].combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        tokens = pc.split_pattern(texts, " ")
        length = tokens.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(length + 1) - 1
        starts = ends - length
        codes = np.ones(int(ends[-1]) + 1, dtype=np.int64)
        inside = np.ones(len(codes), dtype=bool)
        inside[ends] = False
        codes[inside] = pc.dictionary_encode(tokens.flatten()).indices.to_numpy() + 2
        repeated = earlier_windows(codes, starts, ends)
        if goes_on or self.key == key[0]:
            repeated |= self._carry(texts, key, starts, length, len(codes))

        run = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
        first, last = run[::2], run[1::2]
        segment = np.searchsorted(starts, first, side="right") - 1
        start = (place[segment] >> 7) + first - starts[segment]
        return pa.RecordBatch.from_arrays(
            [pa.array(document[segment]), pa.array(start), pa.array(start + last - first + WINDOW - 1)], names=["id", "start", "stop"]
        )

    def _carry(self, texts: pa.Array, key: np.ndarray, starts: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
        """Windows of the first key that an earlier turn has seen; remember those of the last key."""
        hashes, offsets = words(texts)
        prints = grams(hashes, WINDOW)
        count = length - WINDOW + 1
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        prints = prints[np.repeat(offsets[:-1], count) + within]
        owner = np.repeat(key, count)
        known = np.zeros(n, dtype=bool)
        if self.key == key[0]:
            known[(np.repeat(starts, count) + within)[(owner == key[0]) & np.isin(prints, self.seen)]] = True
        old = self.seen if self.key == key[-1] else self.seen[:0]
        self.key, self.seen = int(key[-1]), np.union1d(old, prints[owner == key[-1]])
        return known


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, waiting, size = Shard(), [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        size += batch.column(3).nbytes
        if size < INDEXED:
            continue
        table = pa.Table.from_batches(waiting)
        key = table["key"].to_numpy()
        whole = int(np.searchsorted(key, key[-1]))  # all but the last key, which may go on
        cut = whole or len(key)
        yield shard.search(table.slice(0, cut), goes_on=not whole)
        waiting = table.slice(cut).to_batches()
        size = sum(b.column(3).slice(0).nbytes for b in waiting)
    if waiting and sum(b.num_rows for b in waiting):
        yield shard.search(pa.Table.from_batches(waiting), goes_on=False)


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """``id, removed``: runs (start, stop) of words to remove, for documents ``(id, text)`` with ids that have any."""
    ordered = Window.partitionBy("key").orderBy("id", "place")
    found = find_segments(docs)
    again = F.lag("id").over(ordered).isNotNull() | F.lead("id").over(ordered).isNotNull() | (F.col("place") % 2 == 1)
    wanted = found.withColumn("again", again).where("again").drop("again")
    shards = cut_segments(docs, wanted).repartition("key").sortWithinPartitions("key", "id", "place")
    return (
        shards.mapInArrow(search_shards, "id long, start long, stop long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("removed"))
    )


def copied_documents(docs: DataFrame) -> DataFrame:
    """Ids of the documents ``(id, text)`` whose text an earlier one has too."""
    copies = find_copies(docs, "id", "text").groupBy(F.col("doc_id").alias("id")).agg(F.bool_or("kept").alias("stays"))
    return saved(copies.where("not stays").select("id"), "copied-documents")


def _kept_words(text: str | None, removed: list[dict] | None, copied: bool | None = None) -> tuple[int, list[bytes]]:
    tokens = (text or "").encode().split()
    if copied and len(tokens) >= WINDOW:
        return len(tokens), []
    if not removed:
        return len(tokens), tokens
    keep = np.ones(len(tokens), dtype=bool)
    for r in removed:
        keep[r["start"] : r["stop"]] = False
    return len(tokens), [tokens[i] for i in np.flatnonzero(keep)]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every row's text without passages that occurred earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Windows are judged on the input, not on what is left. The kept words are
    joined by one space. A null text has no words. A row without an id is left
    whole and counts for no other row. Rows that repeat an id count as one
    document. Other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                kept = [_kept_words(t.as_py(), r.as_py(), c.as_py()) for t, r, c in zip(*part.columns[1:])]
                n = np.array([n for n, _ in kept])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(n),
                        pa.array(n - np.array([len(k) for _, k in kept])),
                        pa.array([b" ".join(k) for _, k in kept], pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    # The same filter as in the search, so that both joins read one shuffle of the texts.
    known = rows.where("id is not null")
    copied = copied_documents(known)
    found = find_repeated_passages(known.join(copied, "id", "left_anti"))
    return (
        known.join(found, "id", "left")
        .join(copied.withColumn("copied", F.lit(True)), "id", "left")
        .select("id", "text", "removed", "copied")
        .unionByName(rows.where("id is null"), allowMissingColumns=True)
        .mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")
    )


def document_passages(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, path, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
