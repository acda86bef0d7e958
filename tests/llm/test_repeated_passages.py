"""Repeated passages against a plain dictionary of windows, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from slotwise.llm import repeated_passages as R
from slotwise.llm.fm_index import FMIndex


def plain(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        w = (texts[i] or "").encode().split()
        keep = [True] * len(w)
        for a in range(len(w) - 19):
            window = tuple(w[a : a + 20])
            if window in seen:
                keep[a : a + 20] = [False] * 20
            seen.add(window)
        out[i] = (len(w), keep.count(False), b" ".join(x for x, k in zip(w, keep) if k).decode())
    return out


def corpus():
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcd") for _ in range(3))
    passage = [[word() for _ in range(n)] for n in (19, 20, 21, 55, 150)]
    texts = [None, "", "a", "x " * 400, "y\n" + "x\t" * 300, "p q " * 90, "é " * 25]
    for _ in range(90):
        body = [word() for _ in range(draw.choice([5, 30, 120]))]
        for p in draw.sample(passage, draw.choice([0, 1, 1, 2])):
            at = draw.randrange(len(body) + 1)
            body[at:at] = p
        texts.append(" ".join(body))
        if draw.random() < 0.2:
            texts.append(" \n".join(body))
    return {5 * i: t for i, t in enumerate(texts)}


def test_index_counts_patterns():
    text = np.random.default_rng(2).integers(1, 5, 500)
    index = FMIndex(text)
    for length in range(1, 7):
        pattern = text[40 : 40 + length]
        low, high = np.array([0]), np.array([index.n])
        for symbol in pattern[::-1]:
            low, high = index.step(np.array([symbol]), low, high)
        want = [i for i in range(len(text) - length + 1) if (text[i : i + length] == pattern).all()]
        assert sorted(index.suffixes[low[0] : high[0]]) == want


@pytest.mark.parametrize("bytes_in_index", [R.INDEXED, 3000])
def test_search_equals_plain_windows(bytes_in_index, monkeypatch):
    monkeypatch.setattr(R, "INDEXED", bytes_in_index)
    texts = corpus()
    ids, column = np.array(sorted(texts)), pa.array([texts[i] for i in sorted(texts)], pa.string())
    rows = []
    for r, place, k in zip(*R.segments(column)):
        w = texts[ids[r]].encode().split()
        first, count = place >> 7, (place & 127) >> 1
        rows.append((int(k), int(ids[r]), int(place), b" ".join(w[first : first + count + 19]).decode()))
    rows.sort()
    batches = [pa.RecordBatch.from_pylist([dict(zip(["key", "id", "place", "words"], r)) for r in rows[a : a + 9]]) for a in range(0, len(rows), 9)]
    removed = {}
    for batch in R.search_shards(iter(batches)):
        for r in batch.to_pylist():
            removed.setdefault(r["id"], []).append(r)
    for i, (n, gone, left) in plain(texts).items():
        total, kept = R._kept_words(texts[i], removed.get(i))
        assert (total, total - len(kept), b" ".join(kept).decode()) == (n, gone, left), i


def test_documents(spark):
    texts = corpus()
    rows = [(i, t, 1) for i, t in texts.items()] + [(None, texts[50], 1), (45, texts[45], 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = R.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    want = plain(texts)
    for r in got:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_words, r.n_removed, r.text) == want[r.doc_id], r.doc_id
    assert R.remove_repeated_passages(docs.limit(0)).count() == 0
