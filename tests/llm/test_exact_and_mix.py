"""Exact copies, source mixing, token round trips and the pipeline, on small made-up rows."""

import base64
import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotwise.llm import bpe
from slotwise.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, drop_copies, find_copies
from slotwise.llm.mixing import mix_sources, repeat_documents


def test_copies_equal_sql(spark, sf01):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{sf01}/documents.parquet'")
    want = sorted(duckdb.sql(DOCUMENT_COPIES_SQL).fetchall())
    assert sorted(tuple(r) for r in document_copies(spark, sf01).collect()) == want
    assert any(r[2] > 1 for r in want)


@pytest.mark.parametrize("log2_bits", [15, 26])
def test_copies_by_hand(spark, log2_bits):
    texts = ["a b", "a \t\n b", " a b", None, "", " ", "a\x0b\x0cb", "é  b", "é b", "a b"]
    rows = [(10 - i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "y"), (None, "only", "y"), (10, "a b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    groups = defaultdict(list)
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for i, t, _ in rows:
        groups[norm(t)].append(i)
    want = []
    for i, t, _ in rows:
        ids = [x for x in groups[norm(t)] if x is not None]
        keep = min(ids) if ids else None
        want.append((i, keep, len(groups[norm(t)]), i == keep, hashlib.sha256(norm(t).encode()).hexdigest()))
    assert sorted(map(tuple, find_copies(docs, log2_bits=log2_bits).collect()), key=str) == sorted(want, key=str)
    assert drop_copies(docs).columns == docs.columns
    assert {r.doc_id for r in drop_copies(docs).collect()} == {w[1] for w in want}
    assert find_copies(docs.limit(0)).count() == 0


def plain_targets(sizes, budget=1.5, epochs=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), budget * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > epochs * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = epochs * sizes[s]
            open_.discard(s)
        left = budget * sum(sizes.values()) - sum(target.values())
    return target


def test_mix_reaches_capped_targets(spark):
    rows = []
    for s, n in (("b", 400), ("a", 40), (None, 60), ("c", 300), ("B", 5), ("z", 1)):
        rows += [(len(rows) + i, "w " * (1 + (i * 37) % 90) if i else "long " * 700, s) for i in range(n)]
    rows += [(5000, None, "empty"), (5001, " ", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, t, s in rows:
        n = len((t or "").split())
        assert got[i].size == n and got[i].taken <= 2 * n
        sizes[s] += n
        taken[s] += got[i].taken
    for s, want in plain_targets(sizes).items():
        mine = [got[i] for i, _, x in rows if x == s]
        assert all(abs(r.target - want) < 1e-6 and r.source_size == sizes[s] for r in mine)
        assert abs(taken[s] - want) <= 46 or s in ("B", "z"), s
    assert {r.doc_id: r.taken for r in mix_sources(docs.repartition(7)).collect()} == {i: r.taken for i, r in got.items()}
    repeated = repeat_documents(docs.withColumn("_copy", F.lit("y")))
    assert repeated.where("_copy = 'y'").count() == sum(r.copies for r in got.values())
    assert mix_sources(docs.limit(0)).count() == 0


def test_token_ids_decode_to_bytes(spark):
    texts = [None, "", "It's  a test\n\n 12 é \U0001f600", " x" * 90_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.decode_texts(bpe.encode_texts(docs)).collect():
        assert bytes(r.bytes) == (texts[r.doc_id] or "").encode()
    split = spark.createDataFrame([(bpe.encoding(bpe.read_ranks(None)).encode_ordinary("\U0001f9ff")[:1],), (None,)], "token_ids array<int>")
    first, none = [r.bytes for r in bpe.decode_texts(split).collect()]
    assert "\U0001f9ff".encode().startswith(bytes(first)) and none is None
    coded = corpus_pipeline.encode(spark, docs, "")
    assert coded.columns == ["doc_id", "token_ids"]
    assert sorted(coded.collect()) == sorted(bpe.encode_texts(docs).collect())


def test_encoding_ends_when_ids_do_not_decode_to_their_text(spark, tmp_path):
    """The made-up rank file gives two letters the same id."""
    ranks = [f"{base64.b64encode(bytes([b])).decode()} {b if b != ord('b') else ord('a')}" for b in range(256)]
    (tmp_path / "ranks").write_text("\n".join(ranks))
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    with pytest.raises(Exception):
        bpe.encode_texts(docs, ranks_path=str(tmp_path / "ranks")).collect()


def test_long_white_space():
    enc = bpe.encoding(bpe.read_ranks(None))
    for space in (" ", "\n", "\t \u3000"):
        for text in (space * 1500, "a" + space * 1500 + "b", space * 1500 + " b" + space * 1200, "x\x1c" + space * 1100 + "\nb  c"):
            assert bpe.encode(enc, text) == enc.encode_ordinary(text)
    for text in (" " * 3_000_000, "\n" * 3_000_000 + "a", "a" + " " * 3_000_000 + "b"):
        assert enc.decode_bytes(bpe.encode(enc, text)) == text.encode()


def test_tokens_round_trip(spark):
    texts = [None, "", " ", "It's  a test\n\n 12 é \U0001f600", "<|endoftext|>", "ab" * 9000, " x" * 9000 + "  " * 99 + "y  z   q"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "a")], "doc_id long, text string")
    enc = bpe.encoding(bpe.read_ranks(None))
    for r in bpe.token_digests(docs).collect():
        text = "a" if r.doc_id is None else texts[r.doc_id] or ""
        ids = enc.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    for text in filter(None, texts):
        for size in (1, 3, 50):
            assert "".join(bpe.parts(text, size)) == text
            assert [i for p in bpe.parts(text, size) for i in enc.encode_ordinary(p)] == enc.encode_ordinary(text)


def test_pipeline_stages_keep_their_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == [c for c in docs.columns if c != "text"] + ["token_ids"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()


def test_stages_on_odd_and_no_rows(spark):
    rows = [(1, None, "a", 0), (1, None, "a", 0), (None, "two words", None, 1), (3, "two  words", "b", 2), (4, "", "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _size int")
    for name, stage in corpus_pipeline.STAGES[1:]:
        for table in (docs, docs.limit(0)):
            result = stage(spark, table, "")
            assert set(docs.columns) - {"text"} <= set(result.columns), name
            assert (result.count() > 0) == (table is docs), name
