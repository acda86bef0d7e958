"""Token counts against the tokenizer on whole texts, and what the cache spares."""

import random

import pytest

from slotwise.llm import token_counts
from slotwise.llm.token_counts import WordCounter, count_tokens, read_tokenizer, tokenizer

SCHEMA = "doc_id long, text string, n_tokens string, text_digest string"


@pytest.fixture(scope="module")
def built():
    return tokenizer(read_tokenizer(None))


def whole(built, text):
    return len(built.encode(text or "", add_special_tokens=False))


def test_words_add_up_to_whole_texts(built):
    draw = random.Random(1)
    parts = [*" \t\n\r\x0b\x0c\x1c\x85\xa0aAbé́'sStT123.!<|>ΣİßДжñ", "<|endoftext|>", "<|STARTOFTEXT|>", "'re", "​", "　"]
    counter = WordCounter(built, known_words=50)
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert counter.count(text.encode()) == whole(built, text), repr(text)


def test_long_texts(built, monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE", 100)
    text = " ".join(["some", "words,", "don't\n"] * 500)
    assert WordCounter(built).count(text.encode()) == whole(built, text)
    assert WordCounter(built).count(b" " * 3_000_000 + b"x") == 1


def test_counts_and_cache(spark, tmp_path, built, monkeypatch):
    texts = [None, "", "  ", "one two", "one  two\n", "One two <|endoftext|>", "word " * 2049, "word " * 2048, "é"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "one two", "", ""), (3, "one two", "", "")], SCHEMA)
    cache = str(tmp_path / "cache")
    want = sorted(
        (str(r.doc_id), len((r.text or "").encode()), whole(built, r.text), whole(built, r.text) > 2048) for r in docs.collect()
    )
    got = lambda df: sorted((str(r[0]), *r[1:]) for r in df.collect())
    assert got(count_tokens(docs, cache)) == want
    stored = spark.read.parquet(cache).count()
    assert stored == 8  # null and "" share one count, and so do three rows of "one two"
    assert got(count_tokens(docs, cache)) == want
    assert spark.read.parquet(cache).count() == stored
    more = spark.createDataFrame([(1, "one two", "", ""), (2, "new text", "", "")], SCHEMA)
    assert got(count_tokens(more, cache)) == [("1", 7, 2, False), ("2", 8, 2, False)]
    assert spark.read.parquet(cache).count() == stored + 1


def test_empty_table(spark, tmp_path):
    assert count_tokens(spark.createDataFrame([], SCHEMA), str(tmp_path / "cache")).count() == 0
