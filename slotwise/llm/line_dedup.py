"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Lines with equal sets are settled by one
aggregation. For the rest, the words of each line are ordered by rarity in the
corpus. Two sets with a Jaccard similarity of at least ``t`` share a word among
the first ``n - ceil(t * n) + 1`` of each, so only those are joined. Set sizes,
the places of the shared word and the parity of the words in each of 128 classes
rule out nearly all pairs of unlike lines, and the full sets decide. The earliest
line with a word is compared with all others first; what
that does not settle is compared with the lines in between. So thousands of
variants of one line cost about one comparison each. Both comparisons read one
table of rare words, stored in buckets by word. The words are shuffled only when
the first comparison settles too many lines to send their places to every task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.tables import read_table, saved
from slotwise.session import work_dir

BUCKETS = 1 << 18  # counters of word frequency; every word of every line is counted in one
FEW = 1_000_000  # places of lines that are sent to every task, some 100 MB at most
LINES_PER_FILE = 250_000  # lines for each bucket of the stored words
SIMILARITY = 0.75
SPACE = "[ \t\x0b\x0c\r\n]+"


def word_hashes(line: Column) -> Column:
    """Distinct hashes of a line's words, A-Z folded; white space is ASCII."""
    words = F.transform(F.split(F.lower(line), SPACE), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(words), F.xxhash64(F.lit("")))


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, at, line`` for every line; a null text has none."""
    return docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))


def rarity(texts: DataFrame) -> Column:
    """A literal array: for each bucket of words, a class from 0 (rarest) by how often its words occur."""
    words = texts.select(F.explode(F.split(F.lower("text"), SPACE)).alias("word"))
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).alias("bucket")).count()
    classes = ["0"] * BUCKETS
    for r in counts.select("bucket", F.floor(F.log2("count") * 2).cast("int").alias("c")).collect():
        classes[r.bucket] = str(r.c)
    return F.split(F.lit(",".join(classes)), ",").cast("array<long>")


def needed(n: Column, m: Column, t: float) -> Column:
    """Words that sets of sizes ``n`` and ``m`` must share."""
    return F.ceil((n + m) * (t / (1 + t)) - 1e-9)


def signatures(docs: DataFrame, id_col: str, text_col: str, t: float) -> DataFrame:
    """``id, at, key, n, odd, odd2, prefix``: a 128-bit key of a line's word set, its size, its parities, and its rarest words in order.

    Words in ``prefix`` are 32-bit hashes. Two words that share one only add a pair to compare.
    """
    ranks = rarity(docs.select(F.col(text_col).alias("text")))
    code = lambda h: F.shiftleft(F.get(ranks, F.pmod(h, F.lit(BUCKETS)).cast("int")), 56) + h.bitwiseAND(F.lit((1 << 56) - 1))
    words = F.sort_array(F.transform(word_hashes(F.col("line")), code)).alias("words")
    n = F.size("words")
    return lines_of(docs, id_col, text_col).select("id", "at", words).select(
        "id",
        "at",
        F.struct(F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b")).alias("key"),
        n.alias("n"),
        parities(0).alias("odd"),
        parities(1).alias("odd2"),
        F.slice("words", 1, (n - F.ceil(n * t - 1e-9) + 1).cast("int")).alias("prefix"),
    ).withColumn("prefix", F.transform("prefix", lambda w: F.shiftright(F.shiftleft(w, 32), 32).cast("int")))


def parities(half: int) -> Column:
    """For 64 of 128 classes of words, a bit that says whether ``words`` has an odd number of that class."""
    mine = lambda w: F.shiftright(w, 6).bitwiseXOR(F.lit(half)).bitwiseAND(F.lit(1))
    bit = lambda w: F.call_function("shiftleft", mine(w), w.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate("words", F.lit(0).cast("long"), lambda odd, w: odd.bitwiseXOR(bit(w)))


def _may_match(a: str, b: str, t: float) -> Column:
    """Length, positional and parity filters on two prefix rows ``(n, p, odd, odd2)`` that share a word.

    A class with different parities holds at least one word that only one of the lines has.
    """
    na, nb, pa, pb = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.p"), F.col(f"{b}.p")
    differ = lambda c: F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")))
    shared = needed(na, nb, t)
    return (
        (F.least(na, nb) >= F.greatest(na, nb) * t - 1e-9)
        & (1 + F.least(na - pa, nb - pb) >= shared)
        & (differ("odd") + differ("odd2") <= na + nb - 2 * shared)
    )


def listed(sets: DataFrame) -> DataFrame:
    """A row for each of the rarest words of each set, with its place ``p`` from 1."""
    rows = sets.select("o.id", "o.at", "n", "odd", "odd2", F.posexplode("prefix").alias("p", "word"))
    return rows.withColumn("p", F.col("p") + 1)


@contextmanager
def stored_by_word(words: DataFrame, buckets: int) -> Iterator[DataFrame]:
    """``words`` as a table in buckets by ``word``: windows and joins over a word read it without a shuffle.

    The table's name is gone afterwards; its files stay in the shared folder, as those of ``saved`` do.
    """
    spark, name = words.sparkSession, f"line_words_{uuid.uuid4().hex}"
    table = words.write.option("path", work_dir(spark, "line-words")).option("compression", "zstd")
    table.bucketBy(buckets, "word").saveAsTable(name, format="parquet")
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def sent_if_few(rows: DataFrame) -> DataFrame:
    """Saved ``rows`` to look up: sent to every task when at most ``FEW``, else left to a shuffled join."""
    return F.broadcast(rows) if rows.count() <= FEW else rows


def confirm(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, t: float) -> DataFrame:
    """The later lines (``line``) of the pairs ``(earlier, line)`` whose full word sets reach the similarity."""
    pairs = saved(pairs.distinct(), "line-pairs")
    places = saved(pairs.select(F.explode(F.array("earlier", "line")).alias("o")).distinct(), "line-places")
    # Only lines in pairs are shuffled, as texts, which take less room than the hashes of their words.
    texts = lines_of(docs, id_col, text_col).select(F.struct("id", "at").alias("o"), "line")
    texts = saved(texts.join(sent_if_few(places), "o", "left_semi").dropDuplicates(["o"]), "line-texts")
    x, y = (texts.select(F.col("o").alias(f"_{c}"), F.col("line").alias(c)) for c in "xy")
    both = pairs.join(x, F.col("line") == F.col("_x")).join(y, F.col("earlier") == F.col("_y"))
    both = both.select("line", word_hashes(F.col("x")).alias("x"), word_hashes(F.col("y")).alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= needed(F.size("x"), F.size("y"), t)).select("line").distinct()


def find_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``doc_id, n_lines, removed``: the numbers (from 0) of the lines that go, in order.

    A line goes when an earlier line, by document id and then place, has a word
    set with a Jaccard similarity of at least ``similarity``, whether or not that
    line goes itself. That holds for lines of any length; only lines without words stay.
    A null text has no lines. A row without an id keeps its lines, which count for
    no other row. Rows that repeat an id count as one document. Other columns are
    ignored; an empty table gives an empty result.
    """
    known = docs.where(F.col(id_col).isNotNull())
    # Blank lines are dropped after the write: a filter before it would split every line twice.
    rows = saved(signatures(known, id_col, text_col, similarity), "line-signatures", compression="zstd").where(F.col("n") > 0)
    place = F.struct("id", "at")
    same = [F.first(c).alias(c) for c in ("n", "odd", "odd2", "prefix")]
    words = listed(rows.groupBy("key").agg(F.min(place).alias("o"), *same))
    with stored_by_word(words, 12 + rows.count() // LINES_PER_FILE) as words:
        by_word = Window.partitionBy("word").orderBy("id", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        first = F.first(F.struct("id", "at", "n", "p", "odd", "odd2")).over(by_word)
        first_pairs = words.withColumn("f", first).withColumn("o", place).alias("a")
        earliest = F.struct("f.id", "f.at")
        first_pairs = first_pairs.where((F.col("o") != earliest) & _may_match("a", "a.f", similarity))
        first_pairs = first_pairs.select(earliest.alias("earlier"), F.col("o").alias("line"))
        near = saved(confirm(first_pairs, docs, id_col, text_col, similarity), "near-lines")
        # What its earliest line did not settle may still match a line in between.
        settled = sent_if_few(near).select(F.col("line.id").alias("_i"), F.col("line.at").alias("_at"))
        marked = words.join(settled, (F.col("id") == F.col("_i")) & (F.col("at") == F.col("_at")), "left")
        marked = marked.withColumn("open", F.col("_i").isNull()).drop("_i", "_at")
        a, b = F.struct("a.id", "a.at"), F.struct("b.id", "b.at")
        # Each pair is met once, the shorter line as ``a``.
        between = marked.alias("a").join(marked.alias("b"), "word").where(
            (F.col("a.n") <= F.col("b.n"))
            & _may_match("a", "b", similarity)
            & ((F.col("a.n") < F.col("b.n")) | (a < b))
            & F.when(a < b, F.col("b.open")).otherwise(F.col("a.open"))
        )
        between = between.select(F.least(a, b).alias("earlier"), F.greatest(a, b).alias("line"))
        more = confirm(between, docs, id_col, text_col, similarity)

    # All lines of a set go with its first one; without it, all but the first.
    fate = (
        rows.groupBy("key").agg(F.min(place).alias("o"), F.count("*").alias("lines"))
        .join(near.unionByName(more), F.col("o") == F.col("line"), "left")
        .select("key", "o", "lines", F.col("line").isNotNull().alias("all_go"))
        .where("all_go or lines > 1")
    )
    gone = (
        rows.select("key", "id", "at").join(fate, "key")
        .where(F.col("all_go") | (F.struct("id", "at") != F.col("o")))
        .groupBy(F.col("id").alias("_i"))
        .agg(F.sort_array(F.collect_set("at")).alias("_removed"))
    )
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0)).alias("n_lines"))
        .join(gone, F.col("doc_id") == F.col("_i"), "left")
        .select(
            "doc_id",
            F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce("_removed", F.expr("cast(array() as array<int>)")).alias("removed"),
        )
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the repeated lines cut out of the text."""
    gone = find_repeated_lines(docs, id_col, text_col, **options).where(F.size("removed") > 0)
    gone = gone.select(F.col("doc_id").alias("_i"), F.col("removed").alias("_removed")).dropDuplicates(["_i"])
    lines = F.transform(
        F.split(docs[text_col], "\n"), lambda x, i: F.when(~F.array_contains(F.col("_removed"), i), x)
    )
    text = F.when(F.col("_i").isNull(), docs[text_col]).otherwise(F.array_join(lines, "\n"))
    return docs.join(gone, docs[id_col] == F.col("_i"), "left").select(
        *[text.alias(c) if c == text_col else docs[c] for c in docs.columns]
    )


def document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Repeated lines in all documents."""
    return find_repeated_lines(read_table(spark, path, "documents"))
