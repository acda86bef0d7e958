"""Repeated lines against all pairs of lines, on small made-up texts."""

import random

from slotwise.llm import line_dedup
from slotwise.llm.line_dedup import drop_repeated_lines, find_repeated_lines


def plain(texts):
    seen, out = [], {}
    for i in sorted(texts):
        out[i] = []
        for at, line in enumerate(texts[i].split("\n") if texts[i] is not None else []):
            s = set(line.lower().split())
            if not s:
                continue
            if any(4 * len(s & o) >= 3 * len(s | o) for o in seen):
                out[i].append(at)
            seen.append(s)
    return out


def test_lines_equal_all_pairs(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(3))
    stock = [[word() for _ in range(n)] for n in (4, 5, 9, 10, 11, 20, 20, 40, 41, 60)]
    texts = {0: None, 3: "", 6: "\n\n", 9: "A b c d e\na  b\tc d E\nb a c d e f"}
    for i in range(60):
        lines = []
        for _ in range(draw.randint(1, 6)):
            line = list(draw.choice(stock)) if draw.random() < 0.6 else [word() for _ in range(draw.randint(1, 30))]
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                line[draw.randrange(len(line))] = word()
            lines.append(" ".join(line))
        texts[12 + 3 * i] = "\n".join(lines)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(None, texts[12], 0)], "doc_id long, text string, line int")
    want = plain(texts)
    got = find_repeated_lines(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert r.removed == want.get(r.doc_id, []), r.doc_id
        if r.doc_id is not None:
            assert r.n_lines == (0 if texts[r.doc_id] is None else texts[r.doc_id].count("\n") + 1)
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    for i, t in texts.items():
        assert left[i] == (None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if at not in want[i]))
    assert find_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_and_lines_with_one_changed_word(spark):
    texts = {
        1: "Thank you\n\nRead more\nopen daily from nine to six except on Sundays",
        2: "thank you\n\nRead less\nopen daily from nine to five except on Sundays",
        3: "Sauna\nRead more\nSauna",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.removed for r in find_repeated_lines(docs).collect()} == {1: [], 2: [0, 3], 3: [1, 2]}


def test_long_unlike_lines_are_not_compared(spark, monkeypatch):
    draw = random.Random(4)
    # Made up for the test: long lines over one small vocabulary, so that every word stands in several.
    lines = [" ".join(f"w{draw.randrange(1500)}" for _ in range(120)) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(lines), (150, lines[7] + " end")], "doc_id long, text string")
    compared, confirm = [], line_dedup.confirm

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(line_dedup, "confirm", counted)
    assert [r.doc_id for r in find_repeated_lines(docs).where("size(removed) > 0").collect()] == [150]
    assert sum(compared) <= 2


def test_rare_words_are_stored_once_and_not_shuffled(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"made up line {i} for a test") for i in range(40)], "doc_id long, text string")
    plans, confirm = [], line_dedup.confirm

    def seen(pairs, *rest):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return confirm(pairs, *rest)

    monkeypatch.setattr(line_dedup, "confirm", seen)
    before = {t.name for t in spark.catalog.listTables()}
    assert find_repeated_lines(docs).count() == 40
    assert len(plans) == 2 and not any("Exchange hashpartitioning(word" in p for p in plans)
    assert {t.name for t in spark.catalog.listTables()} == before
