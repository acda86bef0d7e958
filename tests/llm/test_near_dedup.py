"""Near-duplicate groups against all pairs, on small made-up texts."""

import random

from slotwise.llm.components import connected_components
from slotwise.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text):
    w = bytes(text or "", "utf8").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                label[max(x, y)] = min(x, y)
    return {i: root(i) for i in texts}, sets


def corpus():
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(3))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one two", "One  TWO", "one two three", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = [word() for _ in range(draw.choice([12, 60, 200, 400]))]
        if draw.random() < 0.5:
            base += passage
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 6, 10])):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if draw.random() < 0.4 else base
    draw.shuffle(texts)
    return {7 * i + 3: t for i, t in enumerate(texts)}


def test_groups_equal_all_pairs(spark):
    texts = corpus()
    want, sets = plain_components(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, sketch string")
    got = {r.doc_id: r for r in find_near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(want.values())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (4, "a b"), (2, None)], "doc_id long, text string")
    got = [tuple(r) for r in find_near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 1, None, True)] * 2 + [(4, 1, 4, True)] * 2 + [(2, 0, 2, True)], key=str)
    assert find_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
