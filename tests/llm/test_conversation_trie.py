"""The trie against one that is built turn by turn in memory, on made-up chat turns."""

import hashlib
import random
import zlib

import numpy as np
from slotwise.llm.conversation_trie import add_up_components, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node_a string"


def plain_trie(rows):
    own = {}
    for conv, turn, role, text in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    members = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        built = own.get(c - c % 100, [])[:h] + turns[h:]
        for d in range(len(built) + 1):
            members.setdefault(tuple(built[:d]), []).append((c, len(built)))
    out = {}
    for node, convs in sorted(members.items(), key=lambda item: -len(item[0])):
        children = [n for n in out if len(n) == len(node) + 1 and n[:-1] == node]
        spared = (len(convs) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c, size in sorted(convs) if size == len(node))
        out[node] = (
            min(convs)[0],
            len(node),
            min(members[node[:-1]])[0] if node else None,
            len(convs),
            len(children),
            sum(out[n][5] for n in children) or 1,
            spared + sum(out[n][6] for n in children),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=str)


def trie(spark, rows, **options):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    return sorted((tuple(r) for r in prefix_trie(df, **options).collect()), key=str)


def chats():
    draw = random.Random(4)
    rows = []
    for conv in [*range(0, 60), *range(130, 150), 200, 205, 399]:
        for turn in range(draw.randint(1, 6)):
            rows.append((conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["hi", "hé 👧", "", None])))
    rows += [(200, t, "user", f"turn {t}") for t in range(10, 90)]  # one long conversation
    rows += [(7, None, "system", "first"), (7, None, "system", "first"), (9, 2, "user", "x"), (9, 2, "user", "x")]
    return [r for i, r in enumerate(rows) if (r[0], r[1]) not in {q[:2] for q in rows[:i]} or r in rows[:i]]


def test_trie_equals_plain_one(spark):
    rows = chats()
    want = plain_trie(rows)
    assert trie(spark, rows + [(None, 1, "user", "no conversation")]) == want
    assert trie(spark, rows, small=60) == want  # large components are cut by joins


def test_one_and_no_conversation(spark):
    for rows in ([(1, 0, "user", "a")], [(1, 0, "user", "a"), (1, 1, "user", None)]):
        assert trie(spark, rows) == plain_trie(rows)
    assert trie(spark, []) == []


def test_totals_of_random_forests():
    draw = random.Random(8)
    for reach in (1, 3, 1000):  # paths, slim trees and stars
        parent = [-1 if i == 0 or draw.random() < 0.02 else draw.randint(max(0, i - reach), i - 1) for i in range(400)]
        values = np.array([[draw.randint(0, 9), 1] for _ in parent])
        want = values.copy()
        for i in range(len(parent) - 1, -1, -1):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
        assert (add_up_components(parent, want[:, 1].tolist(), values) == want).all()
