"""The quality model on made-up texts: gradients, held-out accuracy and odd rows."""

import random

import numpy as np
import pyarrow as pa

from slotwise.llm.quality import AttentionModel, encode_passages, fit_quality, keep_good, score_quality, spread, train


def texts(n, seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeiourtnsl") for _ in range(draw.randint(2, 8)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(draw.randint(5, 400))]
        bad = i % 3 == 0
        if bad:
            at = draw.randrange(len(words))
            words[at:] = [w.upper() + "!!" for w in words[at:]] + ["BUY!!"] * 20
        rows.append((i, " ".join(words), int(not bad)))
    return rows


def test_gradients_match_differences():
    codes, bags = encode_passages(pa.array([t for _, t, _ in texts(6, 1)] + ["", None]))
    labels = np.array([0, 1, 1, 0, 1, 1, 1, 0.0])
    model = train(codes, bags, labels, steps=3)
    exact = model.gradients(codes, bags, labels)

    def loss():
        p = model.score(codes, bags)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, value in model.weights.items():
        at = np.unravel_index(value.size // 2, value.shape)
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        down = loss()
        value[at] += 1e-5
        assert abs((up - down) / 2e-5 - exact[name][at]) < 1e-6, name


def test_held_out_accuracy_and_odd_rows(spark):
    rows = texts(500, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(1000, None, None), (None, "", None), (1, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    assert isinstance(model, AttentionModel)
    scored = score_quality(docs, model).collect()
    assert len(scored) == 503 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 500]
    assert len(held) > 80
    assert np.mean([r.predicted == rows[r.doc_id][2] for r in held]) > 0.95
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in scored)


def test_without_labels_everything_stays(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_quality(docs, none) is None
    assert [r.predicted for r in score_quality(docs, None).collect()] == [1, 1]
    assert score_quality(docs.limit(0), None).count() == 0


def test_long_documents_are_learnt_from_passages_of_their_whole_length(spark):
    assert spread(5, 8, 10).tolist() == [5, 6, 7] and spread(0, 1001, 3).tolist() == [0, 500, 1000]
    rows = [(i, t * 20, y) for i, t, y in texts(200, 3)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels, passages=20)).where("held_out").collect()
    assert np.mean([r.predicted == rows[r.doc_id][2] for r in scored]) > 0.9
