"""Secrets in small made-up texts."""

import random
import string

from slotwise.llm.secret_scan import find_secrets


def test_random_key_directly_after_equals_sign(spark):
    # The keys are drawn at random for this test; none opens anything.
    draw = random.Random(4)
    before = ["AWS_SECRET_ACCESS_KEY=", "PRIVATE_KEY=", "https://files.example/a?sig=", "private key: "]
    docs, keys = [], {}
    for i in range(400):
        key = "".join(draw.choice(string.ascii_letters + string.digits + "+/") for _ in range(40))
        text = f"export {before[i % len(before)]}"
        docs.append((i, f"{text}{key} and more"))
        keys[i] = f"random:{len(text)}:{len(text) + 40}"
    found = {r.doc_id: r.spans.split(",") for r in find_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for k, name in enumerate(before):
        hits = [keys[i] in found[i] for i in keys if i % len(before) == k]
        assert sum(hits) >= 0.9 * len(hits), name
