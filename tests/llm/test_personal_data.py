"""Terms that disclose a protected value, in small made-up texts."""

from slotwise.llm.personal_data import find_personal_data, sanitise


def test_disclosing_terms_are_found_and_marked_in_the_whole_text(spark):
    # The name and the addresses are made up for this test.
    filler = "some plain words about opening hours and prices " * 4
    far = f"Quillonby came in. {filler}Write to q.b@mail.example today, says QUILLONBY"
    texts = [far, f"{far} again", f"{far} twice", None, "call Quill or write to other@mail.example"]
    texts += [f"{filler}write today again twice {i}" for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    at = far.index("q.b@")
    for i in range(3):
        spans = found[i].spans.split(",")
        assert spans[0] == "reveals:0:9"
        assert f"email:{at}:{at + 16}" in spans
        assert f"reveals:{len(far) - 9}:{len(far)}" in spans
        assert not any(at <= int(s.split(":")[1]) < at + 16 for s in spans if not s.startswith("email"))
    assert all(not found[i].spans for i in range(5, len(texts))) and found[3].spans == ""
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert all("quillonby" not in clean[i].lower() and "q.b@" not in clean[i] for i in range(3))
    assert clean[5] == texts[5] and clean[3] is None
    assert find_personal_data(docs.limit(0)).count() == 0
