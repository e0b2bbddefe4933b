"""Stages of the corpus pipeline on documents made up for the test."""

import corpus_pipeline


def test_copies_are_dropped_row_by_row(spark, make_docs):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd")
    docs = make_docs([(1, a), (1, a), (2, b), (3, b), (3, c), (None, c), (None, d), (None, d), (4, None), (5, "")])
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", a, b, c, d]
    near = make_docs([(1, a), (2, a + " end"), (2, b), (None, c), (None, c + " end"), (None, d)])
    texts = [r.text.removesuffix(" end") for r in corpus_pipeline.drop_near_copies(spark, near, "").collect()]
    assert sorted(texts) == [a, b, c, d]
