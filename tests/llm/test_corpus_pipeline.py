"""The pipeline's stages on small made-up documents."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghinorstu", k=rng.randrange(3, 9))) for _ in range(n))


def test_passages_of_fifty_words_are_cut_where_they_repeat(spark):
    rng = random.Random(8)
    passages = [_words(rng, n) for n in (51, 55, 60, 70)]
    own = [(_words(rng, 80), _words(rng, 80)) for _ in range(12)]
    rows = [(i, f"{a} {passages[i % 4]} {b}", "en", "s", 7) for i, (a, b) in enumerate(own)]
    rows += [(90, _words(rng, 300), "en", "s", 7), (91, None, None, None, None), (92, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert len(found) == len(rows)
    for i, (a, b) in enumerate(own):
        # The spaces around a passage repeat with it, and by chance a letter or two.
        text = found[i].text
        assert text.startswith(a[:-4]) and text.endswith(b[4:]) and len(a + b) - 8 <= len(text) <= len(a + b)
        assert found[i].n_chars == len(text)
    assert found[90].text == rows[12][1] and found[91].text is None and found[92].text == ""


def test_stages_keep_the_columns_of_documents(spark):
    rng = random.Random(9)
    text = _words(rng, 60)
    # The secret is made up for the test.
    rows = [(1, text, "en", "s", 0), (2, text, "en", "s", 0), (3, f"password = 'abcdef12' {_words(rng, 60)}", None, None, 0), (4, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    apart = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert apart.columns == docs.columns and sorted(r.doc_id for r in apart.collect()) == [1, 3, 4]
    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert "abcdef12" not in texts[3] and texts[1] == text and texts[4] is None
