"""Corpus operators against brute-force versions on small rows, odd ones
included.  All texts, the secrets among them, are made up for the tests."""

from __future__ import annotations

import os
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenflat.llm import packing, quality_rules, repeated_text, secret_scan, simhash, site_style, spot_signatures, token_counts, toxicity, word_encoding

WORDS = "the of and river stone cloud lamp winter copper thistle window harbour".split()
DOCS = "doc_id long, text string, lang string, source string, score string"


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) * (rng.random() < 0.5) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared = _text(99, 90)
    texts = [_text(i, 120) for i in range(6)]
    texts += [texts[0], texts[1] + " end", shared + texts[2][:300], "é" + texts[3][:200] + shared, None, "", " \n ", "a", "ab " * 400]
    rows = [(i, t, "en" if i % 2 else None, "s", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], (None, texts[5], None, None, None)], DOCS)


@pytest.mark.parametrize("size", [160, 200, repeated_text.LENGTH])
def test_repeated_text_matches_brute_force(docs, size):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[p : p + size] for _, b in rows for p in range(len(b) - size + 1))
    expected = []
    for i, b in rows:
        gone = {q for p in range(len(b) - size + 1) if seen[b[p : p + size]] > 1 for q in range(p, p + size)}
        expected.append((str(i), bytes(x for p, x in enumerate(b) if p not in gone)))
    found = repeated_text.remove_repeated_text(docs, size).select("doc.doc_id", "kept").collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in found) == sorted(expected)


def test_simhash_links_all_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(30)}
    for x in list(prints)[:15]:
        prints |= {x ^ sum(1 << b for b in rng.sample(range(63), k)) for k in (1, 2, 3, 4)}
    found = simhash.close_pairs(spark.createDataFrame([(x,) for x in prints], "fingerprint long")).collect()
    assert {frozenset(r) for r in found} == {frozenset((a, b)) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 3}


def test_one_document_of_each_near_copy_group_stays(docs):
    docs = docs.withColumn("_row", F.lit("clash"))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.filter("_row != 'clash'").isEmpty()
    groups = simhash.near_duplicates(docs).collect()
    assert kept.count() == len({r.component_id for r in groups})
    assert {r.component_id for r in groups if r.doc_id in (0, 6)} == {0}


def test_packing_keeps_all_tokens_without_gaps(docs):
    pieces = packing.pack(packing.token_pieces(docs, length=64), 64).collect()
    assert sum(r.piece == 0 for r in pieces) == docs.count()
    by_sequence: dict[int, list] = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(n for _, n in parts) <= 64


def test_local_search_empties_a_bin():
    # The 4 takes the place of the 3, which then fits beside the 7.
    bins = packing._local_search(np.array([6, 3, 7, 4]), np.array([0, 0, 1, 2]), 10)
    assert bins.max() == 1


def test_word_encoding_equals_the_tokenizer(docs):
    import hashlib

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text, r in zip(docs.collect(), word_encoding.encode_and_decode(docs).collect(), strict=True):
        ids = tokenizer.encode(text.text or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


@pytest.mark.parametrize("size", [1, 4, 50])
def test_word_table_holds_the_most_frequent_words(spark, monkeypatch, size):
    monkeypatch.setattr(word_encoding, "TABLE_WORDS", size)
    text = " ".join(f"w{i}" for i in range(12) for _ in range(12 - i))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    table = word_encoding.word_table(docs, os.environ["TOKENIZER_DIR"])
    assert {r.word for r in table.collect()} == {f"w{i}" for i in range(min(size, 11))}


def test_token_counts_across_blocks(spark, tmp_path):
    files = {"a.bin": [1, 2, 0, 0, 5, 6, 7, 8, 9, 3, 4, 0, 8], "b.bin": [0], "c.bin": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    listed = spark.read.format("binaryFile").load(f"file://{tmp_path}").select("path", "length")
    found = token_counts.document_lengths(listed, 0, block_tokens=3).orderBy("path", "document").collect()
    assert [(os.path.basename(r.path), r.start, r.n_tokens, r.closed) for r in found] == [
        ("a.bin", 0, 2, True), ("a.bin", 3, 0, True), ("a.bin", 4, 7, True), ("a.bin", 12, 1, False), ("b.bin", 0, 0, True),
    ]


def test_toxicity_on_held_out_texts():
    rng, ids = random.Random(1), toxicity._WordIds()
    labels = np.arange(600) % 2
    rows = [ids.rows(_text(i, rng.randrange(5, 60)) + (" you grubling " if y else "") + _text(-i, 5)) for i, y in enumerate(labels)]
    model = toxicity.train(rows[:400], labels[:400].astype(np.float32))
    scores = np.array([model.score(r) for r in rows[400:]])
    assert ((scores >= 0.3) == labels[400:]).mean() > 0.95


def test_toxicity_learns_from_every_label(spark):
    # Sixty words made up for the test mark toxic texts, each in six of them.
    rows = [(i, _text(i, 20) + (f" {'qxzj'[i // 2 % 4]}{chr(97 + i // 2 % 15) * 3}ubling " if i % 2 else " ") + _text(-i, 5), "en", i % 2) for i in range(720)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"), 90)
    found = toxicity.score_toxicity(docs, model).select("doc.toxic", "score").collect()
    assert sum((r.score >= 0.3) == r.toxic for r in found) > 0.9 * len(rows)


def test_toxicity_shuffles_labelled_texts_once(spark):
    docs = spark.createDataFrame([(i, _text(i, 20), i % 2) for i in range(60)], "doc_id long, text string, toxic int")
    dealt = toxicity._dealt(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), 3)
    shares = dealt.groupBy("share").applyInArrow(lambda t: t.select(["share"]).slice(0, 1), "share long")
    plan = shares._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    assert shares.count() == 3
    dealt.unpersist()


def test_quality_rejects_what_is_unlike_its_source(spark):
    rows = [(i, _text(i, 150), "en", "s") for i in range(400)] + [(900 + i, " ".join("###$$$%%%" for _ in range(3)) + " &&& ".join(_text(i, 90).split()), "en", "s") for i in range(20)]
    rows += [(1000, None, None, None), (1001, "", "en", "s")]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in range(400)) and not any(found[900 + i].kept for i in range(20))
    assert found[1000].base_failed and found[1000].n_words == 0


def test_quality_judges_rare_sources_and_languages_by_all_rows(spark):
    odd = " ".join(word + "&&&" for word in _text(7, 150).split())
    rows = [(i, _text(i, 150), "en", "s") for i in range(400)]
    rows += [(900, odd, "en", "rare"), (901, odd, "xx", "s"), (902, odd, None, None), (903, _text(903, 150), "en", "other"), (904, _text(904, 150), "yy", None)]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == len(rows) and not any(r.base_failed for r in found.values())
    assert [i for i, r in sorted(found.items()) if not r.kept] == [900, 901, 902]


def test_spot_signature_pairs_and_next_documents(spark, docs):
    prints = docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), spot_signatures.signatures("text").alias("found"))
    sets = {}
    for r in prints.orderBy(F.desc("id")).collect():
        sets[frozenset(r.found)] = r.id
    expected = {tuple(sorted((i, j))) for a, i in sets.items() for b, j in sets.items() if i != j and len(a & b) >= 0.8 * len(a | b)}
    assert {(r.a, r.b) for r in spot_signatures.near_duplicates(prints).collect()} == expected
    ordered = spark.createDataFrame([(i * i, f"t{i}") for i in range(20)], "doc_id long, text string")
    found = {r.text: r.next_text for r in spot_signatures.with_next(ordered, rows_per_part=3).collect()}
    assert found == {f"t{i}": f"t{(i - 1) % 20}" for i in range(20)}


def test_secrets_are_found_and_redacted(spark):
    rng, signs = random.Random(5), string.ascii_letters + string.digits
    noise = "x9Qv2Lr8TzK4mWp7Yb3N"  # made up
    train = spark.createDataFrame([(w, 0) for w in WORDS] + [("".join(rng.choices(signs, k=20)), 1) for _ in range(300)], "string string, random int")
    rows = [(1, "ä secret = 'abcdef12' and more"), (2, f"see {noise} there"), (3, "token: abc"), (4, None), (5, "")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), secret_scan.train_models(train))
    out = {r[0]: (r[1], r[2]) for r in found.select("doc.doc_id", secret_scan.spans_text("spans"), secret_scan.redacted(F.col("doc.text"), F.col("spans"))).collect()}
    assert out[1] == ("assign:2:20", "ä [secret]' and more") and out[2] == ("random:4:24", "see [secret] there")
    assert out[3][0] == out[4][0] == out[5][0] == ""


def test_main_text_without_template(spark):
    page = "<html><head><title>T</title></head><body><div class='x1'>Always here</div><div><p>Story {0} &amp; more<p>Part<br>two {0}</div><div class=comments>Nice</div>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(8)]
    rows += [(8, None, None), (9, "x", ""), (10, "http://h.example/a", "<nav>menu</nav><article><h1>Head</h1><p>Body</article><footer>f</footer>")]
    found = {r.page_id: r.text for r in site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page.page_id", "text").collect()}
    assert found[3] == "Story 3 & more\nPart two 3" and found[8] == found[9] == "" and found[10] == "Head\nBody"


def _main_texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", html) for i, html in enumerate(pages)]
    found = site_style.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return {r.page_id: r.text for r in found.select("page.page_id", "text").collect()}


@pytest.mark.parametrize("pages", [2, 8])
def test_names_alone_remove_no_main_text(spark, pages):
    page = (
        "<body class='post has-sidebar'><div>Logo</div><div class='no-sidebar'><h2 id=search>Finding {0}</h2><p>Story {0}</p></div>"
        "<div class=sidebar>Latest</div></body>"
    )
    found = _main_texts(spark, [page.format(i) for i in range(pages)])
    assert found[1] == ("Finding 1\nStory 1" if pages == 8 else "Logo\nFinding 1\nStory 1")
    inside = "<div class=search><article class='post comments-open'><h2 id=share>Finding {0}</h2><p>Story {0}</p></article></div>"
    assert _main_texts(spark, [inside.format(i) for i in range(pages)])[1] == "Finding 1\nStory 1"


def test_notes_repeated_in_articles_are_template_but_copies_are_not(spark):
    page = "<article><h1>Head {0}</h1><p>Story {0}</p><h2>Details</h2><p>More {0}</p><table><tr><td>yes</table><p>Write to us about this page</p></article>"
    copy = "<div>{0}</div><article><h1>Copied</h1><p>Same story</p><p>Same end</p></article>"
    found = _main_texts(spark, [page.format(i) for i in range(8)] + [copy.format(i) for i in range(30)])
    assert found[3] == "Head 3\nStory 3\nDetails\nMore 3\nyes"
    assert {found[i] for i in range(8, 38)} == {"Copied\nSame story\nSame end"}


@pytest.mark.parametrize("pages", [2, 8])
def test_comments_adverts_and_sidebars_go_by_their_names(spark, pages):
    around = "<div class='widget sidebar'>Side {0}</div><article class='post comments-open'><h1>Head {0}</h1><div class=ad>Buy {0}</div><p>Story {0}</p>{1}</article>"
    comments = "<section id=comments><article class=comment><p>I, reader {0}, say a lot more than the story does.</p></article></section>"
    assert _main_texts(spark, [around.format(i, comments.format(i)) for i in range(pages)])[1] == "Head 1\nStory 1"
    plain = "<div class=no-sidebar><p>Story {0} is longer than the rest.</p></div><div class=comments><p>Nice {0}</p></div>"
    assert _main_texts(spark, [plain.format(i) for i in range(pages)])[1] == "Story 1 is longer than the rest."
    # A name around most of a page without an article can't be meant for the text.
    whole = "<div class=widget><p>Story {0} is longer than the rest.</p></div><p>End {0}</p>"
    assert _main_texts(spark, [whole.format(i) for i in range(pages)])[1] == "Story 1 is longer than the rest.\nEnd 1"


def test_deeply_nested_pages_take_little_memory():
    import tracemalloc

    tracemalloc.start()
    found = site_style.page_blocks("<div class=box>" * 20_000 + "Text")
    assert [b[1] for b in found] == ["Text"] and tracemalloc.get_traced_memory()[1] < 30e6
    tracemalloc.stop()


def test_random_keys_are_told_from_ordinary_identifiers(spark):
    """All keys and identifiers are made up for the test."""
    rng, signs = random.Random(11), string.ascii_letters + string.digits
    hexadecimal = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    keys = ["".join(rng.choices(signs, k=rng.randrange(20, 45))) for _ in range(300)]
    keys = [k for k in keys if any(c.isdigit() for c in k)]
    ordinary = ["ISBN-978-3-16-148410-0-paperback", "2024-01-01T00-00-00Z-backup", "img/2021/06/river-stone-02-large", "winter_harbour_lamp_2019_final_v2"]
    ordinary += ["-".join(map(hexadecimal, (8, 4, 4, 4, 12))) for _ in range(200)]
    ordinary += ["-".join(rng.choices(WORDS, k=4)) + f"-{rng.randrange(3000)}" for _ in range(200)]
    texts = spark.createDataFrame([(_text(i, 80),) for i in range(50)], "text string")
    model = secret_scan.train_models(secret_scan.labelled_strings(texts))
    rows = spark.createDataFrame([(k, 1) for k in keys] + [(o, 0) for o in ordinary], "string string, random int")
    found = rows.withColumn("noisy", secret_scan.randomness(F.col("string"), model) >= secret_scan.LEAST_RATIO).collect()
    caught = [r for r in found if r.noisy]
    assert sum(r.random for r in caught) >= 0.95 * len(keys)
    assert sum(r.random for r in caught) >= 0.99 * len(caught) and not any(r.noisy for r in found if r.string in ordinary[:4])
