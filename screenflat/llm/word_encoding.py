"""Encoding and decoding of texts through a table of distinct words.

Words are split and counted in Spark.  Each of the most frequent ones is
encoded once, into a table of bounded size that every task looks words up in,
in the order of their places in the text.  Rare words, few of which occur
twice, would make the table grow with the corpus; a task encodes those where
they stand, each once.  Pieces come from the vocabulary's id-to-piece table.

The vocabulary drops white space, so the tokens of a text are those of its
words.  Only ASCII white space separates words here; what else counts as white
space stays inside a word and is left to the tokenizer.

Defined cases: a null or blank text has no tokens and decodes to an empty one.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenflat.llm.storage import keep

# Entries of the shared word table, and characters of its longest word: it
# stays below 50 MB whatever the corpus.
TABLE_WORDS = 100_000
TABLE_WORD_LENGTH = 64
_MOST_RARE_WORDS = 50_000
_MOST_PARTS = 100_000
_FILE = "word_bpe_49k.json"


# Latin letters, then signs: the tokenizer splits such a word in just these two.
# (An apostrophe can begin a contraction, so it is not among the signs.)
_PLAIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The vocabulary's letter for each byte: itself if it prints, else the
    next free one from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(x for x in range(256) if x not in own)}


class _Encoder:
    """Ids and pieces of words, both as text joined by single spaces."""

    def __init__(self, folder: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(os.path.join(folder, _FILE))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._pieces = {i: piece for piece, i in self._tokenizer.get_vocab(with_added_tokens=True).items()}
        self._letters = _byte_letters()
        self._parts: dict[str, tuple[bytes, bytes]] = {}

    def _joined(self, ids: list[int]) -> tuple[bytes, bytes]:
        return " ".join(map(str, ids)).encode(), " ".join([self._pieces[i] for i in ids]).encode()

    def _part(self, part: str) -> tuple[bytes, bytes]:
        """Letters or signs only; words that differ in case or signs share them."""
        if part not in self._parts:
            if len(self._parts) >= _MOST_PARTS:
                self._parts.clear()
            tokens = self._model.tokenize(part.encode().decode("latin-1").translate(self._letters))
            self._parts[part] = self._joined([t.id for t in tokens])
        return self._parts[part]

    def encode(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        plain = [_PLAIN_WORD.fullmatch(w) for w in words]
        others = iter(self._tokenizer.encode_batch_fast([w for w, m in zip(words, plain, strict=True) if not m], add_special_tokens=False))
        found = []
        for m in plain:
            if not m:
                found.append(self._joined(next(others).ids))
                continue
            ids, pieces = self._part(m[1].lower())
            if m[2]:
                more = self._part(m[2])
                ids, pieces = ids + b" " + more[0], pieces + b" " + more[1]
            found.append((ids, pieces))
        return found


def _step() -> Column:
    """A word's count on a scale of eight steps for each doubling."""
    return F.floor(8 * F.log2("count"))


def _least_step(counts: DataFrame) -> int:
    """The highest step from which on there are enough words for the table.
    Rarer words then never reach the one task that picks the last words."""
    found = 0
    steps = counts.groupBy(_step().alias("step")).agg(F.count("*").alias("n"))
    for step, n in sorted(steps.collect(), reverse=True):  # at most 504 rows
        found += n
        if found >= TABLE_WORDS:
            return step
    return 0


def word_table(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """word, ids and pieces of the most frequent words of ``docs.text``."""
    words = docs.select(F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("word")).filter(f"length(word) between 1 and {TABLE_WORD_LENGTH}")
    counts = keep(words.groupBy("word").count().filter("count > 1"), "word-counts")
    frequent = counts.filter(_step() >= _least_step(counts)).orderBy(F.desc("count"), "word").limit(TABLE_WORDS).select("word")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_dir)
        for batch in batches:
            ids, pieces = zip(*encoder.encode(batch.column("word").to_pylist()), strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.binary()), pa.array(pieces, pa.binary())], names=["word", "ids", "pieces"])

    return frequent.repartition(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(encode, "word string, ids binary, pieces binary")


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): n_tokens, and the SHA-256 of
    its ids (decimal, joined by spaces) and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    table = word_table(docs, folder).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([table.column(c).to_pylist() for c in ("word", "ids", "pieces")])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(folder)
        words, *encoded = shared.value
        keys = [w.encode() for w in words]
        ids, pieces = (dict(zip(keys, x, strict=True)) for x in encoded)
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                split = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
                rare = list(set().union(*split).difference(ids))
                if len(ids) + len(rare) > len(keys) + _MOST_RARE_WORDS:
                    # Rare words were added after the shared ones.
                    for word in list(itertools.islice(ids, len(keys), None)):
                        del ids[word], pieces[word]
                    rare = list(set().union(*split).difference(ids))
                for word, (i, p) in zip(rare, encoder.encode([w.decode() for w in rare]), strict=True):
                    ids[word], pieces[word] = i, p
                counts, of_ids, of_text = [], [], []
                for found in split:
                    # A word without letters, digits or signs has no tokens.
                    listed = b" ".join(filter(None, map(ids.__getitem__, found)))
                    counts.append(listed.count(b" ") + 1 if listed else 0)
                    of_ids.append(hashlib.sha256(listed).hexdigest())
                    of_text.append(hashlib.sha256(b" ".join(filter(None, map(pieces.__getitem__, found)))).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
