"""Toxicity scores from a small convolutional text classifier.

Words become hashed embeddings (of the word and of its first letters, so that
inflected forms share what they have in common).  Filters one, two and three
words wide slide over the whole text; the strongest answer of each filter
anywhere in the text goes into a logistic output.  The network learns from all
labelled rows: they are dealt into shares, tasks train the same network on one
share each, and Spark averages what they changed, several times over.  Each
language gets the threshold that separates its own labelled rows best.

Only the text enters a score.  Defined cases: a null or wordless text is scored
like one of unknown words; a language without enough labelled rows uses the
threshold of all languages together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenflat.llm.storage import whole_row

# About how many labelled rows one task trains on.
SHARE_ROWS = 8_000
# How often the shares' networks are averaged.
ROUNDS = 3
# Up to this many labels go to every task, so that no text is shuffled to meet its label.
MOST_SENT_LABELS = 1_000_000
_BUCKETS = 1 << 17
_SIZE = 8
_WIDTHS = (1, 2, 3)
_FILTERS = 6
_PREFIXES = (4, 5)
_MOST_WORDS = 300_000
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _words(text: str | None) -> list[bytes]:
    """Lower-case words, with empty ones up to the widest filter's width."""
    words = (text or "").encode().lower().translate(_LETTERS_ONLY).split()
    return words + [b""] * (max(_WIDTHS) - len(words))


def _embedding_rows(word: bytes) -> tuple[int, ...]:
    return tuple(zlib.crc32(x) % _BUCKETS for x in (word, *(b"%d:" % n + word[:n] for n in _PREFIXES)))


class _WordIds(dict):
    """The embedding rows of a word."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= _MOST_WORDS:
            self.clear()
        self[word] = ids = _embedding_rows(word)
        return ids

    def rows(self, text: str | None) -> np.ndarray:
        return np.array(list(map(self.__getitem__, _words(text))), np.int32)


@dataclass
class ToxicityModel:
    """Weights of the network, and the threshold of each language."""

    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    base: float
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def answers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word vectors, each filter's strongest answer and its place."""
        vectors = self.words[rows].sum(1)
        best, place = [], []
        for width, w in zip(_WIDTHS, self.filters, strict=True):
            n = len(vectors) - width + 1
            found = sum(vectors[j : j + n] @ w[j] for j in range(width))
            place.append(found.argmax(0))
            best.append(found.max(0))
        return vectors, np.concatenate(best) + self.bias, np.concatenate(place)

    def score(self, rows: np.ndarray) -> float:
        return self.probability(self.answers(rows)[1])

    def probability(self, answer: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.maximum(answer, 0) @ self.output + self.base, -30, 30))))


class _Scorer:
    """Scores many texts: keeps what each filter position makes of each word
    seen, so that a text costs lookups and sums only."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._weights = np.concatenate([w[j] for w in model.filters for j in range(len(w))], axis=1)
        self._places: dict[bytes, int] = {}
        self._parts = np.empty((0, self._weights.shape[1]), np.float32)

    def _learn(self, words: set[bytes]) -> None:
        new = list(words.difference(self._places))
        if len(self._places) + len(new) > _MOST_WORDS:
            self._places, self._parts, new = {}, self._parts[:0], list(words)
        if new:
            rows = np.array([_embedding_rows(w) for w in new], np.int32)
            start = len(self._places)
            self._places.update(zip(new, range(start, start + len(new)), strict=True))
            if start + len(new) > len(self._parts):
                grown = np.empty((2 * (start + len(new)), self._weights.shape[1]), np.float32)
                grown[:start] = self._parts[:start]
                self._parts = grown
            self._parts[start : start + len(new)] = self._model.words[rows].sum(1) @ self._weights

    def score(self, texts: list[str | None]) -> list[float]:
        split = [_words(t) for t in texts]
        self._learn(set().union(*split))
        return [self._model.probability(self._answer(words)) for words in split]

    def _answer(self, words: list[bytes]) -> np.ndarray:
        parts = self._parts[np.fromiter(map(self._places.__getitem__, words), np.int32, len(words))]
        best, column = [], 0
        for width in _WIDTHS:
            n = len(words) - width + 1
            found = parts[:n, column : column + _FILTERS]
            for j in range(1, width):
                found = found + parts[j : j + n, column + j * _FILTERS : column + (j + 1) * _FILTERS]
            best.append(found.max(0))
            column += width * _FILTERS
        return np.concatenate(best) + self._model.bias


_SHAPES = [(_BUCKETS, _SIZE), *((w, _SIZE, _FILTERS) for w in _WIDTHS), (len(_WIDTHS) * _FILTERS,), (len(_WIDTHS) * _FILTERS,), (1,)]
_ENDS = np.cumsum([int(np.prod(s)) for s in _SHAPES])
# Weights are averaged in blocks; the vector of one word is one block.
_BLOCKS = -(-int(_ENDS[-1]) // _SIZE)


def _parts(numbers: np.ndarray) -> list[np.ndarray]:
    """The arrays of a network as views of all its numbers in a row."""
    return [x.reshape(s) for x, s in zip(np.split(numbers[: _ENDS[-1]], _ENDS[:-1]), _SHAPES, strict=True)]


def _untrained() -> np.ndarray:
    """Two rows: the weights, and AdaGrad's sums of squared gradients."""
    rng = np.random.default_rng(0)
    state = np.full((2, _BLOCKS * _SIZE), 0.01, np.float32)
    words, *filters, bias, output, base = _parts(state[0])
    words[:], bias[:], base[:] = rng.normal(0, 0.03, words.shape), 0, -1
    for x in (*filters, output):
        x[:] = rng.normal(0, 0.3, x.shape)
    return state


def _model(state: np.ndarray) -> ToxicityModel:
    words, *filters, bias, output, base = _parts(state[0])
    return ToxicityModel(words, filters, bias, output, float(base[0]))


def train(texts: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """A network fitted to these texts alone."""
    state = _untrained()
    for k in range(ROUNDS):
        improve(state, texts, labels, k)
    return _model(state)


def improve(state: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, round_no: int, steps: int = 24_000, rate: float = 0.05) -> None:
    """Go on fitting the network ``state`` in place by AdaGrad, one text at a
    time.  Max pooling sends the gradient of a filter to one place in the text
    only, so steps are cheap."""
    rng = np.random.default_rng(round_no)
    model, seen = _model(state), _parts(state[1])
    base_seen = float(seen[-1][0])
    epochs = max(2, min(30, steps // max(len(texts), 1)))

    def step(array: np.ndarray, total: np.ndarray, at, gradient: np.ndarray) -> None:
        total[at] += gradient**2
        array[at] -= rate * gradient / np.sqrt(total[at])

    for epoch in range(round_no, round_no + -(-epochs // ROUNDS)):
        for i in rng.permutation(len(texts)):
            vectors, answer, place = model.answers(texts[i])
            pooled = np.maximum(answer, 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.base, -30, 30))) - labels[i]
            if epoch and abs(error) < 0.02:
                continue
            back = error * model.output * (answer > 0)
            step(model.output, seen[-2], slice(None), error * pooled)
            step(model.bias, seen[-3], slice(None), back)
            base_seen += error**2
            model.base -= rate * error / base_seen**0.5
            for k, width in enumerate(_WIDTHS):
                own = slice(k * _FILTERS, (k + 1) * _FILTERS)
                for j in range(width):
                    at = place[own] + j
                    to_words = back[own, None] * model.filters[k][j].T
                    step(model.filters[k], seen[1 + k], j, vectors[at].T * back[own])
                    for column in range(texts[i].shape[1]):
                        rows, which = np.unique(texts[i][at, column], return_inverse=True)
                        summed = np.zeros((len(rows), _SIZE), np.float32)
                        np.add.at(summed, which, to_words)
                        step(model.words, seen[0], rows, summed)
    _parts(state[0])[-1][0], seen[-1][0] = model.base, base_seen


def _best_threshold(scores: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that gives the best F1; each score stands for
    some rows, of which some are toxic."""
    order = np.argsort(-scores)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(rows[order]) + max(toxic.sum(), 1))
    k = int(f1.argmax())
    below = scores[order[k + 1]] if k + 1 < len(order) else 0.0
    return float((scores[order[k]] + below) / 2)


def _averaged(marked: DataFrame, state: np.ndarray, round_no: int) -> np.ndarray:
    """The network after each share of ``marked`` went on training it.  A block
    becomes the average over the shares that changed it."""
    shared = marked.sparkSession.sparkContext.broadcast(state)
    names = [f"x{i}" for i in range(2 * _SIZE)]

    def train_share(share: pa.Table) -> pa.Table:
        rows = sorted({r["doc_id"]: r for r in share.to_pylist()}.values(), key=lambda r: (r["draw"], r["doc_id"]))
        own, ids = shared.value.copy(), _WordIds()
        improve(own, [ids.rows(r["text"]) for r in rows], np.array([r["toxic"] for r in rows], np.float32), round_no)
        blocks = own.reshape(2, _BLOCKS, _SIZE)
        changed = np.flatnonzero((blocks[1] != shared.value.reshape(blocks.shape)[1]).any(1))
        values = np.concatenate(blocks[:, changed], axis=1)
        return pa.table([pa.array(changed, pa.int32()), *(pa.array(np.ascontiguousarray(v)) for v in values.T)], names=["block", *names])

    trained = marked.groupBy("share").applyInArrow(train_share, f"block int, {', '.join(f'{n} float' for n in names)}")
    # At most as many rows as the network has blocks.
    found = trained.groupBy("block").agg(*(F.avg(n).cast("float").alias(n) for n in names)).toArrow()
    state = state.copy()
    values = np.stack([found[n].to_numpy() for n in names], axis=1)
    state.reshape(2, _BLOCKS, _SIZE)[:, found["block"].to_numpy()] = values.reshape(-1, 2, _SIZE).transpose(1, 0, 2)
    return state


def _dealt(docs: DataFrame, labels: DataFrame, shares: int) -> DataFrame:
    """The labelled texts, stored share by share on the executors' disks."""
    draw = F.xxhash64("doc_id")
    marked = docs.select("doc_id", "text").join(labels, "doc_id")
    marked = marked.withColumns({"draw": draw, "share": F.pmod(F.shiftright(draw, 2), F.lit(shares))})
    dealt = marked.repartition("share").persist(StorageLevel.DISK_ONLY)
    # Spark groups stored rows without another shuffle, but only once they are stored.
    dealt.count()
    return dealt


def _trained(dealt: DataFrame) -> np.ndarray:
    """The network after all rounds over the stored shares, which are then freed."""
    state = _untrained()
    for k in range(ROUNDS):
        state = _averaged(dealt, state, k)
    dealt.unpersist()
    return state


def fit_toxicity(docs: DataFrame, labels: DataFrame, share_rows: int = SHARE_ROWS) -> ToxicityModel:
    """Train on all texts of ``docs`` (doc_id, text, lang) that ``labels``
    (doc_id, toxic) marks.  A quarter of them, chosen by a hash of the id, sets
    thresholds; the others are dealt into shares of about ``share_rows``."""
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = labels.count()
    shares = max(1, round(marked * 0.75 / share_rows))
    if marked <= MOST_SENT_LABELS:
        labels = F.broadcast(labels)
    for_thresholds = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3
    model = _model(_trained(_dealt(docs.filter(~for_thresholds), labels, shares)))
    # Scores meet their labels after the texts are gone, so no text is shuffled.
    judged = score_toxicity(docs.select("doc_id", "text", "lang").filter(for_thresholds), model)
    judged = judged.select("doc.doc_id", "doc.lang", "score").join(labels, "doc_id")
    # Scores to four digits, so that the counts stay few however many rows there are.
    counts = judged.groupBy("lang", F.round("score", 4).alias("score"))
    counts = counts.agg(F.count("*").alias("rows"), F.sum("toxic").alias("toxic")).collect()
    if counts:
        langs = np.array([str(r.lang) for r in counts], object)
        score, rows, toxic = (np.array([r[n] for r in counts], float) for n in ("score", "rows", "toxic"))
        model.thresholds[None] = _best_threshold(score, rows, toxic)
        for lang in set(langs):
            own = langs == lang
            if toxic[own].sum() >= 10 and (rows - toxic)[own].sum() >= 10:
                model.thresholds[lang] = _best_threshold(score[own], rows[own], toxic[own])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text, lang and any other columns) as the struct ``doc``, with
    score (0 to 1) and rejected (the score reaches the language's threshold)."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(ToxicityModel(**shared.value))
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                scores = scorer.score(batch.column(0).field("text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc", "score"])

    rows = docs.select(whole_row(docs).alias("doc"))
    scored = rows.mapInArrow(score, f"doc {rows.schema['doc'].dataType.simpleString()}, score double")
    general = F.lit(model.thresholds.get(None, 0.5))
    own = F.create_map(*(F.lit(x) for pair in model.thresholds.items() if pair[0] is not None for x in pair)) if len(model.thresholds) > 1 else None
    threshold = F.coalesce(own[F.coalesce(F.col("doc.lang"), F.lit("None"))], general) if own is not None else general
    return scored.withColumn("rejected", F.col("score") >= threshold)
