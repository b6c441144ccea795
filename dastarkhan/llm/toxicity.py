"""Toxicity scores from a subsequence string kernel, a Nyström map and a linear support vector machine.

Two words are similar when they share subsequences of three characters, each
weighted down by the characters it skips. Marks within a word do not count, so ``id-iot``
is the insult it hides. ``idxiot`` and ``iddiot`` are only somewhat similar to it; a word that is
so to a toxic landmark is also read without each of its inner letters, and its worst reading counts.
A sentence is the sum of its words; its kernel with a landmark word is the sum of their similarities.

The model is trained on labelled documents. Only one sentence makes a document
toxic, so training repeats two steps: pick each document's worst sentence under the
present model, and fit the machine to those sentences. A document's score is that
of its worst sentence.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents of each class that train the model, and the characters such a document may have.
TRAIN_TOXIC, TRAIN_CLEAN, TRAIN_CHARS = 1000, 2000, 10_000
LANDMARKS = 160
#: A skipped character multiplies a subsequence's weight by this; at most two are skipped.
DECAY = 0.8
SPAN = 5
WORST_SENTENCE_ROUNDS = 6
#: Landmarks whose weight is under this part of the largest are left out of the finished model.
LEAST_WEIGHT = 0.02
#: In training, words less similar than this to every landmark count as unlike them all.
LEAST_SIMILARITY = 0.05
#: Words this similar to a toxic landmark may hide it behind an inserted letter.
LEAST_DISGUISED = 0.1
CACHED_WORDS = 150_000
#: Texts whose words are held at once: idle workers keep the most memory that they ever took.
TEXTS_AT_ONCE = 16
#: Words compared with the landmarks at once in training.
WORDS_AT_ONCE = 2000

_ENDS = re.compile(r"(?<=[.!?…])\s|\n")
_SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Offsets of a subsequence's later characters, with the weight of the characters skipped.
_SHAPES = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]


def sentences(text: str | None) -> list[set[str]]:
    """The distinct lower-cased words of each sentence. Letters set apart by spaces are also read as one word."""
    text = (text or "").lower()
    out = [set(sentence.split()) for sentence in _ENDS.split(text)]
    out.append({found.replace(" ", "") for found in _SPACED.findall(text)})
    return [words for words in out if words]


def _plain(word: str) -> str:
    """The word's letters and digits: marks around and between them say nothing."""
    return word if word.isalnum() else "".join(filter(str.isalnum, unicodedata.normalize("NFC", word)))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence hash and weight of every gapped triple of characters; edges count as characters."""
    marked = ["\x02" + _plain(w) + "\x03" for w in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(marked), dtype=np.int32), lengths)
    a, b, c = (chars * m for m in _MULTIPLIERS)
    owners, keys, weights = [], [], []
    for j, k, weight in _SHAPES:
        n = max(0, len(chars) - k)
        inside = owner[:n] == owner[k:]
        key = a[:n] + b[j : j + n] + c[k:]
        owners.append(owner[:n][inside])
        keys.append(key[inside])
        weights.append(np.full(len(keys[-1]), weight, np.float32))
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(weights)


class WordKernel:
    """Similarities of words to fixed landmark words."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        owner, key, weight = subsequences(landmarks)
        norm = np.sqrt(np.bincount(owner, weight**2, len(landmarks)))
        order = np.argsort(key, kind="stable")
        self.owner, self.weight = owner[order], (weight / norm[owner])[order]
        self.keys, self.first, self.count = np.unique(key[order], return_index=True, return_counts=True)
        #: Where a key stands, by its upper bits; keys that share them are found by search.
        self.known = np.zeros(1 << 20, bool)
        self.known[self.keys >> np.uint32(12)] = True

    def __call__(self, words: list[str]) -> np.ndarray:
        """A row of similarities per word, cubed so that chance overlaps of ordinary words vanish."""
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            owner, key, weight = subsequences(part)
            norm = np.maximum(np.sqrt(np.bincount(owner, weight**2, len(part))), 1e-9)
            hit = np.flatnonzero(self.known[key >> np.uint32(12)])
            column = np.minimum(np.searchsorted(self.keys, key[hit]), len(self.keys) - 1)
            right = self.keys[column] == key[hit]
            hit, column = hit[right], column[right]
            # One row for each landmark that has the subsequence.
            times = self.count[column]
            entry = np.arange(times.sum()) + np.repeat(self.first[column] - np.cumsum(times) + times, times)
            hit = np.repeat(hit, times)
            cell = owner[hit] * np.int64(len(self.landmarks)) + self.owner[entry]
            sums = np.bincount(cell, weight[hit] * self.weight[entry], len(part) * len(self.landmarks))
            out[at : at + len(part)] = sums.reshape(len(part), -1) / norm[:, None]
        cubed = out * out
        cubed *= out
        return cubed


@dataclass
class ToxicityModel:
    """Weights over landmark similarities; ``scale`` and ``shift`` turn a margin into a probability."""

    kernel: WordKernel | None
    weights: np.ndarray
    scale: float
    shift: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's part in a margin: that of its worst reading, as written or without one inner letter."""
        similar = self.kernel(words)
        scores = similar @ self.weights
        longest = max(map(len, self.kernel.landmarks)) + 1
        readings, owner = [], []
        for i in np.flatnonzero((similar * (self.weights > 0)).max(axis=1) >= LEAST_DISGUISED).tolist():
            word = _plain(words[i])
            if len(word) <= longest:
                found = {word[:k] + word[k + 1 :] for k in range(1, len(word) - 1)}
                readings += found
                owner += [i] * len(found)
        if readings:
            np.maximum.at(scores, owner, self.kernel(readings) @ self.weights)
        return scores

    def margins(self) -> Callable[[list[str | None]], np.ndarray]:
        """A function from texts to the margins of their worst sentences, at least 0.

        It remembers the words it has scored, up to a bound.
        """
        known: dict[str, float] = {}

        def measure(texts: list[str | None]) -> np.ndarray:
            worst = np.zeros(len(texts))
            for at in range(0, len(texts) if self.kernel else 0, TEXTS_AT_ONCE):
                documents = [sentences(t) for t in texts[at : at + TEXTS_AT_ONCE]]
                if len(known) > CACHED_WORDS:
                    known.clear()
                words = [w for parts in documents for s in parts for w in s]
                fresh = list(set(words) - known.keys())
                known.update(zip(fresh, self.word_scores(fresh).tolist()))
                if words:
                    lengths = np.array([len(s) for parts in documents for s in parts])
                    scores = np.fromiter(map(known.__getitem__, words), float, len(words))
                    sums = np.add.reduceat(scores, np.cumsum(lengths) - lengths)
                    np.maximum.at(worst, at + np.repeat(np.arange(len(documents)), [len(parts) for parts in documents]), sums)
            return worst

        return measure

    def scorer(self) -> Callable[[list[str | None]], np.ndarray]:
        """A function from texts to scores."""
        margins = self.margins()
        return lambda texts: 1 / (1 + np.exp(-np.clip(self.scale * margins(texts) + self.shift, -30, 30)))


def _landmarks(words: list[str], flat: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> list[str]:
    """Words whose document frequency differs most between the classes, three quarters of them from toxic texts."""
    number: dict[str, int] = {}
    plain = np.array([number.setdefault(_plain(w), len(number)) for w in words])
    owner, word = np.divmod(np.unique(document * np.int64(len(number)) + plain[flat]), len(number))
    bad, all_ = (np.bincount(word, weights, len(number)) for weights in (toxic[owner].astype(float), None))
    n_bad, n_good = toxic.sum(), (~toxic).sum()
    p = (all_ + 1) / (len(toxic) + 2)
    telling = (bad / n_bad - (all_ - bad) / n_good) / np.sqrt(p * (1 - p))
    ranked = [w for w in np.array(list(number), dtype=object)[np.argsort(-telling, kind="stable")] if w]
    many = LANDMARKS * 3 // 4
    return ranked[:many] + ranked[many:][-(LANDMARKS - many) :]


def fit(texts: list[str | None], labels: list[int]) -> ToxicityModel:
    """A model from labelled texts. With examples of one class only, every text gets that class."""
    toxic = np.array(labels, bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(None, np.zeros(0), 0.0, 30.0 if toxic.any() else -30.0)
    number: dict[str, int] = {}
    found, sizes, counts = array("i"), array("i"), array("i")
    for text in texts:
        parts = sentences(text)
        counts.append(len(parts))
        for s in parts:
            sizes.append(len(s))
            found.extend(number.setdefault(w, len(number)) for w in sorted(s))
    if not found:
        return ToxicityModel(None, np.zeros(0), 0.0, -30.0)
    flat, ends = np.array(found), np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), counts)
    words = list(number)
    kernel = WordKernel(_landmarks(words, flat, np.repeat(owner, sizes), toxic))

    # Words that resemble no landmark share the first, empty row.
    row, rows = np.zeros(len(words), np.int64), [np.zeros((1, len(kernel.landmarks)), np.float32)]
    for at in range(0, len(words), WORDS_AT_ONCE):
        part = kernel(words[at : at + WORDS_AT_ONCE])
        near = np.flatnonzero(part.max(axis=1) >= LEAST_SIMILARITY)
        row[at + near] = sum(map(len, rows)) + np.arange(len(near))
        rows.append(part[near])
    similar, flat = np.concatenate(rows), row[flat]
    rows.clear()

    values, vectors = np.linalg.eigh(kernel(kernel.landmarks).astype(float))
    nystroem = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    y = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum()) * len(y)
    weights = np.zeros(len(kernel.landmarks))
    weights[: LANDMARKS * 3 // 4] = 1.0
    for _ in range(WORST_SENTENCE_ROUNDS):
        sums = np.add.reduceat((similar @ weights)[flat], ends - sizes)
        order = np.lexsort((sums, owner))
        worst = order[np.flatnonzero(np.diff(owner[order], append=len(texts)))]
        chosen = np.zeros((len(texts), len(weights)))
        for i, s in zip(owner[worst], worst):
            chosen[i] = similar[flat[ends[s] - sizes[s] : ends[s]]].sum(axis=0)
        weights = nystroem @ _svm(chosen @ nystroem, y, cost)
    keep = np.flatnonzero(np.abs(weights) >= LEAST_WEIGHT * np.abs(weights).max())
    model = ToxicityModel(WordKernel([kernel.landmarks[i] for i in keep]), weights[keep].astype(np.float32), 1.0, 0.0)
    model.scale, model.shift = _calibrate(model.margins()(texts), toxic)
    return model


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    inside = np.ones(len(y), bool)
    for _ in range(30):
        a = x[inside] * cost[inside, None]
        w = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside])
        now = y * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w[:-1]


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the training margins, its targets drawn in from 0 and 1."""
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x = np.column_stack([margins, np.ones(len(margins))])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - target * z).sum() + 1e-3 * w @ w)

    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 2e-3 * np.eye(2), x.T @ (target - p) - 2e-3 * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return float(max(w[0], 1e-6)), float(w[1])


def training_sample(documents: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """A bounded sample of labelled texts, spread evenly by hash of their ids.

    At most ``TRAIN_TOXIC`` toxic and ``TRAIN_CLEAN`` clean documents of at most ``TRAIN_CHARS`` characters. Ids are chosen
    first, so no other texts are moved. Of rows that share an id, the first text in order counts.
    """
    marked = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    short = documents.filter(F.length("text") <= TRAIN_CHARS)
    known = short.select("doc_id").distinct().join(marked, "doc_id").withColumn("place", F.xxhash64("doc_id"))
    toxic, clean = (known.filter(F.col("toxic") == label).orderBy("place", "doc_id").limit(most) for label, most in ((1, TRAIN_TOXIC), (0, TRAIN_CLEAN)))
    chosen = short.select("doc_id", "text").join(F.broadcast(toxic.union(clean)), "doc_id")
    rows = chosen.groupBy("toxic", "place", "doc_id").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (-r["toxic"], r["place"], r["doc_id"]))
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def toxicity_score(spark: SparkSession, text: str, model: ToxicityModel) -> Column:
    """The toxicity, from 0 to 1, of the texts in column ``text``; a half or more is toxic.

    NULL and empty texts hold nothing toxic and get the lowest score. Nothing but the text is read.
    """
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = sent.value.scorer()
        for texts in batches:
            yield pd.Series(score(texts.tolist()), dtype="float64")

    return F.pandas_udf(run, "double")(text)
