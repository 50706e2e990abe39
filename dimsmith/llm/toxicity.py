"""Toxic documents, found by averaged subword embeddings and a linear softmax.

A word's vector is the mean of its own and its character n-grams' vectors, so a
misspelt word is close to the word it hides. A passage's vector is the mean of its
words', and a linear softmax tells its class. Embeddings and classifier are
trained together by gradient descent in numpy. A document is as toxic as its
worst passage: a few insults in a long text count like the same in a short one.

The label of a training document is known, not which of its passages earned
it. The first rounds give all passages the document's label; later ones give a
toxic label only to those passages that score highest in a toxic document. In
the end, documents that took no part in this turn the worst passage's logit
into a probability for its document.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 2**16
DIMENSIONS = 8
PASSAGE = 2
TRAINING_ROWS = 2000
THRESHOLD = 0.3
# ASCII letters and digits; all characters beyond ASCII count as letters too.
LETTERS = np.array([chr(c).isalnum() for c in range(128)])


class Bags(NamedTuple):
    """A text's n-grams in word order: their buckets, the passage of each, its share in the passage's mean, and how many each word has."""

    buckets: np.ndarray
    passages: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray


def subwords(text: str) -> Bags:
    """All words, and their n-grams of 3 to 5 characters with the blanks before and after the word.

    Case doesn't matter. Words end at blanks and punctuation; a single mark
    between letters belongs to the word. Texts without words have one empty passage.
    """
    codes = np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (codes > 127) | LETTERS[np.minimum(codes, 127)]
    inside = letter.copy()
    inside[1:-1] |= letter[:-2] & letter[2:] & (codes[1:-1] > 32)
    codes = np.where(inside, codes, 32).astype(np.uint32)
    word = np.cumsum(inside[1:] & ~inside[:-1])
    blanks = np.concatenate([[0], np.cumsum(~inside)])
    grams, owners, rolled = [], [], codes[:-1] * np.uint32(40503) + codes[1:]
    for n in (3, 4, 5):
        rolled = rolled[: len(codes) - n + 1] * np.uint32(40503) + codes[n - 1 :]
        whole = np.flatnonzero(blanks[n - 1 : len(codes)] == blanks[1 : len(codes) - n + 2])
        grams.append((rolled[whole] * np.uint32(2654435769) >> np.uint32(16)).astype(np.uint16))
        owners.append(word[whole] - 1)
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(begins):
        place = np.arange(len(codes), dtype=np.uint32) - np.repeat(np.append(0, begins), np.diff(np.append(0, begins), append=len(codes))).astype(np.uint32)
        spelling = np.add.reduceat(np.where(inside, codes * (place * np.uint32(2246822519) + np.uint32(3266489917)), 0).astype(np.uint32), begins)
        grams.append((spelling * np.uint32(2654435769) >> np.uint32(16)).astype(np.uint16))
        owners.append(np.arange(len(begins)))
    buckets, owner = np.concatenate(grams), np.concatenate(owners)
    if not len(buckets):
        return Bags(np.zeros(1, np.uint16), np.zeros(1, np.int64), np.zeros(1, np.float32), np.ones(1, np.int64))
    count = np.bincount(owner)
    passage = np.arange(len(count)) // PASSAGE
    share = 1 / (count * np.bincount(passage)[passage])
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    return Bags(buckets[order], passage[owner].astype(np.int32), share[owner].astype(np.float32), count)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with these starts and sizes, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])


class Passages:
    """The passages of many texts, as numbers of their words. The n-grams of a word are kept once, however often it occurs."""

    def __init__(self, texts: list[str]):
        known: dict[bytes, int] = {}
        words, shares, lengths, counts = array("i"), array("f"), array("i"), array("i")
        for text in texts:
            bags = subwords(text)
            ends = np.cumsum(bags.sizes)
            grams, edges = bags.buckets.tobytes(), [0, *(ends * bags.buckets.itemsize).tolist()]
            words.extend([known.setdefault(grams[a:b], len(known)) for a, b in zip(edges, edges[1:])])
            shares.frombytes(bags.shares[ends - 1].tobytes())
            length = np.bincount(bags.passages[ends - 1]).astype(np.int32)
            lengths.frombytes(length.tobytes())
            counts.append(len(length))
        self.words, self.shares, self.lengths, self.counts = map(np.asarray, (words, shares, lengths, counts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.buckets = np.frombuffer(b"".join(known), np.uint16)
        self.sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.buckets.itemsize
        self.firsts = np.cumsum(self.sizes) - self.sizes

    def grams(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The n-grams of some passages, their shares, and how many each passage has."""
        lengths = self.lengths[passages]
        places = _ranges(self.starts[passages], lengths)
        words = self.words[places]
        sizes = self.sizes[words]
        per_passage = np.add.reduceat(sizes, np.cumsum(lengths) - lengths)
        return self.buckets[_ranges(self.firsts[words], sizes)], np.repeat(self.shares[places], sizes), per_passage


class ToxicityModel(NamedTuple):
    """What each subword adds to a passage's logit, and the slope and shift from the worst passage to the document."""

    table: np.ndarray
    slope: float
    shift: float

    def worst(self, bags: Bags) -> float:
        return float(np.bincount(bags.passages, self.table[bags.buckets] * bags.shares).max())

    def score(self, text: str) -> float:
        """The probability, from 0 to 1, that ``text`` is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.worst(subwords(text)) + self.shift, -50, 50))))


def _fit_probability(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a weak pull to a gentle slope. Steps that overshoot are halved."""
    scale = max(float(np.abs(worst).max()), 1e-9)
    x, fit = np.column_stack([worst / scale, np.ones(len(worst))]), np.zeros(2)
    pull = np.diag([0.02, 0.002])
    loss = lambda f: np.logaddexp(0, x @ f).sum() - toxic @ (x @ f) + f @ pull @ f / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (p - toxic) + pull @ fit)
        while loss(fit - step) > loss(fit) and np.abs(step).max() > 1e-9:
            step /= 2
        fit = fit - step
    return float(fit[0] / scale), float(fit[1])


def train(texts: list[str], toxic: list[int], steps: int = 400, rate: float = 0.3, batch: int = 1500) -> ToxicityModel:
    """Fits embeddings and classifier to labelled texts. The same input gives the same model."""
    random, every = np.random.default_rng(0), np.array(toxic, float)
    turn_in_class = np.where(every > 0, np.cumsum(every > 0), np.cumsum(every <= 0))
    kept_back = turn_in_class % 5 == 0
    if len(set(every[kept_back])) < 2:
        kept_back[:] = False
    passages = Passages([t for t, back in zip(texts, kept_back) if not back])
    bags = every[~kept_back]
    owner = np.repeat(np.arange(len(bags)), passages.counts)

    embedding, linear, bias = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)), random.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    squares = [np.full_like(x, 1e-8) for x in (embedding, linear, bias)]
    scores, labels = np.zeros(len(owner)), bags[owner]
    parts = max(1, -(-len(owner) // batch))
    rounds = max(4, steps // parts)
    for turn in range(rounds):
        if turn >= max(1, rounds // 4):
            best = np.full(len(bags), -np.inf)
            np.maximum.at(best, owner, scores)
            labels = bags[owner] * ((scores >= best[owner]) | (scores > 0.5))
        for at in np.array_split(random.permutation(len(owner)), parts):
            used, share, size = passages.grams(at)
            begin = np.cumsum(size) - size
            means = np.add.reduceat(embedding[used] * share[:, None], begin, axis=0)
            odds = np.exp(np.clip(means @ linear + bias, -50, 50))
            odds /= odds.sum(1, keepdims=True)
            scores[at] = odds[:, 1]
            error = (odds - np.stack([1 - labels[at], labels[at]], 1)) / len(at)
            back = error @ linear.T
            to_grams = np.stack([np.bincount(used, np.repeat(b, size) * share, BUCKETS) for b in back.T], 1)
            for value, square, step in zip((embedding, linear, bias), squares, (to_grams, means.T @ error, error.sum(0))):
                square += step**2
                value -= rate * step / np.sqrt(square)
    model = ToxicityModel(embedding @ (linear[:, 1] - linear[:, 0]), 1.0, 0.0)
    tried = kept_back if kept_back.any() else ~kept_back
    slope, shift = _fit_probability(np.array([model.worst(subwords(t)) for t, use in zip(texts, tried) if use]), every[tried])
    return model._replace(slope=slope, shift=shift)


def held_out(doc_id: Column) -> Column:
    """True for the fold that no model learns from: a quarter of all ids by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model fitted to at most ``rows`` labelled documents outside the held-out fold, chosen by a hash of their ids.

    Rows without a label or id are not used. Without any toxic or any harmless
    example, every text scores next to 0.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"])
    toxic = sample["toxic"].astype(int).tolist()
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 0.0, -50.0)
    return train(sample["text"].fillna("").tolist(), toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the score of each row's whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.Series([own.score(t or "") for t in texts], dtype=float)

    return docs.withColumn("toxicity", F.pandas_udf(scores, "double")(F.col("text")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    rows = docs.withColumnRenamed("toxicity", "_toxicity") if "toxicity" in docs.columns else docs
    return score_toxicity(rows, trained_model(docs, labels)).where(F.col("toxicity") < threshold).drop("toxicity").toDF(*docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, trained_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
