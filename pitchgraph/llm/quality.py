"""Keeps documents of good quality: fixed rules, then a classifier of hashed n-grams.

The classifier is a logistic regression on the shares of hashed word 1- and 2-grams and
character 4-grams, trained on labelled rows; its probability is calibrated on labelled rows
that the training did not see.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchgraph.llm.words import Words, mix, pieces, sums, text_bytes, window_starts, windows, words_of

BUCKET_BITS = 18
KINDS = 3
#: Labelled documents that the classifier learns from, chosen by a hash of their id.
TRAINING_ROWS = 4000
#: Documents below this probability of good quality are rejected.
KEEP_FROM = 0.3
SYMBOLS = b"#*$%&|<>"

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Of each text, the words in windows that its text holds twice or more."""
    starts = np.flatnonzero(window_starts(words, size))
    keys = windows(words.hashes, size)[starts] ^ mix(words.text_of[starts].astype(np.uint64))
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    twice = starts[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(order) else starts
    covered = np.zeros(len(words.hashes), bool)
    for k in range(size):
        covered[twice + k] = True
    return sums(covered, words.first)


def statistics(texts: list[bytes], words: Words) -> list[np.ndarray]:
    """The columns of STATISTICS."""
    data = np.frombuffer(words.blob, np.uint8)
    limits = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    tables = np.zeros((2, 256), bool)
    tables[0] = (np.arange(256) & 0xC0) != 0x80
    tables[0, [0x20, *range(0x09, 0x0E)]] = False
    tables[1, list(SYMBOLS)] = True
    characters, symbols = (sums(t[data], limits) for t in tables)
    return [words.counts, characters, symbols, np.array([repeated_lines(t) for t in texts], np.int64), repeated_words(words)]


def ngrams(texts: list[bytes], words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For word 1-grams, word 2-grams and character 4-grams: their buckets, and where each text's begin."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield words.hashes >> shift, words.first
    pairs = np.flatnonzero(window_starts(words, 2))
    yield windows(words.hashes, 2)[pairs] >> shift, np.searchsorted(pairs, words.first)
    data = np.frombuffer(words.blob + b"\n\n\n", np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))


def fit(shares: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, epochs: int = 8, batch: int = 32) -> np.ndarray:
    """Weights of a logistic regression by AdaGrad; the last one is the constant.

    ``shares`` holds each document's features and their values.
    """
    weights, seen = np.zeros(KINDS << BUCKET_BITS), np.full(KINDS << BUCKET_BITS, 1e-12)
    constant, order = 0.0, np.random.default_rng(0).permutation(len(shares))
    for _ in range(epochs):
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            features, values = (np.concatenate([shares[r][k] for r in rows]) for k in (0, 1))
            row = np.repeat(np.arange(len(rows)), [len(shares[r][0]) for r in rows])
            score = np.bincount(row, values * weights[features], len(rows)) + constant
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good[rows]
            used, back = np.unique(features, return_inverse=True)
            slope = np.bincount(back, values * error[row])
            seen[used] += slope**2
            weights[used] -= 2.0 * slope / np.sqrt(seen[used])
            constant -= 0.05 * error.mean()
    return np.append(weights, constant)


def calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and constant of the logistic curve from scores to probabilities, by Newton steps."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    scale = scores.std() or 1.0
    x, beta = np.column_stack((scores / scale, np.ones(len(scores)))), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * beta)
    return beta[0] / scale, beta[1]


def always_good() -> np.ndarray:
    """Weights under which every text counts as good."""
    weights = np.zeros((KINDS << BUCKET_BITS) + 1)
    weights[-1] = 30.0
    return weights


def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads labelled texts and returns one row: the classifier's weights, scaled to give log odds."""
    shares, good = [], []
    for part in (p for b in batches for p in pieces(b)):
        texts = text_bytes(part.column("text"))
        good += part.column("good").to_pylist()
        kinds = [(b.astype(np.int64) + (k << BUCKET_BITS), first) for k, (b, first) in enumerate(ngrams(texts, words_of(texts)))]
        for row in range(len(texts)):
            own = [np.unique(b[first[row] : first[row + 1]], return_counts=True) for b, first in kinds]
            shares.append((np.concatenate([f for f, _ in own]), np.concatenate([n / max(1, n.sum()) for _, n in own])))
    good = np.array(good, bool)
    weights = always_good()
    held = np.arange(len(good)) % 5 == 0
    if len(set(good[held])) == 2 and len(set(good[~held])) == 2:
        weights = fit([s for s, h in zip(shares, held, strict=True) if not h], good[~held])
        scores = np.array([values @ weights[features] for (features, values), h in zip(shares, held, strict=True) if h]) + weights[-1]
        slope, constant = calibrate(scores, good[held])
        weights = weights * slope
        weights[-1] += constant
    yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()])], names=["weights"])


def quality_weights(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> bytes:
    """Trains the classifier in one task on at most ``rows`` labelled documents.

    ``labels`` has doc_id and quality (1 is good); rows without either are left out. Where the
    labels know one quality only, every document counts as good.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    order = F.xxhash64("doc_id")
    chosen = known.orderBy(order, "doc_id").limit(5 * rows)
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy(order, "doc_id", F.xxhash64("text")).limit(rows)
    trained = sample.select("text", "good").coalesce(1).mapInArrow(train, "weights binary").first()
    return bytes(trained[0]) if trained else always_good().astype(np.float32).tobytes()


def score_quality(docs: DataFrame, weights: bytes, keep_from: float = KEEP_FROM) -> DataFrame:
    """All columns of ``docs`` and the quality columns.

    Added are the counts of STATISTICS, ``base_failed`` (under 50 words, or more than half of
    the words in repeated 3-word windows), ``quality`` (the probability that the text is good)
    and ``kept``. Columns of ``docs`` with these names are replaced. A null or empty text has no
    words and fails. Every row is judged on its own, so repeated rows get equal results.
    """
    verdict = StructType.fromDDL(f"{STATISTICS}, base_failed boolean, quality double, kept boolean")
    docs = docs.drop(*verdict.names)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    added = verdict.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(shared.value, np.float32).astype(np.float64)
        for part in (p for b in batches for p in pieces(b)):
            texts = text_bytes(part.column("text"))
            words = words_of(texts)
            counts = statistics(texts, words)
            n, repeated = counts[0], counts[-1]
            failed = (n < 50) | (100 * repeated > 50 * n)
            odds = np.full(len(texts), table[-1])
            for k, (buckets, first) in enumerate(ngrams(texts, words)):
                odds += sums(table[k << BUCKET_BITS : (k + 1) << BUCKET_BITS][buckets], first) / np.maximum(1, np.diff(first))
            good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            columns = [pa.array(c.astype(np.int64)) for c in counts] + [pa.array(failed), pa.array(good), pa.array(~failed & (good >= keep_from))]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *added])

    return docs.mapInArrow(score, StructType(docs.schema.fields + verdict.fields))
