"""Toxicity scores from subword-bag embeddings and a linear softmax, trained together in numpy.

A word is the average of its character n-grams' vectors, a text the average of
its words, and the softmax reads that average. A misspelling that training never
saw still shares most n-grams with the word it imitates. As averaging and the
output layer are linear, a trained model reduces to one number per n-gram, and
scoring a text to averaging remembered numbers of its words.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handsetiq.llm.columns import column, text_or_empty

BUCKETS = 1 << 15
DIMENSIONS = 16
GRAMS = (3, 4, 5)
# Brings averages over hundreds of words to the scale that gradient steps suit.
GAIN = 30.0
# Keeps the small weights of long texts within half precision.
SCALE = 1024
# Blank words in every average: a few odd words alone don't make a short text toxic.
BLANK_WORDS = 5
REMEMBERED_WORDS = 500_000
EDGES = string.punctuation + "¡¿«»“”„’‘…"


def words_of(text: str | None) -> list[str]:
    """A text's words in lower case, with any punctuation that touches them."""
    return (text or "").lower().split()


def subwords(word: str) -> np.ndarray:
    """Buckets of a word and its character n-grams; ``<`` and ``>`` mark its ends."""
    marked = f"<{word.strip(EDGES) or word}>"
    grams = [marked] + [marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)]
    return np.array([crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams])


def subword_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text as buckets and ``SCALE`` times their weights in its average."""
    counts = Counter(words_of(text))
    if not counts:
        return np.empty(0, np.uint16), np.empty(0, np.float16)
    ids = [subwords(w) for w in counts]
    weights = np.concatenate([np.full(len(i), n / len(i)) for i, n in zip(ids, counts.values())])
    bag = np.bincount(np.concatenate(ids), weights, BUCKETS) / (sum(counts.values()) + BLANK_WORDS)
    used = np.flatnonzero(bag)
    return used.astype(np.uint16), (SCALE * bag[used]).astype(np.float16)


@dataclass
class ToxicityModel:
    """One number per subword bucket and a bias: the log-odds of toxicity."""

    weights: np.ndarray
    bias: float
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def _word(self, word: str) -> float:
        if len(self._known) >= REMEMBERED_WORDS:
            self._known.clear()
        self._known[word] = value = float(self.weights[subwords(word)].mean())
        return value

    def score(self, text: str | None) -> float:
        """Probability of toxicity; a text without words gets the bias alone."""
        words, known = words_of(text), self._known
        try:
            total = sum(map(known.__getitem__, words))
        except KeyError:
            total = sum(known[w] if w in known else self._word(w) for w in words)
        return float(1 / (1 + np.exp(-(total / (len(words) + BLANK_WORDS) + self.bias))))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, epochs: int = 14, batch: int = 128, rate: float = 0.01, dropout: float = 0.5, seed: int = 3) -> ToxicityModel:
    """Train embeddings and softmax jointly with Adam on weighted subword bags.

    Leaving out a random half of each text's subwords in every pass keeps the
    model from learning rare ones by heart.
    """
    random = np.random.default_rng(seed)
    share = float(np.clip(toxic.mean() if len(toxic) else 0, 1e-3, 1 - 1e-3))
    p = [random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype("f4"), random.normal(0, 0.1, (DIMENSIONS, 2)).astype("f4"), np.log([1 - share, share]).astype("f4")]
    mean, spread, step = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p], 0
    truth = np.eye(2, dtype="f4")[toxic.astype(int)]
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            seen = []
            for ids, weights in (bags[n] for n in rows):
                left = random.random(len(ids), "f4") >= dropout
                seen.append((ids[left], weights[left] * np.float32(GAIN / SCALE / (1 - dropout))))
            average = np.stack([weights @ p[0][ids] for ids, weights in seen])
            logits = average @ p[1] + p[2]
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - truth[rows]) / len(rows)
            slopes = [np.zeros_like(p[0]), average.T @ error, error.sum(0)]
            for (ids, weights), back in zip(seen, error @ p[1].T):
                slopes[0][ids] += np.outer(weights, back)
            step += 1
            for w, g, m, v in zip(p, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    direction = p[1][:, 1] - p[1][:, 0]
    return ToxicityModel((GAIN * p[0] @ direction).astype("f4"), float(p[2][1] - p[2][0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", documents: int = 6000) -> ToxicityModel:
    """Fit on at most ``documents`` labelled documents, chosen by a hash of their key.

    Executors turn whole texts into subword bags of at most ``BUCKETS`` numbers
    each; only these reach the driver. Rows with a null key or label are left
    out. Without any labelled document the model gives every text a low score.
    """
    chosen = labels.where(column(key).isNotNull() & column(label).isNotNull()).groupBy(column(key).alias("key")).agg(F.max(column(label)).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key").limit(documents)
    # The sample's size is fixed, so it can go to every executor and the texts stay in place.
    rows = docs.select(column(key).alias("key"), text_or_empty(text).alias("text")).join(F.broadcast(chosen), "key").select("text", "toxic")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, weights = zip(*map(subword_bag, batch["text"].to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array([i.tobytes() for i in ids], pa.binary()), pa.array([w.tobytes() for w in weights], pa.binary()), batch["toxic"]], ["ids", "weights", "toxic"])

    found = rows.mapInArrow(read, "ids binary, weights binary, toxic int").limit(2 * documents).toArrow()
    # Views of the Arrow buffers, in an order that doesn't depend on the tasks.
    view = lambda column, kind: [np.frombuffer(v.as_buffer(), kind) for v in found[column]]
    bags, toxic = list(zip(view("ids", np.uint16), view("weights", np.float16))), found["toxic"].to_numpy()
    order = sorted(range(len(bags)), key=lambda n: (len(bags[n][0]), bags[n][1][:8].tolist(), toxic[n]))
    return fit([bags[n] for n in order], toxic[order])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of each whole text, between 0 and 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([model.score(t) for t in part], dtype="float64")

    return score(text)
