"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What speaks for either are features of the line and of its two
neighbours, and that neighbouring lines tend to agree. The marginal probability of each line
being good comes from the forward-backward recursion; weighted by the lines' lengths, they
average to the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from umbral.llm.common import bounded_sample

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
STOPS = b".,;:?!'\"()-"
SIGNS = b"#$%&*+/<=>@[\\]^_`{|}~"
# Upper ends of the classes that each measure of a line falls into.
EDGES = {
    "words": (1, 3, 8, 20, 60),
    "letters a word": (1.5, 3, 5, 7, 10),
    "different words": (0.1, 0.3, 0.5, 0.7, 0.9),
    "capitals": (0.0, 0.05, 0.15, 0.3, 0.6),
    "digits": (0.0, 0.03, 0.1, 0.3, 0.6),
    "stops": (0.0, 0.02, 0.05, 0.1, 0.2),
    "signs": (0.0, 0.02, 0.05, 0.1, 0.2),
}
CLASSES = 6
WIDTH = len(EDGES) * CLASSES
LIMITS = [np.array(edges) for edges in EDGES.values()]


def measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each line (its own, the last line's, the next one's), and the lines' lengths in bytes."""
    rows = []
    for line in text.encode("utf-8", "replace").split(b"\n"):
        words, size = line.split(), max(1, len(line))
        n = max(1, len(words))
        share = lambda signs, line=line, size=size: (len(line) - len(line.translate(None, signs))) / size
        rows.append((len(words), (size - n + 1) / n, len(set(words)) / n, share(UPPER), share(DIGITS), share(STOPS), share(SIGNS), size))
    table = np.array(rows)
    own = np.stack([np.searchsorted(limits, table[:, k]) + k * CLASSES for k, limits in enumerate(LIMITS)], 1)
    outside = np.full((1, len(LIMITS)), 3 * WIDTH)  # stands for no neighbour
    before = np.concatenate((outside, own[:-1] + WIDTH))
    after = np.concatenate((own[1:] + 2 * WIDTH, outside))
    return np.concatenate((own, before, after), 1), table[:, -1]


def messages(odds: np.ndarray, same: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of good for each line; ``odds`` has a column for each line of a document.

    ``same`` is the weight of two neighbours agreeing. The backward message leaves out the line's own odds.
    """
    passed = lambda x: np.logaddexp(x + same, 0) - np.logaddexp(x, same)
    forward, backward = odds.copy(), np.zeros_like(odds)
    for t in range(1, odds.shape[1]):
        forward[:, t] += passed(forward[:, t - 1])
    for t in range(odds.shape[1] - 2, -1, -1):
        backward[:, t] = passed(odds[:, t + 1] + backward[:, t + 1])
    return forward, backward


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    same: float
    shift: float  # log-odds between the labels of all rows and of the sample

    def scores(self, texts: list[str]) -> np.ndarray:
        measured = [measures(t) for t in texts]
        out = np.zeros(len(texts))
        for group in by_length([len(sizes) for _, sizes in measured]):
            odds, sizes = (np.zeros((len(group), max(len(measured[i][1]) for i in group))) for _ in range(2))
            for row, i in enumerate(group):
                # Padding has no odds: it passes on what it gets, and tells a document nothing.
                odds[row, : len(measured[i][1])] = self.weights[measured[i][0]].sum(1)
                sizes[row, : len(measured[i][1])] = measured[i][1]
            forward, backward = messages(odds, self.same)
            out[group] = (sigmoid(forward + backward + self.shift) * sizes).sum(1) / sizes.sum(1)
        return out


def by_length(lengths: list[int], most: int = 1 << 20) -> Iterator[list[int]]:
    """Places of the lengths in groups of similar ones, each with up to ``most`` cells once padded."""
    group = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if group and (lengths[i] > 2 * lengths[group[0]] or lengths[i] * len(group) > most):
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def train(samples: list[tuple[str, int]], shift: float = 0.0, steps: int = 200, rate: float = 0.1, penalty: float = 1e-3) -> QualityModel:
    """Fit the weights by gradient ascent on the likelihood of the labels; every line has its document's label."""
    weights, same = np.zeros(3 * WIDTH + 1), 0.0
    groups = []
    measured = [measures(text) for text, _ in samples]
    for group in by_length([len(sizes) for _, sizes in measured]):
        there = np.zeros((len(group), max(len(measured[i][1]) for i in group)), bool)
        for row, i in enumerate(group):
            there[row, : len(measured[i][1])] = True
        groups.append((there, np.concatenate([measured[i][0] for i in group]), np.array([samples[i][1] for i in group], float)[:, None]))
    lines = max(1, sum(there.sum() for there, _, _ in groups))
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        slope = np.zeros(len(weights) + 1)
        for there, features, label in groups:
            odds = np.zeros(there.shape)
            odds[there] = weights[features].sum(1)
            forward, backward = messages(odds, same)
            missing = (label - sigmoid(forward + backward))[there]
            slope[:-1] += np.bincount(features.ravel(), np.repeat(missing, features.shape[1]), len(weights))
            a, b = forward[:, :-1], (odds + backward)[:, 1:]
            agree = sigmoid(same + np.logaddexp(a + b, 0) - np.logaddexp(a, b))
            slope[-1] += ((1 - agree) * there[:, 1:]).sum()
        slope = slope / lines - penalty * np.append(weights, same)
        moments = np.array([0.9, 0.99])[:, None] * moments + np.array([0.1, 0.01])[:, None] * np.array([slope, slope**2])
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, same = weights + change[:-1], same + change[-1]
    return QualityModel(weights, float(same), shift)


def train_on(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = 1500, longest: int = 20_000) -> QualityModel:
    """Learn from a bounded sample of the labelled documents.

    The sample has about ``per_label`` documents of label 0 and of label 1, chosen by hash, of up to
    ``longest`` characters each.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(label).alias("label")).distinct()
    of = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = bounded_sample(known, "label", per_label, 2)
    texts = docs.where(F.length(text) <= longest).select(F.col(id).alias("id"), F.col(text).alias("text"))
    # At most 4 * per_label rows of two numbers are broadcast, and as many texts collected.
    rows = texts.join(F.broadcast(chosen), "id").select("text", "label").limit(4 * per_label).collect()
    samples = sorted((r["text"], int(r["label"])) for r in rows)
    good = sum(own for _, own in samples)
    shift = np.log((of.get(1, 0) + 1) / (of.get(0, 0) + 1)) - np.log((good + 1) / (len(samples) - good + 1))
    return train(samples, float(shift))


def quality_score(text: str, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a document is of good quality. A null or empty text counts as one blank line."""

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [texts[i : i + 1000].to_pylist() for i in range(0, len(texts), 1000)]
            yield pa.array(np.concatenate([model.scores([t or "" for t in part]) for part in parts]) if parts else [], pa.float64())

    return score(F.col(text))
