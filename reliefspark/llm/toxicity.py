"""Toxic documents: two smoothed character language models, one for each class."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame

from reliefspark.llm.labelled import labelled_texts
from reliefspark.llm.quality import scored
from reliefspark.llm.words import fold, mix, prefix_hashes

#: Absolute discount of the shared counts.
DISCOUNT = 0.75
#: Counts that the shared distribution weighs in each class.
PRIOR = 5.0
#: Standard deviations by which the counts of an expression must differ between the classes to be used.
EVIDENCE = 4.0
#: Bytes of an expression: one that is predicted and those before it.
ORDER = 5
#: Places of the scoring table, as a power of two.
BITS = 22


def _grams(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash sums of the folded texts, where each expression starts, and expressions of each text."""
    parts = [b" " * (ORDER - 1) + fold(t) if t else b"" for t in texts]
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    counts = np.maximum(sizes - ORDER + 1, 0)
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts, counts


class ToxicityModel:
    """Log-likelihood ratios of characters under Kneser-Ney models of toxic and ordinary texts.

    Each class predicts a character from the four before it. Where its counts don't
    differ from the other class's beyond chance, it backs off to one distribution
    that both classes share; this one backs off to how many different expressions a
    character ends. So a rare expression isn't taken for a sign of either class. A
    logistic curve, fitted to labelled texts that weren't counted, turns the ratio
    per character into a probability.
    """

    def __init__(self, texts: list[str | None], labels: np.ndarray):
        fit = np.arange(len(labels)) % 4 > 0 if 0 < labels.sum() < len(labels) else np.ones(len(labels), dtype=bool)
        self.table = np.zeros(1 << BITS, dtype=np.float32)
        self._count([t for t, f in zip(texts, fit) if f], labels[fit])
        self.slope, self.offset = 1.0, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if not fit.all():
            rest = [t for t, f in zip(texts, fit) if not f]
            self._calibrate(np.concatenate([self.ratio(rest[i: i + 100]) for i in range(0, len(rest), 100)]),
                            labels[~fit])

    def _count(self, texts: list[str | None], labels: np.ndarray) -> None:
        keys, parts, seen = np.zeros(0, np.uint64), np.zeros((3, 0), np.uint64), np.zeros((2, 0))
        for at in range(0, len(texts), 100):
            data, starts, counts = _grams(texts[at: at + 100])
            prefix, down = prefix_hashes(data)
            text = np.repeat(np.arange(len(counts)), counts)
            gram, context, ending, end_context = (
                mix((prefix[starts + b] - prefix[starts + a]) * down[starts + a])
                for a, b in ((0, ORDER), (0, ORDER - 1), (1, ORDER), (1, ORDER - 1)))
            new, first, of = np.unique(gram, return_index=True, return_inverse=True)
            of, text = np.divmod(np.unique(of * len(counts) + text), len(counts))  # each text counts once
            toxic = labels[at: at + 100][text]
            n = np.stack([np.bincount(of, toxic == k, minlength=len(new)) for k in (1, 0)])
            more = np.stack([context[first], ending[first], end_context[first]])
            both, first, of = np.unique(np.concatenate([keys, new]), return_index=True, return_inverse=True)
            parts = np.concatenate([parts, more], axis=1)[:, first]
            seen = np.stack([np.bincount(of, np.concatenate([s, m]), minlength=len(both)) for s, m in zip(seen, n)])
            keys = both
        if not len(keys):
            return
        context, ending, end_context = (np.unique(p, return_inverse=True)[1] for p in parts)
        n = seen.sum(axis=0)
        shared = np.bincount(ending)[ending] / np.bincount(end_context)[end_context]
        shared = ((np.maximum(n - DISCOUNT, 0) + np.bincount(context, np.minimum(n, DISCOUNT))[context] * shared)
                  / np.bincount(context, n)[context])
        toxic_share = np.bincount(context, seen[0])[context] / np.bincount(context, n)[context]
        chance = np.sqrt(n * toxic_share * (1 - toxic_share) + 1)
        own = np.abs(seen[0] - n * toxic_share) > EVIDENCE * chance
        logs = [np.log(np.where(own, (m + PRIOR * shared) / (np.bincount(context, m)[context] + PRIOR), shared))
                for m in seen]
        self.table[keys >> np.uint64(64 - BITS)] = logs[0] - logs[1]

    def _calibrate(self, ratio: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression of the labels on the ratio, by Newton's method with a weak prior."""
        scale = ratio.std() or 1.0
        x = np.stack([ratio / scale, np.ones(len(ratio))])
        w = np.array([1.0, self.offset])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2), x @ (p - labels) + 0.01 * w)
            w = w - np.clip(step, -1, 1)
        self.slope, self.offset = max(float(w[0] / scale), 0.0), float(w[1])

    def ratio(self, texts: Iterable[str | None]) -> np.ndarray:
        """Toxic less ordinary log-likelihood per character of each text."""
        data, starts, counts = _grams(texts)
        prefix, down = prefix_hashes(data)
        gram = mix((prefix[starts + ORDER] - prefix[starts]) * down[starts])
        sums = np.concatenate([[0.0], np.cumsum(self.table[gram >> np.uint64(64 - BITS)], dtype=np.float64)])
        ends = np.cumsum(counts)
        return (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.ratio(texts) + self.offset, -50, 50)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = 0.3,
                    max_rows: int = 5000) -> DataFrame:
    """All columns of `docs` (doc_id, text, ...) with `score` (0 to 1) and `predicted` (1: toxic).

    The models are trained on at most `max_rows` documents of `labels` (doc_id,
    label) for which `learn` holds, and then read every whole text once. Null and
    empty texts have no evidence and get the score of a ratio of zero. Repeated
    rows count each; columns of `docs` named score or predicted are replaced;
    without labels, every score is 0.5. An empty table gives an empty result.
    """
    model = ToxicityModel(*labelled_texts(docs, labels.where(learn) if learn is not None else labels, max_rows))
    return scored(docs, model, threshold)
