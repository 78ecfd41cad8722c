"""A small causal self-attention model in numpy: trained by gradient descent, scored in windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _bounded(z: np.ndarray) -> np.ndarray:
    """Scores, of which those beyond 80 become 80, so that no sum of their powers overflows."""
    if max(z.max(initial=0), -z.min(initial=0)) > 80:
        np.clip(z, -80, 80, out=z)
    return z


def _powers(z: np.ndarray) -> np.ndarray:
    """e to the power of scores, in their place."""
    return np.exp(_bounded(z), out=z)


def _sums(z: np.ndarray) -> np.ndarray:
    """The sum of each row."""
    return z @ np.ones(z.shape[1], z.dtype)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The transpose of a times b, in blocks of rows that fit a processor's cache."""
    return sum(a[at: at + 512].T @ b[at: at + 512] for at in range(0, len(a), 512))


def _classes(shares: np.ndarray) -> np.ndarray:
    """Where each class of symbols starts, in falling order of their shares, and where the last one ends.

    A class ends where its share times its members reaches 2. So frequent symbols are in
    small classes and rare ones in large classes, and few odds are computed for a symbol on average.
    """
    starts, sums = [0], np.concatenate([[0.0], np.cumsum(shares)])
    while starts[-1] < len(shares):
        at = starts[-1]
        few, many = at + 1, len(shares)
        while few < many:
            middle = (few + many) // 2
            few, many = (few, middle) if (sums[middle] - sums[at]) * (middle - at) >= 2 else (middle + 1, many)
        starts.append(few)
    return np.array(starts)


class AttentionModel:
    """Predicts the next symbol from up to `window` symbols before it.

    Symbols are numbered by falling count. One layer of masked attention and the last symbol's own
    vector give the odds of each class of symbols, and of each symbol in its class. As
    context, the `inputs` most frequent symbols have vectors of their own; others share their class's.
    Symbols that never came have equal odds, which together are those of a new symbol.
    """

    def __init__(self, counts: np.ndarray, inputs: int = 1024, window: int = 32, size: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(size)).astype(np.float32)
        self.seen, total = int((counts > 0).sum()), float(counts.sum())
        unseen = len(counts) - self.seen
        new = self.seen / (total + self.seen) if self.seen and unseen else float(unseen > 0)  # odds of a new symbol
        self.log_seen, self.log_unseen = np.log(max(1 - new, 1e-300)), np.log(max(new, 1e-300) / max(unseen, 1))
        shares = counts[: self.seen] / max(total, 1)
        self.starts = _classes(shares)
        classes = len(self.starts) - 1
        self.class_of = np.repeat(np.arange(classes), np.diff(self.starts))
        self.input_of = np.full(len(counts), inputs + classes)
        self.input_of[: self.seen] = np.where(np.arange(self.seen) < inputs, np.arange(self.seen), inputs + self.class_of)
        self.window = window
        self.p = {"symbol": draw(inputs + classes + 1, size), "place": draw(window, size), "query": draw(size, size),
                  "key": draw(size, size), "value": draw(size, size)}
        of_class = np.bincount(self.class_of, shares, classes)
        for c, odds in [(-1, of_class), *((c, shares[self.starts[c]: self.starts[c + 1]] / of_class[c]) for c in range(classes))]:
            # Weights of classes (-1) or of the members of one. The last row, which a 1 in each vector meets, is their bias.
            self.p["out", c] = np.vstack([np.zeros((2 * size, len(odds))), np.log(odds)]).astype(np.float32)
        self.steps = 0
        self.first, self.second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))  # Adam's means
        self.mask = np.tril(np.ones((window, window), dtype=np.float32))

    def _hidden(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """For all places (rows): vectors and a 1, these times query and key, attention before it is divided by its sums,
        the sums, what attention gathers, and vectors beside its values and a 1."""
        p, (rows, n) = self.p, x.shape
        size = p["symbol"].shape[1]
        e = np.ones((rows, n, size + 1), np.float32)
        np.add(p["symbol"].take(x, axis=0), p["place"][:n], out=e[..., :size])
        u = (e.reshape(rows * n, -1)[:, :size] @ (p["query"] @ p["key"].T)).reshape(rows, n, size)
        w = _powers(u @ e[..., :size].transpose(0, 2, 1))
        w *= self.mask[:n, :n]
        gathered = (w @ e).reshape(rows * n, -1)
        sums = gathered[:, size:].copy()
        gathered = gathered[:, :size] / sums
        both = np.ones((rows * n, 2 * size + 1), np.float32)
        both[:, :size] = e.reshape(rows * n, -1)[:, :size]
        np.matmul(gathered, p["value"], out=both[:, size: -1])
        return e, u, w, sums, gathered, both

    def _by_class(self, places: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Places in the order of the classes of their symbols y."""
        return places[np.argsort(self.class_of[y[places]].astype(np.int16), kind="stable")]

    def _choices(self, held: np.ndarray, y: np.ndarray) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        """The choices that lead from vectors to symbols y, ordered by class: of a class (-1), then in each class.

        Gives each choice with its places and scores, all scores in one row, and where in it those of the chosen
        classes and of the chosen members lie. A class of one member leaves no choice.
        """
        classes, members = self.class_of[y], np.diff(self.starts)
        ends = np.searchsorted(classes, np.arange(len(self.starts)))
        sizes = np.where(members > 1, np.diff(ends) * members, 0)
        firsts = len(y) * len(members) + np.cumsum(sizes) - sizes
        row, places = np.empty(len(y) * len(members) + sizes.sum(), np.float32), np.arange(len(y))
        choices = [(-1, slice(0, len(y)), row[: len(y) * len(members)].reshape(len(y), -1))]
        for c in np.flatnonzero(sizes).tolist():
            choices.append((c, slice(ends[c], ends[c + 1]), row[firsts[c]: firsts[c] + sizes[c]].reshape(-1, members[c])))
        for c, at, z in choices:
            np.matmul(held[at], self.p["out", c], out=z)
        own = (firsts - ends[:-1] * members - self.starts[:-1])[classes] + places * members[classes] + y
        return choices, _bounded(row), places * len(members) + classes, np.where(members[classes] > 1, own, -1)

    def log_odds(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Natural logarithm of the odds of symbol y (-1: none) after each place of the windows x (rows of symbols)."""
        out = np.where(y.ravel() < 0, 0, self.log_unseen)
        known = np.flatnonzero((y.ravel() >= 0) & (y.ravel() < self.seen))
        if len(known):
            known = self._by_class(known, y.ravel())
            both = self._hidden(self.input_of[x])[-1].take(known, axis=0)
            choices, row, of_class, own = self._choices(both, y.ravel()[known])
            odds = self.log_seen + row[of_class] + np.where(own < 0, 0, row[own])
            np.exp(row, out=row)
            sums = np.ones((2, len(known)), np.float32)
            for c, at, z in choices:
                sums[int(c >= 0), at] = _sums(z)
            out[known] = odds - np.log(sums).sum(axis=0)
        return out.reshape(y.shape)

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 2, batch: int = 32, rate: float = 0.005,
              seed: int = 1) -> None:
        """Fit symbols y (-1: none) to the windows x by Adam, going on from earlier calls."""
        rng = np.random.default_rng(seed)
        # All weights lie in one row, and so do their means and gradients, so that a step changes them together.
        row, first, second = (np.concatenate([v.ravel() for v in x.values()]) for x in (self.p, self.first, self.second))
        grads, ends = np.zeros_like(row), np.cumsum([v.size for v in self.p.values()])
        decay = np.full(len(row), 1 - rate * 0.1, np.float32)
        for name, weights in self._parts(decay).items():
            if name[0] == "out":
                weights[-1] = 1  # a bias doesn't decay
        p, self.first, self.second, g = (self._parts(x) for x in (row, first, second, grads))
        self.p, place_of = p, {name: i for i, name in enumerate(p)}
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                some = order[at: at + batch]
                xs, ys = self.input_of[x[some]], y[some].ravel()
                e, u, w, sums, gathered, both = self._hidden(xs)
                size, known = u.shape[2], self._by_class(np.flatnonzero(ys >= 0), ys)
                held, dheld = both.take(known, axis=0), np.empty((2, len(known), 2 * size), np.float32)
                used = np.array([isinstance(name, str) for name in p])
                choices, row_d, of_class, own = self._choices(held, ys[known])
                np.exp(row_d, out=row_d)
                for _, _, d in choices:
                    d *= (1 / (_sums(d) * np.float32(len(known))))[:, None]
                row_d[of_class] -= np.float32(1 / len(known))
                row_d[own[own >= 0]] -= np.float32(1 / len(known))
                dheld[1, own < 0] = 0
                for c, places, d in choices:
                    g["out", c][:] = _product(held[places], d)
                    np.matmul(d, p["out", c][:-1].T, out=dheld[int(c >= 0), places])
                    used[place_of["out", c]] = True
                place = np.full(len(both), len(known))  # a row of zeros, for places without a symbol
                place[known] = np.arange(len(known))
                dboth = np.vstack([dheld[0] + dheld[1], np.zeros((1, 2 * size), np.float32)]).take(place, axis=0)
                # Back through the values, then through attention. The last column takes each row's mean from its scores.
                dvalue, flat = dboth[:, size:], e.reshape(len(both), -1)[:, :size]
                g["value"][:] = _product(gathered, dvalue)
                back = np.empty((len(both), size + 1), np.float32)
                np.divide(dvalue @ p["value"].T, sums, out=back[:, :size])
                np.negative(_sums(back[:, :size] * gathered), out=back[:, size])
                back = back.reshape(e.shape)
                dw = back @ e.transpose(0, 2, 1)
                dw *= w
                du = (dw @ e[..., :size]).reshape(flat.shape)
                de = w.transpose(0, 2, 1) @ back[..., :size]
                de += dw.transpose(0, 2, 1) @ u
                de = de.reshape(flat.shape)
                de += dboth[:, :size]
                de += du @ (p["key"] @ p["query"].T)
                both_ways = _product(flat, du)
                np.matmul(both_ways, p["key"], out=g["query"])
                np.matmul(both_ways.T, p["query"], out=g["key"])
                order_x = np.argsort(xs.ravel().astype(np.int16), kind="stable")
                sorted_x = xs.ravel()[order_x]
                firsts = np.flatnonzero(np.diff(sorted_x, prepend=-1))
                g["symbol"][:] = 0
                g["symbol"][sorted_x[firsts]] = np.add.reduceat(de.take(order_x, axis=0), firsts, axis=0)
                g["place"][:] = 0
                g["place"][: xs.shape[1]] = de.reshape(*xs.shape, size).sum(axis=0)
                self.steps += 1
                edges = np.flatnonzero(np.diff(used, prepend=False, append=False))
                # The means are kept as sums, 10 and 100 times as large, which takes fewer steps.
                root = 10 * (1 - 0.99 ** self.steps) ** 0.5
                pace = rate * root / (10 - 10 * 0.9 ** self.steps)
                for a, b in zip(edges[::2], edges[1::2]):  # weights of classes that didn't come stay as they are
                    stop = ends[b - 1]
                    for start in range(ends[a - 1] if a else 0, stop, 16_384):  # few enough for a processor's cache
                        part = slice(start, min(start + 16_384, stop))
                        grad, mean, square, weights = grads[part], first[part], second[part], row[part]
                        mean *= 0.9
                        mean += grad
                        grad *= grad
                        square *= 0.99
                        square += grad
                        np.sqrt(square, out=grad)
                        grad += 1e-8 * root
                        np.divide(mean, grad, out=grad)
                        grad *= pace
                        weights *= decay[part]
                        weights -= grad

    def _parts(self, row: np.ndarray) -> dict:
        """Views of a row in the shapes of the weights."""
        ends = np.cumsum([v.size for v in self.p.values()])
        return {k: part.reshape(v.shape) for (k, v), part in zip(self.p.items(), np.split(row, ends[:-1]))}

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def set_weights(self, row: np.ndarray) -> None:
        """Take weights from a row as `weights` gives it."""
        self.p = self._parts(row.astype(np.float32))
