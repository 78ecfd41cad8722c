"""Log-probabilities of whole documents under a self-attention language model of the corpus."""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefspark.llm.attention import AttentionModel
from reliefspark.llm.tokens import Encoder, encoder, release_memory
from reliefspark.llm.words import placed_words, small_batches
from reliefspark.session import checkpointed

#: Most frequent words whose counts are broadcast (4 MB); the counts of others are joined.
BROADCAST_WORDS = 1 << 18
#: Symbols of a text that are stored and learned together, a multiple of the attention window.
PIECE = 256
#: Symbols that one task learns from, about, unless that makes more than PARTS parts.
PART = 2_000_000
PARTS = 1000
LN10 = np.log(10)


@dataclass
class _Words:
    """The different words of some texts, by hash, with their subword ids, and where they stand."""

    hashes: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    of: np.ndarray
    counts: np.ndarray

    def symbols(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts in order, and how many each text has.

        A symbol is a subword id, plus `size` if it is the first of its word; 2 * size ends each text.
        """
        starts = np.cumsum(self.sizes) - self.sizes
        own = self.ids.astype(np.int64)
        own[starts[self.sizes > 0]] += size
        sizes = self.sizes[self.of]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = own[np.arange(ends[-1]) + np.repeat(starts[self.of] - ends[:-1], sizes)]
        ends = ends[np.cumsum(self.counts)]
        return np.insert(flat, ends, 2 * size), np.diff(ends, prepend=0) + 1


def _words(tokens: Encoder, texts: list[str | None]) -> _Words:
    *placed, hashes, counts = placed_words(texts)
    number = tokens.numbers(*placed, hashes)
    there = np.flatnonzero(np.bincount(number))
    hash_of, place_of = np.zeros((2, tokens.known.count), np.int64)
    hash_of[number], place_of[there] = hashes.view(np.int64), np.arange(len(there))
    return _Words(hash_of[there], *tokens.ids_of(there), place_of[number], counts)


@dataclass
class CorpusModel:
    """What scoring needs: the attention model, and its number for each symbol."""

    number: np.ndarray
    attention: AttentionModel

    def sequence(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the odds of each text's symbols, each scored once.

        Windows overlap by an eighth: a window's first places are only context for
        the others, but for the first window of a text.
        """
        size = self.attention.window
        context = size // 8
        step, numbers = size - context, self.number[symbols]
        end, ends = self.number[-1], np.cumsum(counts)
        windows = np.maximum(-(-(counts - context) // step), 1)
        text = np.repeat(np.arange(len(counts)), windows)
        place = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * step
        out = np.zeros(len(symbols))
        for at in range(0, len(text), 256):  # few enough for a processor's cache
            t, p = text[at: at + 256, None], place[at: at + 256, None] + np.arange(size)
            inside = p < counts[t]
            where = np.where(inside, (ends - counts)[t] + p, 0)
            before = np.where(p > 0, numbers[np.maximum(where - 1, 0)], end)
            new = inside & ((place[at: at + 256, None] == 0) | (np.arange(size) >= context))
            odds = self.attention.log_odds(before, np.where(new, numbers[where], -1))
            out[where[new]] = odds[new] / LN10
        return out


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key with the sum of its n."""
    keys, of = np.unique(keys, return_inverse=True)
    return keys, np.bincount(of, n, len(keys)).astype(np.int64)


class _Tally:
    """How often keys came, merged only now and then, so that merging costs little."""

    def __init__(self):
        self.parts, self.merged, self.waiting = [], 0, 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.parts.append(_sums(keys, n))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > max(self.merged, 300_000):
            self.parts = [self.counts()]
            self.merged, self.waiting = len(self.parts[0][0]), 0

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return _sums(*map(np.concatenate, zip(*self.parts)))


def _pieces(symbols: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Texts cut into pieces of up to PIECE symbols: text and number of each piece, and the symbol before it with its own."""
    many = -(-sizes // PIECE)
    text = np.repeat(np.arange(len(sizes)), many)
    number = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    starts = np.cumsum(sizes)[text] - sizes[text] + number * PIECE
    lengths = np.minimum(sizes[text] - number * PIECE, PIECE) + 1
    ends = np.cumsum(lengths)
    at = np.arange(lengths.sum()) + np.repeat(starts - 1 - (ends - lengths), lengths)
    held = symbols[at].astype(np.int32)
    held[(ends - lengths)[number == 0]] = end
    return text, number, pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(held))


def _read(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One pass over `docs` (doc_id, text): (kind, key, n, symbols), with counts n for each part of the table.

    Kinds: 0 words by hash, 1 symbols, 2 texts; 3 holds the symbols of a piece
    of a text, with its doc_id and number in key and n.
    """

    def read(batches):
        tokens = encoder(tokenizer)
        tallies, texts = [_Tally() for _ in range(2)], 0
        for batch in small_batches(batches, 1, 1_000_000):
            values = batch.column(1).to_pylist()
            words = _words(tokens, values)
            symbols, in_text = words.symbols(tokens.size)
            texts += len(values)
            n = np.bincount(words.of, minlength=len(words.hashes))
            tallies[0].add(words.hashes, n)
            n = np.bincount(symbols)
            tallies[1].add(np.flatnonzero(n), n[n > 0])
            text, number, pieces = _pieces(symbols, in_text, 2 * tokens.size)
            yield row(3, batch.column(0).take(pa.array(text)), number, pieces)
            if tallies[0].merged > 2_000_000:
                yield from rows(0, *tallies[0].counts())
                tallies[0] = _Tally()
        for kind, tally in enumerate(tallies):
            yield from rows(kind, *tally.counts())
        yield from rows(2, np.zeros(1, np.int64), np.array([texts]))

    def rows(kind, keys, n):
        for at in range(0, len(keys), 100_000):
            yield row(kind, pa.array(keys[at: at + 100_000]), n[at: at + 100_000])

    def row(kind, keys, n, symbols=None):
        symbols = pa.nulls(len(n), pa.list_(pa.int32())) if symbols is None else symbols
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind, np.int32)), keys, pa.array(n), symbols],
                                          ["kind", "key", "n", "symbols"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "kind int, key long, n long, symbols array<int>")


def _windows(pieces: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols before each place and at it, in windows; -1 fills a piece's last window."""
    lengths = pieces.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) - 1
    flat = pieces.flatten().to_numpy().astype(np.int64)
    padded = -(-lengths // window) * window
    place = np.arange(lengths.sum())
    source = place + np.repeat(np.arange(len(lengths)), lengths)
    target = place + np.repeat(np.cumsum(padded - lengths) - (padded - lengths), lengths)
    x, y = np.zeros(padded.sum(), np.int64), np.full(padded.sum(), -1)
    x[target], y[target] = flat[source], flat[source + 1]
    return x.reshape(-1, window), y.reshape(-1, window)


def _fit_to_all(pieces: DataFrame, model: CorpusModel, symbols: int) -> None:
    """Fit the attention weights to all pieces, once each.

    Pieces are dealt by their content into parts of about PART symbols, each in a fixed
    order. Each part goes on from the weights so far, and the mean of the parts' weights, by the
    symbols they read, is the result. So it doesn't depend on how the table is stored.
    """
    shared = pieces.sparkSession.sparkContext.broadcast(model)

    def fit(batches):
        attention, number = deepcopy(shared.value.attention), shared.value.number
        release_memory()
        read = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                x, y = _windows(batch.column(0).slice(at, 2000), attention.window)
                attention.train(number[x], np.where(y < 0, -1, number[y]), epochs=1, batch=128, rate=0.003)
                read += int((y >= 0).sum())
        if read:
            yield row(attention.weights() * float(read), read)

    def add(batches):
        total, read = 0.0, 0
        for batch in batches:
            for weights, n in zip(batch.column(0), batch.column(1).to_pylist()):
                total, read = total + weights.values.to_numpy(), read + n
        if read:
            yield row(total, read)

    def row(weights, read):
        return pa.RecordBatch.from_arrays([pa.array([weights], pa.list_(pa.float64())), pa.array([read])], ["weights", "read"])

    schema = "weights array<double>, read long"
    dealt = (pieces.withColumn("place", F.xxhash64("key", "n", "symbols")).repartition(min(-(-symbols // PART), PARTS), "place")
             .sortWithinPartitions("place").select("symbols"))
    # Sums of sums: the driver gets a few rows, however many parts there are.
    sums = dealt.mapInArrow(fit, schema).repartition(8).mapInArrow(add, schema).toArrow()
    read = sum(sums["read"].to_pylist())
    if read:
        model.attention.set_weights(sum(w.values.to_numpy() for w in sums["weights"]) / read)


def _train(pieces: DataFrame, counts: DataFrame, tokenizer: str, max_windows: int) -> CorpusModel:
    """An attention model of all symbols, fitted to all training texts.

    Its weights start from a fit to at most `max_windows` windows, so that the parts
    begin near each other and their mean is meaningful.
    """
    found = counts.where("kind = 1").select("key", "n").toPandas()  # at most one row a symbol
    n = np.bincount(found["key"], found["n"], minlength=2 * encoder(tokenizer).size + 1)
    order = np.argsort(-n, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    model = CorpusModel(number, AttentionModel(n[order]))
    window = model.attention.window
    some = (pieces.orderBy(F.xxhash64("key", "n", "symbols")).limit(max(max_windows * window // PIECE, 1))
            .select("symbols").toArrow()["symbols"].combine_chunks())
    if len(some):
        x, y = _windows(some, window)
        model.attention.train(number[x], np.where(y < 0, -1, number[y]))
        _fit_to_all(pieces, model, int(n.sum()))
    return model


def corpus_scores(docs: DataFrame, tokenizer: str, held_out: Column, max_windows: int = 12_000) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its log10 probability, learned from rows not held out.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    Tokens are words, with A-Z in lower case, and one end. base_score sums log10 of
    (c + 1) / (N + V + 1) for a token's count c, all tokens N and distinct tokens V
    of the training texts; n_known tokens have c > 0.

    For `score`, a word is its subword ids, the first of them marked. Self-attention over the
    symbols before gives the odds of each one, also of a word's further ids and of the end.
    The attention weights are fitted to all training texts, starting from a fit to at most
    `max_windows` windows drawn evenly from them. Each symbol is scored once. The same rows get
    the same scores, but for rounding, however they are split into files and partitions.

    A null text is empty and has one token, its end. Repeated rows count each, and
    an empty table gives an empty result; without training rows all counts are 0.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = docs.where("not held_out")
    read = checkpointed(_read(learned, tokenizer))
    counts = checkpointed(read.where("kind < 3").groupBy("kind", "key").agg(F.sum("n").alias("n")))
    model = _train(read.where("kind = 3").select("key", "n", "symbols"), counts, tokenizer, max_windows)
    known_words = counts.where("kind = 0").select(F.col("key").alias("word"), "n")
    texts = counts.where("kind = 2").agg(F.sum("n")).first()[0] or 0
    kinds, n_words = known_words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = n_words + texts, kinds + (texts > 0)
    top = known_words.orderBy(F.desc("n"), "word").limit(BROADCAST_WORDS).toPandas().sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast((model, top["word"].to_numpy(), top["n"].to_numpy()))
    all_known, less = kinds <= BROADCAST_WORDS, float(np.log10(total + distinct + 1))

    def score(batches):
        model, known, n = shared.value
        tokens = encoder(tokenizer)
        for batch in small_batches(batches, 1, 1_000_000):
            words = _words(tokens, batch.column(1).to_pylist())
            different, of, counts = words.hashes, words.of, words.counts
            symbols, in_text = words.symbols(tokens.size)
            odds = np.concatenate([[0.0], np.cumsum(model.sequence(symbols, in_text))])
            at = np.minimum(np.searchsorted(known, different), max(len(known) - 1, 0))
            c = (np.where(known[at] == different, n[at], 0) if len(known) else np.zeros(len(different)))[of]
            ends = np.concatenate([[0], np.cumsum(counts)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[ends]) for v in (np.log10(c + 1), c > 0)]
            rare = np.flatnonzero(c == 0) if not all_known else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts + 1), pa.array(sums[1].astype(np.int64)), pa.array(sums[0]),
                 pa.array(np.diff(odds[np.concatenate([[0], np.cumsum(in_text)])])),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends).astype(np.int32)), pa.array(different[of[rare]]))],
                ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare"])

    scored = checkpointed(docs.select("doc_id", "text", "held_out").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(known_words, "word").groupBy("row")
            .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) + float(np.log10(texts + 1)) - F.col("n_tokens") * less)
        .alias("base_score"), "score")
