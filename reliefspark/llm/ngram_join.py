"""Near duplicates: an exact Jaccard join of documents on their word shingles.

Similar documents are gathered into groups, each group keeps the union of its
members' tokens, and a document is compared with the members of another group only
if that union can hold enough of its tokens. Tokens here are hashed shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefspark.llm.components import connected_components, spanning_links
from reliefspark.llm.tokens import release_memory
from reliefspark.llm.words import mix, small_batches, word_hashes
from reliefspark.session import checkpointed

#: Tokens kept in a summary of the most frequent ones: at most 1 MB to broadcast.
FREQUENT = 1 << 16
#: Documents in a group, about.
GROUP = 256
#: Most ids that are broadcast: some MB.
MAX_BROADCAST = 200_000


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """The distinct `words`-word shingles of each text as ascending hashes.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    n = len(hashes) - words + 1
    joined = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(words if n > 0 else 0):
        joined = mix(joined + hashes[k: k + n] + np.uint64(k + 1))
    start = 0
    for count in counts.tolist():
        if count >= words:
            yield np.unique(joined[start: start + count - words + 1])
        elif count:
            yield mix(np.add.reduce(mix(hashes[start: start + count] * np.arange(3, 2 * count + 3, 2, dtype=np.uint64)),
                                    keepdims=True) + np.uint64(count))
        else:
            yield hashes[:0]
        start += count


def _heaviest(tokens: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A summary of counts with at most `size` tokens: all lose the count of the first one left out."""
    if len(tokens) > size:
        counts = counts - np.partition(counts, -size - 1)[-size - 1]
        tokens, counts = tokens[counts > 0], counts[counts > 0]
    return tokens, counts


def _frequent_tokens(docs: DataFrame, words: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all documents, ascending, and how frequent each is, by rank."""

    def summarise(batches):
        release_memory()
        tokens, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        for batch in small_batches(batches, 0, 4_000_000):
            new = np.concatenate([tokens[:0], *shingle_sets(batch.column(0).to_pylist(), words)])
            new, n = _heaviest(*np.unique(new, return_counts=True), size)
            tokens, where = np.unique(np.concatenate([tokens, new]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
            tokens, counts = _heaviest(tokens, counts, size)
        yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    found = (docs.select("text").mapInArrow(summarise, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
             .where("n > 1").orderBy(F.desc("n"), "token").limit(size).toArrow())
    tokens = found["token"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], (len(tokens) - order).astype(np.int32)


def _least_common(n: Column | np.ndarray | int, percent: int):
    """Least number of common tokens of a set of n tokens with a linked one."""
    return (n * percent + 99) // 100


def _least_shared(n: Column | np.ndarray | int, percent: int):
    """Least number of tokens that a set of n tokens shares with a larger linked one among the first of both.

    About half of the first tokens: unlike linked documents, others rarely have so many in common.
    """
    share = min(100 - percent, percent // 2)
    return F.floor(n * share / 100) + 1 if isinstance(n, Column) else n * share // 100 + 1


def _short(tokens: np.ndarray) -> np.ndarray:
    """Tokens in half the bytes. Different ones that become equal only add comparisons."""
    return (tokens >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _rare_first(tokens: np.ndarray, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """So many tokens, shortened, the rarest first, that a linked document shares `_least_shared` of them."""
    need = len(tokens) - _least_common(len(tokens), percent) + _least_shared(len(tokens), percent)
    known, rank = frequent
    if len(known):
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        tokens = tokens[np.argsort(np.where(known[at] == tokens, rank[at], 0), kind="stable")]
    taken, first = need, np.unique(_short(tokens[:need]))
    while len(first) < need and taken < len(tokens):  # some became equal when shortened
        taken += need - len(first)
        first = np.unique(_short(tokens[:taken]))
    return first


def _prefixes(docs: DataFrame, words: int, percent: int, frequent_size: int) -> DataFrame:
    """(doc_id, n, mark_a, mark_b, tokens): set size, 128 bits that tell sets apart, and rarest tokens."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_tokens(docs, words, frequent_size))
    least = percent / (100 - percent) if percent < 100 else np.inf  # smaller sets link only with equal ones

    def prefixes(batches):
        release_memory()
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column(1).to_pylist(), words))
            rare = [_rare_first(s, percent, frequent.value) if len(s) >= least else _short(s[:0]) for s in sets]
            sums = [np.array([f(s) for s in sets], dtype=np.uint64).view(np.int64)
                    for f in (lambda s: np.add.reduce(mix(s + np.uint64(1))), lambda s: np.add.reduce(mix(~s)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), _lists(rare)],
                ["doc_id", "n", "mark_a", "mark_b", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        prefixes, "doc_id long, n long, mark_a long, mark_b long, tokens array<int>")


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64) if flat.itemsize == 8 else flat))


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc, all): the whole sets of the documents in `wanted`."""

    def sets(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(list(shingle_sets(batch.column(1).to_pylist(), words)))], ["doc", "all"])

    texts = docs.select(F.col("doc_id").alias("doc"), "text").join(_near(wanted), "doc", "left_semi")
    return checkpointed(texts.mapInArrow(sets, "doc long, all array<long>").dropDuplicates(["doc"]))


def _near(ids: DataFrame) -> DataFrame:
    """A short list of ids goes to where texts or sets are; for a longer one, Spark decides how to join."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST else ids


def _links(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    full = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), words)
    left = full.select(F.col("doc").alias("a"), F.col("all").alias("all_a"))
    right = full.select(F.col("doc").alias("b"), F.col("all").alias("all_b"))
    both = F.size(F.array_intersect("all_a", "all_b"))
    return (left.join(_near(pairs), "a").join(right, "b")
            .where(both * 100 >= (F.size("all_a") + F.size("all_b") - both) * percent).select("a", "b"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, frequent_size: int = FREQUENT) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link when their sets of `words`-word shingles have a Jaccard
    similarity of at least `percent` per cent; component_id is the smallest doc_id
    that links lead to. A text with fewer words counts as one shingle; null texts
    and texts without words have none and link with nothing. Rows with equal sets,
    repeated rows too, are one document for the search. Rows without doc_id are
    compared only with equal sets. An empty table gives an empty result.

    1. Tokens are put in one order, rarest first (`frequent_size` tokens are known
       as frequent, the rest are ordered by hash; this order affects only speed).
       Linked documents share several of their first tokens; those that share fewer
       with all others leave the search.
    2. Each document is compared with the smallest one that shares many of its first
       tokens. Documents found similar that way form groups, and so do the others
       around the same document; large groups are divided.
    3. The matrix of first tokens and groups tells which groups can hold linked
       documents. Of these, the documents whose first tokens allow a link stay, and
       one is compared with a group's members only if the group's token union holds
       enough of its tokens. Only these documents' whole sets are moved.
    """
    sets = checkpointed(_prefixes(docs, words, percent, frequent_size))
    key = ["mark_a", "mark_b", "n"]
    classes = checkpointed(sets.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("doc"),
                                                                 F.first("tokens").alias("tokens")))
    sizes = classes.where("doc is not null").select("doc", "n")
    tokens = classes.where("doc is not null").select("doc", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").count().where("count > 1").select("token")
    tokens = checkpointed(tokens.join(shared, "token", "left_semi"))
    able = (tokens.groupBy("doc").count().join(sizes, "doc")
            .where(F.col("count") >= _fewest_shared(F.col("n"), percent)).select("doc", "n"))
    stars = tokens.groupBy("token").agg(F.min("doc").alias("star"))
    tokens = checkpointed(tokens.join(able, "doc").join(stars, "token"))

    stars = checkpointed(
        tokens.groupBy("doc", "n", "star").count().withColumn("likely", F.col("count") >= _fewest_shared(F.col("n"), percent))
        .groupBy("doc").agg(F.max(F.struct("count", (-F.col("star")).alias("star"), "likely")).alias("best"))
        .select("doc", (-F.col("best.star")).alias("star"), "best.likely"))
    likely = stars.where("likely and doc != star").select(F.col("doc").alias("a"), F.col("star").alias("b"))
    first = checkpointed(_links(likely, docs, words, percent))
    groups = _groups(stars, connected_components(first))
    labels = connected_components(first.union(_links_of_groups(tokens, groups, docs, words, percent)))

    named = (classes.select(*key, "doc").join(labels.withColumnRenamed("node", "doc"), "doc", "left")
             .select(*key, F.coalesce("component", "doc").alias("component")))
    return (sets.drop("tokens").join(named, key, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def _fewest_shared(n: Column, percent: int) -> Column:
    """As `_least_shared`, whatever the size of the linked set."""
    return _least_shared(F.floor(n * percent / 100), percent)


def _groups(stars: DataFrame, linked: DataFrame) -> DataFrame:
    """(doc, group, component): groups of about GROUP similar documents; component: if all are linked already."""
    named = (stars.join(linked.withColumnRenamed("node", "doc"), "doc", "left")
             .select("doc", F.coalesce("component", "star").alias("root"), F.col("component").isNull().alias("apart")))
    parts = named.groupBy("root", "apart").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    return checkpointed(named.join(parts, ["root", "apart"]).select(
        "doc", F.xxhash64("root", "apart", F.pmod(F.xxhash64("doc"), "parts")).alias("group"),
        F.expr("if(apart, null, root)").alias("component")))


def _links_of_groups(tokens: DataFrame, groups: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The links that join what isn't linked yet, from pairs of groups that share enough first tokens."""
    sizes = groups.groupBy("group").agg(F.count("*").alias("docs"), F.first("component").alias("component"))
    matrix = checkpointed(tokens.join(groups, "doc").groupBy("token", "group", "component")
                          .agg(F.min("n").alias("least"), F.max("n").alias("most")))
    a, b = (matrix.select("token", *(F.col(c).alias(f"{c}_{side}") for c in matrix.columns[1:])) for side in "ab")
    pairs = (a.join(b, "token").where("group_a < group_b and not component_a <=> component_b"
                                      " or group_a < group_b and component_a is null")
             .groupBy("group_a", "group_b").agg(F.count("*").alias("common"), *(
                 f(f"{c}_{side}").alias(f"{c}_{side}") for f, c in ((F.min, "least"), (F.max, "most")) for side in "ab"))
             .where((F.col("common") >= _least_shared(F.least("least_a", "least_b"), percent))
                    & (F.col("most_a") * 100 >= F.col("least_b") * percent)
                    & (F.col("most_b") * 100 >= F.col("least_a") * percent)).select("group_a", "group_b"))
    within = sizes.where("docs > 1 and component is null").select(F.col("group").alias("group_a"), F.col("group"))
    pairs = checkpointed(pairs.union(within)
                         .join(sizes.select(F.col("group").alias("group_a"), F.col("docs").alias("docs_a")), "group_a")
                         .join(sizes.select(F.col("group").alias("group_b"), F.col("docs").alias("docs_b")), "group_b"))

    alone = pairs.where("docs_a = 1 and docs_b = 1")
    single = (alone.join(groups.select(F.col("group").alias("group_a"), F.col("doc").alias("a")), "group_a")
              .join(groups.select(F.col("group").alias("group_b"), F.col("doc").alias("b")), "group_b").select("a", "b"))
    first = tokens.groupBy("doc", "n").agg(F.collect_list("token").alias("tokens"))  # a part of one document's set
    members = groups.select("group", "doc").join(first, "doc")
    pairs = pairs.where("docs_a > 1 or docs_b > 1").select("group_a", "group_b")
    sides = [pairs.where(apart).join(members.withColumnRenamed("group", side), side)
             .select("group_a", "group_b", F.lit(side == "group_b").alias("second"), "doc", "n", "tokens")
             for side, apart in (("group_a", "true"), ("group_b", "group_a != group_b"))]
    able = checkpointed(sides[0].union(sides[1]).groupBy("group_a", "group_b").applyInPandas(
        lambda rows: _able(rows, percent), "group_a long, group_b long, second boolean, doc long"))
    opened = (_full_sets(docs, able.select("doc").distinct(), words).join(_near(able), "doc")
              .groupBy("group_a", "group_b").applyInPandas(lambda rows: _open(rows, percent), "a long, b long"))
    return _links(single, docs, words, percent).union(opened)


def _sides(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are of the first group and which of the second, or twice those of the only one."""
    in_b = rows["second"].to_numpy(dtype=bool)
    return ~in_b, in_b if in_b.any() else ~in_b


def _common(token: np.ndarray, owner: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Matrix of how many tokens each of the rows a has in common with each of b; `owner`: the row of a token."""
    common = np.zeros((len(a), len(b)), dtype=np.float32)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    for start in range(0, int(token[-1]) + 1 if len(a) and len(b) else 0, 8192):
        some = slice(*np.searchsorted(token, [start, start + 8192]))
        has = np.zeros((n, min(8192, int(token[-1]) + 1 - start)), dtype=np.float32)
        has[owner[some], token[some] - start] = 1
        common += has[a] @ has[b].T
    return common


def _able(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The documents of two groups, or of one, whose first tokens allow a link with one of the other side."""
    a, b = map(np.flatnonzero, _sides(rows))
    owner = np.repeat(np.arange(len(rows)), rows["tokens"].map(len))
    _, token = np.unique(np.concatenate(rows["tokens"].to_list()), return_inverse=True)
    n = rows["n"].to_numpy()
    least, most = np.minimum(n[a][:, None], n[b]), np.maximum(n[a][:, None], n[b])
    able = (_common(token, owner, a, b, len(rows)) >= _least_shared(least, percent)) & (least * 100 >= most * percent)
    able &= a[:, None] != b
    return rows.iloc[np.union1d(a[able.any(axis=1)], b[able.any(axis=0)])][["group_a", "group_b", "second", "doc"]]


def _open(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the documents of two groups, or within one, as few as connect the same documents."""
    sizes = rows["all"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, token = np.unique(np.concatenate(rows["all"].to_list()), return_inverse=True)
    in_a, in_b = _sides(rows)
    sides = []
    for own, other in ((in_a, in_b), (in_b, in_a)):
        union = np.zeros(token.max() + 1, dtype=bool)
        union[token[other[owner]]] = True
        bound = np.bincount(owner, union[token], minlength=len(rows))
        sides.append(np.flatnonzero(own & (bound >= _least_common(sizes, percent))))
    a, b = sides
    common = _common(token, owner, a, b, len(rows))
    linked = common * 100 >= (sizes[a][:, None] + sizes[b] - common) * percent
    ids = rows["doc"].to_numpy()
    nodes, labels = spanning_links(linked, ids[a], ids[b])
    return pd.DataFrame({"a": nodes, "b": labels})
