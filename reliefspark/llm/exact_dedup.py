"""Exact duplicates: documents whose texts are equal but for white space."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefspark.session import checkpointed


def without_blanks(text: Column) -> Column:
    """The text (null: empty) without the six ASCII white-space characters."""
    return reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit("")), " \n\t\r\v\f", F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of `docs` (doc_id, text): the document that stays for its text.

    Rows are grouped by a 128-bit hash of the text without white space. In each
    group of several rows, the least and the greatest text are compared byte by
    byte; where they differ, different texts share the hash and the group is
    split by the texts themselves. Of equal texts, the longest original text
    (in code points) stays, then the smallest doc_id. A null text counts as
    empty, all empty texts are equal, repeated rows count each, and an empty
    table gives an empty result. Other columns of `docs` are ignored.

    Only hashes and lengths pass through the grouping. Texts are moved once,
    to be compared, and grouped minima are combined before the shuffle, so a text
    that makes up a third of all rows does not meet in one task.
    """
    rows = docs.select("doc_id", without_blanks(F.col("text")).alias("body"),
                       F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
    rows = rows.withColumn("hash", content_hash(F.col("body")))
    facts = checkpointed(rows.select("doc_id", "n_chars", "hash", F.sha2("body", 256).alias("text_sha256")))
    several = facts.groupBy("hash").count().where("count > 1").select("hash")
    texts = rows.select("hash", "body").join(several, "hash", "left_semi")
    collided = checkpointed(texts.groupBy("hash").agg(F.min("body").alias("lo"), F.max("body").alias("hi"))
                            .where("lo != hi").select("hash"))
    if collided.isEmpty():
        return _with_keeper(facts, ["hash"])
    split = (rows.join(F.broadcast(collided) if collided.count() < 10_000 else collided, "hash", "left_semi")
             .withColumn("text_sha256", F.sha2("body", 256)))
    sound = facts.join(collided, "hash", "left_anti")
    return _with_keeper(sound, ["hash"]).unionByName(_with_keeper(split, ["hash", "body"]))


def _with_keeper(rows: DataFrame, key: list[str]) -> DataFrame:
    first = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("gap"), "doc_id"))
    groups = rows.groupBy(*key).agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, key).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
