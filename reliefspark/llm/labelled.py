"""Labelled texts for training classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kept_back(remainder: int, of: int, key: str = "doc_id") -> Column:
    """Whether a document is held out: crc32 of its id as text leaves this remainder."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % of == remainder, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels (0 or 1) of at most `max_rows` of the documents, drawn evenly by a hash of their ids.

    `labels` has doc_id and label; rows with another label or none are left out, and so
    are those of documents that `docs` lacks.
    """
    drawn = (labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
             .dropDuplicates(["doc_id"]).join(docs.select("doc_id"), "doc_id", "left_semi")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most max_rows rows
            .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").select("text", "label").toArrow())
    return rows["text"].to_pylist(), rows["label"].to_numpy().astype(np.int64)
