"""Token ids in binary shard files, with an index that finds a document by its key in constant time.

A folder holds `payload-*.bin` (ids of documents in ascending key order, as
little-endian integers of `width` bytes), `index-*.npz` (for the keys of one
hash bucket) and `manifest.json`.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefspark.llm.tokens import encoder
from reliefspark.llm.words import mix, small_batches
from reliefspark.session import checkpointed

#: Words that a writing task remembers. Encoding takes most of its time and little memory.
REMEMBERED = 1_200_000
#: Keys in one index file, about.
BUCKET_KEYS = 200_000


def key_hash(keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """64-bit hash of a key and of its number among equal keys."""
    return mix(mix(keys.astype(np.int64).view(np.uint64) + np.uint64(1)) + copies.astype(np.uint64))


class HashIndex:
    """A minimal perfect hash over 64-bit key hashes, with a fingerprint at each slot.

    Keys that no other key meets in a level's bit table take a slot there; the
    others go to the next level. A slot's number is the count of set bits before it.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray):
        self.levels, self.fingerprints = levels, fingerprints
        self.bits = np.concatenate([*levels, np.zeros(1, dtype=bool)])
        self.before = np.cumsum(self.bits) - self.bits
        self.firsts = np.cumsum([0, *map(len, levels)])

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> HashIndex:
        levels, left = [], hashes
        while len(left):
            if len(levels) > 60:
                raise ValueError("two keys have the same hash")
            size = 2 * len(left)
            places = cls._places(left, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[places]]
        index = cls(levels, np.zeros(len(hashes), dtype=np.uint32))
        index.fingerprints[index._slots(hashes)] = (hashes >> np.uint64(32)).astype(np.uint32)
        return index

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = np.full(len(hashes), -1)
        for level, (first, bits) in enumerate(zip(self.firsts, self.levels)):
            open_ = np.flatnonzero(slots < 0)
            places = self._places(hashes[open_], level, len(bits))
            hit = bits[places]
            slots[open_[hit]] = self.before[first + places[hit]]
        return slots

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each key hash, or -1 for one that isn't in the index."""
        slots = self._slots(hashes)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == (hashes[known] >> np.uint64(32)).astype(np.uint32)
        return np.where(known, slots, -1)


def _write(folder: str, name: str, data: bytes) -> None:
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/{name}") as out:
        out.write(data)


def _read(folder: str, name: str) -> bytes:
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_file(f"{root}/{name}") as source:
        return source.read()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> dict:
    """Encode all texts of `docs` (doc_id, text), write the files of this module, return the manifest.

    `folder` is an absolute path or address that every executor can write to.
    `end_id` follows each document, and a null text is empty. Null keys count as
    the smallest number; rows with equal keys follow each other and are told
    apart by their number among them. Each attempt of a task writes a file of its
    own, and only those of finished tasks are named in the index.
    """
    width = 2 if encoder(tokenizer).size <= 1 << 16 and end_id < 1 << 16 else 4
    key = F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("key")

    def payload(batches):
        tokens, name = encoder(tokenizer, REMEMBERED), f"payload-{uuid.uuid4().hex}.bin"
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        place, last, copy, part = 0, None, 0, TaskContext.get().partitionId()
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in small_batches(batches):
                ids, sizes = tokens.encode(batch.column(1).to_pylist(), end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                copies = []
                for k in batch.column(0).to_pylist():
                    copy, last = copy + 1 if k == last else 0, k
                    copies.append(copy)
                offsets = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(copies, pa.int64()), pa.array([part] * len(sizes), pa.int64()),
                     pa.array([name] * len(sizes)), pa.array(offsets), pa.array(sizes)],
                    ["key", "copy", "part", "file", "offset", "n_tokens"])

    rows = checkpointed(docs.select(key, "text").repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        payload, "key long, copy long, part long, file string, offset long, n_tokens long"))
    shards = [r.asDict() for r in rows.groupBy("part", "file").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).orderBy("part").collect()]  # one a shard
    start = 0
    for number, shard in enumerate(shards):
        shard |= {"number": number, "start": start}
        start += shard["tokens"]
    buckets = max(1, -(-sum(s["documents"] for s in shards) // BUCKET_KEYS))
    numbers = {s["file"]: s["number"] for s in shards}

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = key_hash(rows["key"].to_numpy(), rows["copy"].to_numpy())
        built = HashIndex.build(hashes)
        order = np.argsort(built.slots(hashes))
        data = io.BytesIO()
        np.savez(data, fingerprints=built.fingerprints, sizes=np.array([len(x) for x in built.levels]),
                 levels=np.packbits(built.bits), shard=rows["file"].map(numbers).to_numpy()[order],
                 offset=rows["offset"].to_numpy()[order], n_tokens=rows["n_tokens"].to_numpy()[order])
        name = f"index-{uuid.uuid4().hex}.npz"
        _write(folder, name, data.getvalue())
        return pd.DataFrame({"bucket": [int(rows["bucket"].iloc[0])], "file": [name]})

    files = (rows.withColumn("bucket", F.pmod(F.xxhash64("key", "copy"), F.lit(buckets)))
             .groupBy("bucket").applyInPandas(index, "bucket long, file string").collect())  # one row a bucket
    manifest = {"width": width, "end_id": end_id, "shards": shards, "index": {str(b): f for b, f in files},
                "buckets": buckets}
    _write(folder, "manifest.json", json.dumps(manifest).encode())
    return manifest


def load_index(folder: str, name: str) -> tuple[HashIndex, dict[str, np.ndarray]]:
    """One index file: the hash, and shard, offset and n_tokens by slot."""
    stored = np.load(io.BytesIO(_read(folder, name)))
    sizes = stored["sizes"]
    bits = np.unpackbits(stored["levels"], count=int(sizes.sum())).astype(bool)
    return (HashIndex(np.split(bits, np.cumsum(sizes)[:-1]), stored["fingerprints"]),
            {k: stored[k] for k in ("shard", "offset", "n_tokens")})


def read_token_files(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """For each row of `keys` (doc_id): doc_id, start, n_tokens, ids_crc32, read from the files.

    Each key is looked up in its bucket's index; then each shard file is read once,
    front to back. `start` counts the ids of all documents before it. Keys that
    the files don't hold have nulls.
    """
    manifest = json.loads(_read(folder, "manifest.json"))
    shards, width = manifest["shards"], manifest["width"]
    key = F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long")
    asked = keys.select("doc_id", key.alias("key")).withColumn(
        "copy", (F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1).cast("long"))
    asked = asked.withColumn("bucket", F.pmod(F.xxhash64("key", "copy"), F.lit(manifest["buckets"])))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        name = manifest["index"].get(str(rows["bucket"].iloc[0]))
        out = rows[["doc_id"]].assign(shard=-1, offset=0, n_tokens=0)
        if name:
            index, places = load_index(folder, name)
            slots = index.slots(key_hash(rows["key"].to_numpy(), rows["copy"].to_numpy()))
            for column, values in places.items():
                out[column] = np.where(slots >= 0, values[slots], out[column])
        return out

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        if shard < 0:
            return rows[["doc_id"]].assign(start=None, n_tokens=None, ids_crc32=None)
        rows = rows.sort_values("offset")
        files, root = fs.FileSystem.from_uri(folder)
        crc = []
        with files.open_input_file(f"{root}/{shards[shard]['file']}") as source:
            for offset, n in zip(rows["offset"].tolist(), rows["n_tokens"].tolist()):
                source.seek(offset * width)
                ids = np.frombuffer(source.read(n * width), dtype=f"<u{width}")
                crc.append(zlib.crc32(ids.astype("<u4").tobytes()))
        return rows[["doc_id", "n_tokens"]].assign(start=rows["offset"] + shards[shard]["start"], ids_crc32=crc)

    found = asked.groupBy("bucket").applyInPandas(find, "doc_id long, shard long, offset long, n_tokens long")
    return found.groupBy("shard").applyInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
