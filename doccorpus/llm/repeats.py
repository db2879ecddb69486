"""Remove byte strings of 100 bytes that already occurred earlier, in the same or another document.

The search follows the difference-cover way of sorting suffixes. Only positions whose
remainder lies in a difference cover are sampled; of any two places in any two texts,
some equal step leads to sampled positions in both. So each pair of equal 100-byte
strings shows as a pair of equal sampled names, which are 44 bytes long. Names that
occur once are dropped. Around the others all suffixes are merged: their first 100
bytes are brought together, and each is compared with the earliest of its kind.
Since no comparison needs more than 100 bytes, a name is a hash of its bytes and no
recursion on names is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.llm.common import col, pieces
from doccorpus.llm.fingerprints import Powers, mixed
from doccorpus.llm.similar import bucket_rows, gather_batch, owners
from doccorpus.session import ship_package, work_dir
from doccorpus.sources.tables import store

LENGTH = 100
PERIOD = 57
COVER = (1, 6, 7, 9, 19, 38, 42, 49)  # every remainder modulo 57 is a difference of two of these
NAME = LENGTH - PERIOD + 1

# Strings are hashed modulo 2**64, which keeps all bits.
POWERS = Powers(0x9E3779B97F4A7C15, 2**64, np.multiply)
SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))


def span_hashes(data: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ``length`` bytes from each position in ``at`` on."""
    powers = POWERS.upto(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(SYMBOLS[data] * powers[0, :-1], out=prefix[1:])
    return mixed((prefix[at + length] - prefix[at]) * powers[1, at])


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def sampled(data: np.ndarray) -> np.ndarray:
    """Sampled positions of a text that is long enough to hold a repeat."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64)
    places = (np.arange(0, len(data), PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places <= len(data) - NAME]


def own_hash(data: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest()) >> 1


def names(text: str) -> tuple[np.ndarray, int]:
    """Sorted hashes of the text's sampled names, and a hash of the whole text."""
    data = as_bytes(text)
    return np.sort(span_hashes(data, NAME, sampled(data))), own_hash(data)


def candidates(data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions whose next 100 bytes hold a name that occurs elsewhere; ``counts`` follow the sorted names."""
    places = sampled(data)
    repeated = places[np.argsort(span_hashes(data, NAME, places), kind="stable")[counts > 1]]
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, np.maximum(repeated - PERIOD + 1, 0), 1)
    np.add.at(change, repeated + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: len(data) - LENGTH + 1] > 0)


def _edges(buckets: int) -> np.ndarray:
    return np.array([(2**64 // buckets + 1) * k for k in range(1, buckets)], np.uint64)


def _count_in_texts(table: pa.Table) -> pa.Table:
    """Replace each hash by how often it occurs in different texts, up to 255; whole copies count as one text."""
    parts = [np.frombuffer(h, np.uint32) for h in table["hashes"].to_pylist()]
    hashes = np.concatenate(parts)
    documents, lengths = zip(*(np.unique(owners(s), return_counts=True) for s in table["steps"].to_pylist()))
    marks = [np.array(m, np.int64) for m in table["marks"].to_pylist()]
    marks = np.concatenate([m if ids is None else m[d] for m, d, ids in zip(marks, documents, table["ids"].to_pylist())])
    kept = np.zeros(len(marks), bool)
    kept[np.unique(marks, return_index=True)[1]] = True
    values, counts = np.unique(hashes[np.repeat(kept, np.concatenate(lengths))], return_counts=True)
    found = np.zeros(0, np.uint8)
    if len(hashes):
        found = np.minimum(counts, 255).astype(np.uint8)[np.searchsorted(values, hashes)]
    ends = np.cumsum([len(part) for part in parts])[:-1]
    return table.set_column(2, "hashes", pa.array([part.tobytes() for part in np.split(found, ends)], pa.binary()))


def _in_buckets(data: np.ndarray, counts: bytes, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's candidate strings, bucket after bucket: where they start, their hashes, and how many each bucket has."""
    starts = candidates(data, np.frombuffer(counts, np.uint8))
    hashes = span_hashes(data, LENGTH, starts)
    bucket = np.searchsorted(_edges(buckets), hashes, side="right")
    order = np.argsort(bucket, kind="stable")
    return starts[order], hashes[order], np.bincount(bucket, minlength=buckets)


def _window_rows(texts: DataFrame, buckets: int) -> DataFrame:
    """Deal the hashes of all candidate strings out to buckets; the texts stay where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        for batch in pieces(batches):
            ids, marks, sizes = [], [], []
            parts: list[list[np.ndarray]] = [[] for _ in range(buckets)]
            for key, text, mark, counts in zip(*(c.to_pylist() for c in batch.columns)):
                data = as_bytes(text)
                if own_hash(data) != mark:
                    continue  # another row with the same id
                _, hashes, lengths = _in_buckets(data, counts, buckets)
                for part, own in zip(parts, np.split(hashes, np.cumsum(lengths)[:-1])):
                    part.append(own)
                ids.append(key)
                marks.append(mark)
                sizes.append(lengths)
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch_id] * buckets),
                        pa.array(range(buckets), pa.int32()),
                        pa.array([np.concatenate(p).tobytes() for p in parts], pa.binary()),
                        pa.array([s.tobytes() for s in np.stack(sizes, axis=1).astype(np.int32)], pa.binary()),
                        pa.array([ids] * buckets, pa.list_(pa.int64())),
                        pa.array([marks] + [None] * (buckets - 1), pa.list_(pa.int64())),
                    ],
                    ["batch", "bucket", "hashes", "sizes", "ids", "marks"],
                )
            batch_id += 1

    kind = "batch long, bucket int, hashes binary, sizes binary, ids array<long>, marks array<long>"
    return texts.mapInArrow(run, kind)


def _mark_later(table: pa.Table) -> pa.Table:
    """Replace each hash by whether an equal one stands earlier: in a smaller id, or before it in the same text."""
    parts = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
    sizes = [np.frombuffer(s, np.int32) for s in table["sizes"].to_pylist()]
    owner = np.concatenate([np.repeat(np.array(i, np.int64), s) for i, s in zip(table["ids"].to_pylist(), sizes)])
    hashes = np.concatenate(parts)
    order = np.lexsort((owner, hashes))  # stable, so strings of one text stay in order
    later = np.zeros(len(hashes), np.uint8)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    marks = [np.packbits(part).tobytes() for part in np.split(later, np.cumsum([len(p) for p in parts])[:-1])]
    return table.set_column(2, "hashes", pa.array(marks, pa.binary()))


def _by_document(table: pa.Table) -> pa.Table:
    """For each document of a batch that repeats anything: which of its candidate strings, bucket after bucket."""
    table = table.sort_by("bucket")
    sizes = np.stack([np.frombuffer(s, np.int32) for s in table["sizes"].to_pylist()])
    marks = [np.unpackbits(np.frombuffer(m, np.uint8)) for m in table["hashes"].to_pylist()]
    ends = np.cumsum(sizes, axis=1)
    out = []
    for d, (key, own) in enumerate(zip(table["ids"][0].as_py(), table["marks"][0].as_py())):
        later = np.concatenate([m[e[d] - s[d] : e[d]] for m, s, e in zip(marks, sizes, ends)])
        if later.any():
            out.append((key, own, np.packbits(later).tobytes()))
    keys, owns, bits = zip(*out) if out else ((), (), ())
    return pa.table({"key": pa.array(keys, pa.int64()), "own": pa.array(owns, pa.int64()), "later": pa.array(bits, pa.binary())})


def _cut(texts: DataFrame, buckets: int) -> DataFrame:
    """One row per document that repeats anything: what is removed, and a digest of what stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for key, text, mark, counts, own, later in zip(*(c.to_pylist() for c in batch.columns)):
                data = as_bytes(text)
                if mark != own or own_hash(data) != mark:
                    continue  # another row with the same id
                starts, _, _ = _in_buckets(data, counts, buckets)
                repeated = starts[np.unpackbits(np.frombuffer(later, np.uint8), count=len(starts)) > 0]
                change = np.zeros(len(data) + 1, np.int64)
                change[repeated] += 1
                change[repeated + LENGTH] -= 1
                gone = np.cumsum(change)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
                digests = (hashlib.sha256(part).hexdigest() for part in (data, data[~gone]))
                out.append((key, int(gone.sum()), spans, *digests))
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["id", "n_removed", "n_spans", "sha", "kept_sha256"])

    return texts.mapInArrow(run, "id long, n_removed long, n_spans long, sha string, kept_sha256 string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, a digest of what stays.

    Every byte is removed that lies in a 100-byte string which also starts earlier, in
    a document with a smaller id or earlier in the same one. Ids are whole numbers; rows
    that repeat both id and text count as one document. Null and short texts keep all.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "repeats")
    text = F.coalesce(col(text_col), F.lit(""))
    plain = docs.select(col(id_col).cast("long").alias("id"), text.alias("text"))
    whole = store(
        plain.select("id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), f"{folder}/whole"
    )
    firsts = whole.filter(f"n_bytes >= {LENGTH}").groupBy("sha").agg(F.min("id").alias("first"))

    packed = bucket_rows(docs, names, id_col, text_col, all_marks=True)
    counted = packed.groupBy("bucket").applyInArrow(_count_in_texts, packed.schema)

    def with_repeats(table: pa.Table) -> pa.Table:
        return gather_batch(table, 0.0)

    found = counted.groupBy("batch").applyInArrow(with_repeats, "id long, mark long, n long, counts binary")
    found = store(found.filter("counts is not null").select("id", "mark", "counts").distinct(), f"{folder}/found")
    chosen = found.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi")

    # Both uses of the texts read one shuffle by id. The order makes a repeated task form the same batches.
    buckets = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = plain.join(chosen, "id").select("id", "text", "mark", "counts").repartition("id")
    rows = _window_rows(texts.distinct().sortWithinPartitions("id", "mark", "text"), buckets)
    marked = rows.groupBy("bucket").applyInArrow(_mark_later, rows.schema)
    later = marked.groupBy("batch").applyInArrow(_by_document, "key long, own long, later binary")
    cut = _cut(texts.join(later, F.col("id") == F.col("key")).select(*texts.columns, "own", "later"), buckets)
    cut = store(cut.distinct(), f"{folder}/cut")
    copy = F.col("first") < F.col("id")
    return (
        whole.join(firsts, "sha", "left")
        .join(cut, ["id", "sha"], "left")
        .select(
            F.col("id").alias(id_col),
            "n_bytes",
            F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"),
        )
    )
