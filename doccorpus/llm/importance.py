"""Draw the documents that resemble a target, by importance resampling over hashed word n-grams.

A text is normalised to its words with one space between them and scanned once; the
running CRC-32 is kept at the start and end of every word. The CRC-32 of any n-gram
follows from two of these: feeding zero bytes to a CRC is linear over GF(2), so the
prefix before the n-gram, shifted by the n-gram's length, cancels out of the prefix that
ends with it. No n-gram is ever spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from doccorpus.llm.common import col, pieces
from doccorpus.operators.prefix import running_sums
from doccorpus.session import ship_package, work_dir
from doccorpus.sources.tables import store

BUCKETS = 10_000
BLOCK = 1 << 20  # bytes of one text looked at together

# Digits and letters make words, and so do all bytes of other than ASCII characters; the rest of ASCII parts them.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


@cache
def zero_byte() -> np.ndarray:
    """What feeding one zero byte does to a CRC with each lowest byte (polynomial EDB88320, bits reversed)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


@cache
def shifts(digit: int) -> np.ndarray:
    """Per count n of 0 to 63, byte of a CRC and its value: the CRC after n * 64**digit zero bytes."""
    out = np.empty((64, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for n in range(1, 64):
        if digit:
            out[n] = shifted_once(shifted_once(out[n - 1], shifts(digit - 1)[63]), shifts(digit - 1)[1])
        else:
            out[n] = zero_byte()[out[n - 1] & 255] ^ (out[n - 1] >> 8)
    return out


def shifted_once(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255] ^ table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24]


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC after its own number of zero bytes, by the digits of that number to base 64."""
    out, digit = crcs.copy(), 0
    rest = lengths
    at = np.arange(len(crcs))
    while len(at):
        table, rows, now = shifts(digit).reshape(-1), (rest & 63) << 10, out[at]
        out[at] = (
            table[rows + (now & 255)]
            ^ table[rows + 256 + ((now >> 8) & 255)]
            ^ table[rows + 512 + ((now >> 16) & 255)]
            ^ table[rows + 768 + (now >> 24)]
        )
        more = rest > 63
        at, rest, digit = at[more], rest[more] >> 6, digit + 1
    return out


def ngram_crcs(words: list[bytes], longest: int, skip: int = 0) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` words joined by one space, if its last word is not among the first ``skip``."""
    ends = np.array(list(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0))[1:], np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    before = np.concatenate(([np.uint32(0)], ends[:-1]))
    low = (before ^ np.uint32(0xFFFFFFFF)) ^ np.uint32(32)  # one more byte, the space before the word
    starts = (zero_byte()[low & 255] ^ (low >> 8)) ^ np.uint32(0xFFFFFFFF)
    stop = np.cumsum(sizes + 1)
    found = []
    for n in range(1, longest + 1):
        first = max(skip - n + 1, 0)
        last = slice(first + n - 1, len(words))
        opening = slice(first, len(words) - n + 1)
        if first + n <= len(words):
            length = stop[last] - stop[opening] + sizes[opening]
            found.append(ends[last] ^ shifted(starts[opening], length))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def text_features(text: bytes, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Words and n-gram buckets of a text, block by block, so that long texts need no more memory."""
    text, at, kept = text.translate(WORD_BYTES), 0, []
    while at < len(text):
        cut = text.find(b" ", at + BLOCK)
        cut = len(text) if cut < 0 else cut
        words = text[at:cut].split()
        yield len(words), ngram_crcs(kept + words, longest, len(kept)) % np.uint32(BUCKETS)
        kept = (kept + words)[-(longest - 1) :] if longest > 1 else []
        at = cut


def bucket_counts(texts: DataFrame, text_col: str, longest: int) -> DataFrame:
    """How many n-grams of all texts fall into each bucket; every task adds up its own texts first."""
    schema = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in pieces(batches):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for _, buckets in text_features(text or b"", longest):
                    total += np.bincount(buckets, minlength=BUCKETS)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], schema=to_arrow_schema(schema))

    return texts.select(col(text_col)).mapInArrow(count, schema).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str, target_text_col: str, longest: int) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents.

    The driver gets one number per bucket, of which there are ``BUCKETS``.
    """
    counts = []
    for table, name in ((docs, text_col), (target, target_text_col)):
        counts.append([0] * BUCKETS)
        for row in bucket_counts(table, name, longest).collect():
            counts[-1][row["bucket"]] = row["n"]
    here, there = counts
    all_here, all_there = sum(here) + BUCKETS, sum(there) + BUCKETS
    return np.array([floor(1000 * log((t + 1) * all_here / ((s + 1) * all_there))) for s, t in zip(here, there)], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    longest: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Every document's ``n_features``, ``weight`` and ``score``, and its ``rank`` if it is drawn.

    ``weight`` says how much more the document's n-grams belong to the target than to
    all documents; noise from the id turns it into a ``score``, so that taking the highest
    draws without replacement in proportion to the weights. Drawn are ``percent`` of the
    documents with ``least_words`` words or more, ties by smaller id; the others' rank is
    null. Null and blank texts have no features and weight 0. A null id draws as if it were
    empty and comes first in ties. Repeated rows are separate documents. With an empty
    target, or without documents, the same rules hold. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    gains = bucket_gains(docs, target, text_col, target_text_col, longest)
    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(n, T.LongType()) for n in ("words", "n_features", "weight"))]
    )
    arrow = to_arrow_schema(schema)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(rows, batch.column(1).cast(pa.binary()).to_pylist()):
                for words, buckets in text_features(text or b"", longest):
                    row += (words, len(buckets), gains[buckets].sum())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *map(pa.array, rows.T.copy())], schema=arrow)

    folder = work_dir(spark, "importance")
    weighed = store(docs.select(col(id_col), col(text_col)).mapInArrow(weigh, schema), f"{folder}/weights")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.select(
        "id",
        "n_features",
        "weight",
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("long").alias("score"),
        (F.col("words") >= least_words).alias("enough"),
    )
    drawn = weighed.filter(F.col("words") >= least_words).count() * percent // 100
    ranked = running_sums(scored.withColumn("behind", -F.col("score")), ["enough"], ["behind", "id"], [])
    rank = F.when(F.col("enough") & (F.col("row_index") < drawn), F.col("row_index") + 1)
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.cast("long").alias("rank"))
