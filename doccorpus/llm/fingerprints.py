"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for each position, the sum of its code points times
powers of a base, modulo the prime 2**61 - 1. The hash of any span then takes two look-ups,
so spans compare in constant time and the longest common extension of two
positions is found by binary search. A fingerprint samples the hashes of all
short spans of the text, so likeness of texts shows as likeness of fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from doccorpus.llm.common import col, pieces
from doccorpus.session import ship_package

PRIME = 2**61 - 1  # modulo a power of two, some regular texts would share their hashes
BASE = 0x9E3779B97F4A7C15 % PRIME
SPAN, SHORT_SPAN, SHORT_TEXT = 12, 4, 64
BINS = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, distinct for distinct inputs."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def reduced(x: np.ndarray) -> np.ndarray:
    """64-bit values modulo the prime."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(61))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime, from halves of 31 bits, as 2**62 leaves 2 and 2**61 leaves 1."""
    half, low = np.uint64(31), np.uint64(2**31 - 1)
    a1, a0, b1, b0 = a >> half, a & low, b >> half, b & low
    middle = a1 * b0 + a0 * b1
    return reduced((a1 * b1 << np.uint64(1)) + (middle >> np.uint64(30)) + ((middle & np.uint64(2**30 - 1)) << half) + a0 * b0)


def running(x: np.ndarray) -> np.ndarray:
    """Running sums modulo the prime, with the upper and lower bits summed apart so that neither overflows."""
    upper, lower = np.cumsum(x >> np.uint64(32)), np.cumsum(x & np.uint64(2**32 - 1))
    return reduced(product(reduced(upper), np.uint64(2**32)) + reduced(lower))


class Powers:
    """Powers of a base and of its inverse, as far as any text so far needed."""

    def __init__(self, base: int, modulus: int, times: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        self.bases, self.modulus, self.times = (base, pow(base, -1, modulus)), modulus, times
        self.table = np.ones((2, 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while (m := self.table.shape[1]) < n:
            jump = np.array([[pow(b, m, self.modulus)] for b in self.bases], np.uint64)
            self.table = np.hstack([self.table, self.times(self.table, jump)])
        return self.table[:, :n]


POWERS = Powers(BASE, PRIME, product)
SYMBOLS = reduced(mixed(np.arange(1, 0x110001, dtype=np.uint64)))  # the value that stands for each code point


class HashedText:
    """A text with its prefix array."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.prefix = np.zeros(len(codes) + 1, np.uint64)
        self.prefix[1:] = running(product(SYMBOLS[codes], POWERS.upto(len(codes) + 1)[0, :-1]))

    def __len__(self) -> int:
        return len(self.prefix) - 1

    def span(self, start: int, end: int) -> int:
        """The hash of the span, the same wherever in a text it stands."""
        return (int(self.prefix[end]) - int(self.prefix[start])) * int(POWERS.upto(start + 1)[1, start]) % PRIME

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` code points (of the whole text if it is shorter)."""
        length = min(length, len(self))
        n = len(self) - length + 1
        between = reduced(self.prefix[length:] + np.uint64(PRIME) - self.prefix[:n])
        return mixed(product(between, POWERS.upto(n)[1]))


def common_extension(a: HashedText, i: int, b: HashedText, j: int) -> int:
    """How many code points from ``i`` in ``a`` on equal those from ``j`` in ``b`` on."""
    low, high = 0, min(len(a) - i, len(b) - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(58)


def fingerprint(text: HashedText) -> str:
    """Hex text: length and whole-text hash (24 digits), then one byte per bin: the least span hash there, 00 if none."""
    whole = text.span(0, len(text))
    bins = np.zeros(BINS, np.uint8)
    if len(text):
        hashes = text.spans(SPAN)
        if len(text) < SHORT_TEXT:
            hashes = np.concatenate([hashes, text.spans(SHORT_SPAN)])
        hashes.sort()
        at = np.searchsorted(hashes, EDGES)
        ends = np.append(at[1:], len(hashes))
        full = at < ends
        bins[full] = hashes[at[full]] % np.uint64(255) + np.uint64(1)
    return f"{len(text) % 2**32:08x}{whole:016x}{bins.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """About the share of the two texts that is common to both, 0 to 1; exactly 1 for equal texts."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[24:]), np.uint8) for f in (a, b))
    used = np.count_nonzero(x | y)
    same = np.count_nonzero((x == y) & (x > 0)) / used if used else 0.0
    return min(2 * same / (1 + same), 1 - 1e-6)


NEXT = T.StructType(
    [
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
        T.StructField("shared_with_edited", T.LongType()),
        T.StructField("shared_with_next", T.LongType()),
    ]
)


def _in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents dealt out in blocks of neighbouring ids, each block followed by the first row of the next one.

    Columns ``block``, ``after`` (0 for the block's own rows), ``id`` and ``text``,
    sorted by descending id within each partition. Block borders come from
    quantiles of the ids, and there are as many blocks as the session has
    shuffle partitions, so the table of border rows is bounded by a setting.
    """
    rows = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    blocks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / blocks for k in range(1, blocks)]
    borders = np.array(
        rows.select(F.percentile_approx("id", shares, 20 * blocks).alias("q")).first()["q"] or [], dtype=np.int64
    )

    @F.pandas_udf(T.IntegerType())
    def block_of(ids: pd.Series) -> pd.Series:
        values = ids.fillna(-(2**63)).astype("int64")  # a null id counts as the lowest
        return pd.Series(np.searchsorted(borders, values, side="left").astype(np.int32))

    own = rows.withColumn("block", block_of(F.col("id").cast("long")))
    firsts = own.groupBy("block").agg(F.max("id").alias("id")).collect()
    firsts = sorted(firsts, key=lambda r: -r["block"])
    after = [(r["block"], follower["id"]) for r, follower in zip(firsts, [*firsts[1:], *firsts[:1]])]
    if not after:
        return own.select("block", F.lit(0).alias("after"), "id", "text")
    borders_table = docs.sparkSession.createDataFrame(after, f"before int, border {rows.schema['id'].dataType.simpleString()}")
    places = F.array(
        F.struct("block", F.lit(0).alias("after")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("block"), F.lit(1).alias("after"))),
    )
    return (
        own.join(F.broadcast(borders_table), F.col("id").eqNullSafe(F.col("border")), "left")
        .select(F.explode(F.array_compact(places)).alias("place"), "id", "text")
        .select("place.*", "id", "text")
        .repartition(blocks, "block")
        .sortWithinPartitions("block", "after", F.desc_nulls_last("id"), "text")
    )


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and hold it against an edited version of itself and against the next text.

    The next text is that of the next lower id (after the lowest, the highest).
    The edited version has the last third of its code points replaced by as many
    from the start of the next text. Also given is how long a prefix each pair shares.
    Null texts count as empty, a null id as the lowest; rows with equal ids
    follow each other by text; a lone document is its own next.
    """
    ship_package(docs.sparkSession)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *NEXT.fields])
    arrow = to_arrow_schema(schema)

    def compared(key, text: str, own: tuple[HashedText, str], following: str, other: tuple[HashedText, str]) -> tuple:
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        changed = own if edited == text else hashed(edited)
        return (
            key,
            len(text),
            hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
            own[1],
            changed[1],
            likeness(own[1], changed[1]),
            likeness(own[1], other[1]),
            common_extension(own[0], 0, changed[0], 0),
            common_extension(own[0], 0, other[0], 0),
        )

    def hashed(text: str) -> tuple[HashedText, str]:
        return (h := HashedText(text)), fingerprint(h)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, made = None, []
        for batch in pieces(batches):
            for block, after, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                if after and not waiting:
                    continue
                now = hashed(text)
                if waiting:
                    made.append(compared(*waiting, text, now))
                waiting = None if after else (key, text, now)
            if made:
                yield table(made)
                made = []

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return _in_order(docs, id_col, text_col).mapInArrow(run, schema)
