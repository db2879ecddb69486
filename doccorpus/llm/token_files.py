"""Token ids of a corpus as one long stream in Parquet files, of which any part can be read alone.

Documents stand in the order of their ids, one row each, with their token ids as a list
column. Ids are dictionary-encoded (a page then holds as many bits a token as its
vocabulary needs); the counters beside them are delta-encoded. Row groups and pages are
small and carry minimum and maximum values, so a reader that wants counts only, some
documents, or a stretch of the stream, skips the rest. An index with one row per file
turns places in a file into places in the stream.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from doccorpus.llm.common import col, pieces
from doccorpus.session import ship_package

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
BATCH_BYTES = 8 << 20  # of texts encoded at once
CACHED = 500_000  # some 90 MB
CACHED_LETTERS = 40

# The tokenizer parts text wherever white space follows a visible character, so what lies between can be encoded alone.
# White space outside ASCII holds on to any that follows, as tokenizers differ on it.
PIECE = re.compile(r"[\t-\r ]*(?:\S+|[^\S\t-\r ][\t-\r ]*)+|[\t-\r ]+")
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LATIN = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ɏ]+").fullmatch  # all tokenizers take these letters for letters


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Pieces(dict):
    """Token ids of texts by what to encode, as packed 32-bit integers; when full, the older half goes."""

    def __init__(self, encode: Callable[[str], Iterable[int]]):
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if isinstance(ids, bytes):  # put together from pieces that are kept themselves
            return ids
        ids = array("i", ids).tobytes()
        if len(text) <= CACHED_LETTERS:
            if len(self) >= CACHED:
                for old in list(islice(self, CACHED // 2)):
                    del self[old]
            self[text] = ids
        return ids


class Encoder:
    """Encodes whole texts as the ``tokenizers`` library does, from the ids of their pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.pieces = Pieces(lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids)
        self.after = {space: Pieces(partial(self.part, space)) for space in (" ", "")}

    def word(self, word: str) -> Iterable[int]:
        """Ids of letters, with or without a space before them."""
        spelled = word.replace(" ", "Ġ") if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(spelled)]

    def part(self, space: str, text: str) -> Iterable[int] | bytes:
        """Ids of ``text`` after ``space``: a word, the signs after it and a next line are encoded apart.

        No ids for an empty text or one that ends in white space, which belongs with what follows.
        """
        if text.isalpha() and (text.isascii() or LATIN(text)):
            return self.word(space + text)
        if not text or text[-1].isspace():
            return b""
        word = text.rstrip(SIGNS)
        if word != text and LATIN(word):
            return self.after[space][word] + self.pieces[text[len(word) :]]
        line, _, rest = text.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():
            return self.after[space][line] + self.pieces["\n"] + self.after[""][rest]
        return self.pieces[space + text]

    def __call__(self, text: str) -> bytes:
        """Ids of one text, whatever its white space."""
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))

    def batch(self, texts: pa.Array, end: int) -> tuple[pa.Array, np.ndarray]:
        """Ids of all ``texts``, each followed by ``end``, and how many each text has.

        Texts are parted at their spaces, and a part that occurs several times is looked up once.
        """
        split = pc.split_pattern(texts.fill_null(""), " ")
        bounds = split.offsets.to_numpy()
        starts = bounds[:-1]
        coded = split.values.dictionary_encode()
        which, parts = coded.indices.to_numpy().copy(), coded.dictionary.to_numpy(zero_copy_only=False)
        ids = list(map(self.after[" "].__getitem__, parts))
        firsts = [self.after[""][parts[k]] for k in which[starts]]
        # Texts with white space before a space are encoded one by one.
        known = np.fromiter(map(bool, ids), bool, len(ids))[which]
        known[starts] = list(map(bool, firsts))
        plain = np.logical_and.reduceat(known, starts)
        firsts = [ids if alike else self(texts[k].as_py() or "") for k, (ids, alike) in enumerate(zip(firsts, plain))]
        which[starts] = len(ids) + np.arange(len(starts))
        kept = np.repeat(plain, np.diff(bounds))
        kept[starts] = True
        ids += [*firsts, np.int32(end).tobytes()]
        stops = np.cumsum(kept)[bounds[1:] - 1]
        which = np.insert(which[kept], stops, len(ids) - 1)
        table = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int64).astype(np.int32) // 4, np.frombuffer(b"".join(ids), np.int32))
        tokens = table.take(pa.array(which))
        return tokens.values, np.diff(tokens.offsets.to_numpy()[np.append(0, stops + np.arange(1, len(stops) + 1))])


_ENCODERS: dict[str, Encoder] = {}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_rows: int = PAGE_ROWS,
) -> None:
    """Encode every text, append the id ``end``, and write all to the new folder ``path``.

    ``tokenizer`` is a ``tokenizers`` file that parts words before white space, by
    default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Null and
    empty texts hold the end id alone. A null id comes first; rows that share an id are
    in the order of their texts. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("starts", T.LongType()),  # tokens of the file before the document
            T.StructField("ends", T.LongType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType(), False)),
        ]
    )
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if vocabulary not in _ENCODERS:
            _ENCODERS[vocabulary] = Encoder(vocabulary)
        tokens, part, before = _ENCODERS[vocabulary], TaskContext.get().partitionId(), 0
        for batch in (part for b in batches for part in pieces([b], 1 + BATCH_BYTES * b.num_rows // (1 + b.nbytes))):
            ids, sizes = tokens.batch(batch.column(1), end)
            stops = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(np.concatenate(([0], stops)).astype(np.int32), ids)
            columns = [np.full(len(sizes), part, np.int32), batch.column(0), before + stops - sizes, before + stops, lists]
            arrays = [pa.array(c) if isinstance(c, np.ndarray) else c.cast(f.type) for c, f in zip(columns, arrow)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
            before += int(stops[-1])

    rows = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    writer = ordered.mapInArrow(encode, schema).write.option("compression", "zstd")
    layout = {
        "parquet.writer.version": "v2",  # delta encoding for columns without a dictionary
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#tokens.list.element": "true",
        "parquet.block.size": str(row_group_bytes),
        "parquet.page.row.count.limit": str(page_rows),
    }
    writer.options(**layout).parquet(f"{path}/tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.max("ends").alias("size"))
    files.select("part", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str, first: int | None = None, stop: int | None = None) -> DataFrame:
    """Documents of the stream: ``id``, ``start``, ``n_tokens`` and ``tokens``; select what is needed, and only that is read.

    With ``first`` or ``stop``, only the documents that hold tokens from place ``first``
    up to but not including ``stop``; whole files and pages before and after are skipped.
    """
    index = spark.read.parquet(f"{path}/index")
    rows = spark.read.parquet(f"{path}/tokens")
    if first is not None:
        rows = rows.filter(_from(index, first))
    if stop is not None:
        rows = rows.filter(_until(index, stop))
    placed = rows.join(F.broadcast(index.select("part", "offset")), "part")  # one row per file
    size = F.col("ends") - F.col("starts")
    return placed.select("id", (F.col("offset") + F.col("starts")).alias("start"), size.alias("n_tokens"), "tokens")


def _from(index: DataFrame, first: int) -> Column:
    file = index.filter(F.col("offset") + F.col("size") > first).orderBy("part").first()
    if not file:
        return F.lit(False)
    return (F.col("part") > file["part"]) | ((F.col("part") == file["part"]) & (F.col("ends") > first - file["offset"]))


def _until(index: DataFrame, stop: int) -> Column:
    file = index.filter(F.col("offset") < stop).orderBy(F.desc("part")).first()
    if not file:
        return F.lit(False)
    return (F.col("part") < file["part"]) | ((F.col("part") == file["part"]) & (F.col("starts") < stop - file["offset"]))


def checksums(documents: DataFrame) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and the CRC-32 of the token ids as little-endian 32-bit integers."""
    from zlib import crc32

    kept = documents.select("id", "start", "n_tokens", "tokens")
    schema = T.StructType([*kept.schema[:3], T.StructField("ids_crc32", T.LongType())])
    arrow = to_arrow_schema(schema)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lists = batch.column(3)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            bounds = lists.offsets.to_pylist()
            sums = pa.array([crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], schema=arrow)

    return kept.mapInArrow(check, schema)
