"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters, so every
text of any vocabulary gets a finite perplexity. Characters fall into a small
fixed alphabet, which bounds the count table whatever the corpus size. A word
that only repeats the one before it is written as one repeat sign. Each language
has its own limit: a quantile of the perplexities of all its trusted texts that the
model has not seen. Languages with too few of them are not judged.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doccorpus.llm.common import col, map_texts, pieces
from doccorpus.session import ship_package

ORDER = 4
GROUPS = [" \t\r\f\v", "\n", *"abcdefghijklmnopqrstuvwxyz", ".", ",", "!", "?", "|", "'\"", "-", ":;", "#$%&*", "()[]{}<>"]
REPEATED = "\x01"
START, REPEAT, UPPER, LOWER, DIGIT, LETTER, OTHER = range(7)
SYMBOLS = 7 + len(GROUPS)
WORD_AGAIN = re.compile(r"(?<!\S)(\S+)((?:\s+\1(?!\S))+)")


def _alphabet() -> np.ndarray:
    """The symbol of each code point of the basic plane; anything beyond is OTHER."""
    table = np.full(0x10000, OTHER, np.int32)
    for code in range(0x10000):
        kind = unicodedata.category(chr(code))
        if kind[0] == "L":
            table[code] = {"Lu": UPPER, "Ll": LOWER}.get(kind, LETTER)
        elif kind == "Nd":
            table[code] = DIGIT
    for k, group in enumerate(GROUPS, 7):
        table[[ord(c) for c in group]] = k
    table[ord(REPEATED)] = REPEAT
    return table


ALPHABET = _alphabet()


def grams(text: str) -> np.ndarray:
    """For each symbol of the text, the number of the n-gram that ends with it."""
    text = WORD_AGAIN.sub(lambda m: m[1] + REPEATED * len(m[2].split()), text)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    line = np.concatenate([np.full(ORDER - 1, START, np.int32), ALPHABET[np.minimum(codes, 0xFFFF)]])
    number = np.zeros(len(codes), np.int32)
    for k in range(ORDER):
        number = number * SYMBOLS + line[k : k + len(codes)]
    return number


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """log10 probability of each n-gram's last symbol given the others, from counts of all n-grams.

    Lower orders count in how many contexts a gram occurs. Each order takes the
    three modified discounts from its own counts of counts.
    """
    orders = [counts.reshape((SYMBOLS,) * ORDER)]
    while orders[-1].ndim > 1:
        orders.append((orders[-1] > 0).sum(axis=0))
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for n in reversed(orders):
        n1, n2, n3, n4 = (max(int((n == k).sum()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cuts = [0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.9, 2.9])]
        cut = np.array(cuts)[np.minimum(n, 3)]
        total = n.sum(axis=-1, keepdims=True)
        spare = np.where(total > 0, cut.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        chance = (n - cut) / np.maximum(total, 1) + spare * chance
    return np.log10(chance).astype(np.float32).reshape(-1)


def trusted_ids(docs: DataFrame, labels: DataFrame, id_col: str, lang_col: str) -> DataFrame:
    """Id (``trusted_id``) and language of each document that ``labels`` calls good and not toxic."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    good = good.select(col(id_col).alias("trusted_id")).distinct()
    return docs.select(col(id_col).alias("trusted_id"), col(lang_col).alias("lang")).join(good, "trusted_id")


def held_out(key: Column) -> Column:
    """Whether the document with this id serves to set limits, not to fit the model: half of them do."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(1)), F.lit(2)) == 0


def fitting_sample(docs: DataFrame, trusted: DataFrame, most: int, id_col: str) -> DataFrame:
    """About ``most`` trusted documents of each language, or all if it has fewer, chosen by a hash of their id."""
    trusted = trusted.filter(~held_out(F.col("trusted_id")))
    sizes = trusted.groupBy("lang").agg(F.count("*").alias("n")).withColumnRenamed("lang", "of")
    place = F.pmod(F.xxhash64("trusted_id"), F.lit(1_000_000)) / 1_000_000
    chosen = trusted.join(F.broadcast(sizes), F.col("lang").eqNullSafe(F.col("of"))).filter(place * F.col("n") < most)
    return docs.join(F.broadcast(chosen.select("trusted_id").distinct()), col(id_col) == F.col("trusted_id"))


def count_grams(texts: DataFrame, text_col: str) -> np.ndarray:
    """How often each n-gram occurs, counted within tasks and summed by Spark; the alphabet bounds the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in pieces(batches):
            for text in batch.column(0).to_pylist():
                np.add.at(counts, grams(text or ""), 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], ["gram", "n"])

    rows = texts.select(col(text_col)).mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return counts


STEADY = 60  # symbols at the usual perplexity that are added to each text, so that a few odd letters condemn no short text

LEAST_HELD = 100  # held-out trusted texts that a language needs for a limit


class Judge:
    """A fitted model with the limits of the languages."""

    def __init__(self, chances: np.ndarray, usual: float):
        self.chances, self.usual = chances, usual
        self.limits: dict[str | None, float] = {}  # languages without a limit have too few trusted texts to be judged

    def perplexity(self, text: str) -> float:
        numbers = grams(text)
        total = float(self.chances[numbers].sum(dtype=np.float64)) + STEADY * self.usual
        return 10 ** (-total / (len(numbers) + STEADY))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    most_trusted: int = 20_000,
    quantile: float = 0.995,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> Judge:
    """Fit the model on a sample of the trusted texts of each language, and set the limits by all that were held out.

    Trusted are the texts that ``labels`` calls good and not toxic; about
    ``most_trusted`` of each language are fitted. A language's limit is the ``quantile``
    of the perplexities of its held-out trusted texts. With fewer than ``LEAST_HELD`` of
    them it has no limit. Null counts as a language.
    """
    ship_package(docs.sparkSession)
    trusted = trusted_ids(docs, labels, id_col, lang_col)
    counts = count_grams(fitting_sample(docs, trusted, most_trusted, id_col), text_col)
    table = kneser_ney(counts)
    judge = Judge(table, float((table * counts).sum() / counts.sum()) if counts.any() else 0.0)

    # Texts are scored where they are read, and only the scores are joined with the labels.
    scored = _perplexities(docs.filter(held_out(col(id_col))), judge, [id_col, lang_col], text_col)
    held = scored.join(trusted.select("trusted_id").distinct(), col(id_col) == F.col("trusted_id"))
    limit = F.percentile_approx("perplexity", quantile, 100_000).alias("most")
    for lang, n, most in held.groupBy(col(lang_col)).agg(F.count("*"), limit).collect():
        if n >= LEAST_HELD:
            judge.limits[lang] = most
    return judge


def _perplexities(docs: DataFrame, judge: Judge, keep: list[str], text_col: str) -> DataFrame:
    model = docs.sparkSession.sparkContext.broadcast(judge)

    def make():
        return lambda text: (model.value.perplexity(text),)

    return map_texts(docs, make, [T.StructField("perplexity", T.DoubleType())], keep, text_col)


def classify(
    docs: DataFrame, judge: Judge, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Each document's id and language with ``perplexity``, the language's ``most`` and whether to ``keep`` it.

    Null and empty texts have the usual perplexity and are kept. Repeated rows are each answered.
    """
    most = F.lit(float("inf"))
    for lang, limit in judge.limits.items():
        most = F.when(col(lang_col).eqNullSafe(lang), limit).otherwise(most)
    scored = _perplexities(docs, judge, [id_col, lang_col], text_col)
    return scored.withColumn("most", most).withColumn("keep", F.col("perplexity") <= F.col("most"))


def keep_good(docs: DataFrame, judge: Judge, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is within its language's limit, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(judge)
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in pieces(batches):
            rows = zip(batch.column(text_at).to_pylist(), batch.column(lang_at).to_pylist())
            good = [known.perplexity(text or "") <= known.limits.get(lang, float("inf")) for text, lang in rows]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
