"""Find secrets in texts: fixed patterns, and credential values that are hard to guess.

A value that follows a credential word ("password is ...", "pwd: ...") is only a
secret if guessing it is expensive. Its guess cost is the cheapest way to cut it
into words, dates, repeats, keyboard walks and brute-force spans, found by dynamic
programming over the value's positions. Words are those that many documents use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doccorpus.llm.common import col, map_texts, pieces
from doccorpus.session import ship_package

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")

# Credential words in front of a value, with wider wording than an assignment.
CONTEXT = re.compile(
    r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|credentials?|api[_-]?key|(?:access|private|secret)[_-]key)"""
    r"""["']?\s{0,3}(?:is|are|was|:=|=>|:|=)\s{0,3}["'`]?([^\s"'`<>]{6,})""",
    re.ASCII | re.IGNORECASE,
)
CONTEXT_WORDS = ("pass", "pwd", "pin", "secret", "token", "credential", "key")

# Words that people use in passwords, most common first.
COMMON_WORDS = (
    "password pass admin welcome login user test secret master qwerty letmein dragon monkey shadow sunshine princess "
    "football baseball superman batman iloveyou love trustno hello freedom whatever summer winter spring autumn hunter "
    "ninja mustang access flower cheese computer internet killer pepper ginger charlie michael jordan thomas robert "
    "daniel jessica ashley example changeme default root guest demo sample your token key value none null true false "
    "string here placeholder xxx abc the and of to in is that it for on was with as be by this are from or an have not "
    "required optional missing invalid incorrect correct wrong expired changed stored hidden encrypted needed empty"
).split()
# Rows of a keyboard and the two sequences that people type like rows.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
LEET = str.maketrans("@430$51!7", "aaeossilt")

DATE = re.compile(r"(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d|[0-3]\d[01]\d(?:19|20)\d\d")
YEAR = re.compile(r"(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
WORD = re.compile(r"[^\W\d_]+")

MOST_WORDS = 100_000
LEAST_DOCUMENTS = 20  # that use a word
HELD_WORDS = 1_000_000  # a counting task passes its counts on when it holds this many

UNLISTED_WORD = log10(MOST_WORDS)  # a word of the documents that is not in the list
NEW_SPAN = 0.7  # which of the five kinds of span comes next
DATE_COST = log10(365 * 120)
YEAR_COST = log10(120)


def _steps() -> dict[str, str]:
    """For each key, the keys next to it in its row."""
    near: dict[str, str] = {}
    for row in WALKS:
        for a, b in zip(row, row[1:]):
            near[a] = near.get(a, "") + b
            near[b] = near.get(b, "") + a
    return near


NEAR = _steps()


def _character_cost(c: str) -> float:
    if c.isdigit():
        return 1.0
    return log10(26) if c.isalpha() and c.isascii() else log10(100)


def frequent_words(docs: DataFrame, text_col: str = "text") -> frozenset[str]:
    """The words, in lower case, that most documents use, at most ``MOST_WORDS``; values after credential words don't count."""
    ship_package(docs.sparkSession)

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in pieces(batches):
            for text in batch.column(0).to_pylist():
                low = (text or "").lower()
                if any(word in low for word in CONTEXT_WORDS):
                    low = CONTEXT.sub(" ", low)
                counts.update({w for w in set(WORD.findall(low)) if 4 <= len(w) <= 20})
            if len(counts) > HELD_WORDS:
                yield packed(counts)
                counts = Counter()
        yield packed(counts)

    counted = docs.select(col(text_col)).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counted.filter(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.desc("n"), "word").limit(MOST_WORDS).collect()
    return frozenset(row["word"] for row in rows)


def _spans(value: str, ranks: dict[str, int], longest: int, known: frozenset[str]) -> Iterator[tuple[int, int, float]]:
    """Every span (start, end, log10 of guesses) that is cheaper than brute force."""
    plain = value.lower().translate(LEET)
    same_length = len(plain) == len(value)
    for i in range(len(value) if same_length else 0):
        for j in range(i + 3, min(i + longest, len(value)) + 1):
            if rank := ranks.get(plain[i:j]):
                changed = value[i:j] != plain[i:j]
                yield i, j, log10(rank + 1) + 0.6 * changed
    for m in WORD.finditer(value) if known else ():
        for i in range(m.start(), m.end() - 3):  # shorter words are as cheap by brute force
            for j in range(i + 4, min(i + 20, m.end()) + 1):
                if value[i:j].lower() in known:
                    yield i, j, UNLISTED_WORD
    for pattern, cost in ((DATE, DATE_COST), (YEAR, YEAR_COST)):
        for m in pattern.finditer(value):
            yield m.start(), m.end(), cost
    for m in REPEAT.finditer(value):
        unit = sum(map(_character_cost, m[1]))
        yield m.start(), m.end(), unit + log10((m.end() - m.start()) // len(m[1]))
    low, start, turns = value.lower(), 0, 0
    for i in range(1, len(low) + 1):
        if i < len(low) and low[i] in NEAR.get(low[i - 1], ""):
            turns += i - start > 1 and low[i] == low[i - 2]
            continue
        if i - start >= 4 and i <= len(value):
            yield start, i, log10(len(NEAR)) + log10(i - start) + turns * log10(4)
        start, turns = i, 0


def guess_cost(value: str, ranks: dict[str, int] | None = None, known: frozenset[str] = frozenset()) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs; 0 for an empty value.

    ``ranks`` are words in passwords, ``known`` other words.
    """
    ranks = RANKS if ranks is None else ranks
    ending: dict[int, list[tuple[int, float]]] = {}
    for i, j, cost in _spans(value, ranks, max(map(len, ranks), default=0), known):
        ending.setdefault(j, []).append((i, cost))
    best, brute = [0.0], float("inf")  # brute: the best cost that ends inside a brute-force span
    for j, c in enumerate(value, 1):
        brute = min(brute, best[j - 1] + NEW_SPAN) + _character_cost(c)
        best.append(min([brute, *(best[i] + NEW_SPAN + cost for i, cost in ending.get(j, ()))]))
    return best[-1]


RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}


def text_spans(
    text: str, least: float, ranks: dict[str, int], known: frozenset[str] = frozenset()
) -> list[tuple[str, int, int, float | None]]:
    """All spans (kind, start, end, guess cost) of a text, by start and kind."""
    low = text.lower()
    found: list[tuple[str, int, int, float | None]] = []
    if any(word in low for word in ASSIGN_WORDS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                found.append(("assign", m.start(), m.end(), guess_cost(m[2], ranks, known)))
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), None) for m in HEX.finditer(text)]
    if any(word in low for word in CONTEXT_WORDS):
        taken = [(start, end) for _, start, end, _ in found]
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)")
            start, end = m.start(1), m.start(1) + len(value)
            if len(value) >= 6 and not any(a < end and start < b for a, b in taken):
                if (cost := guess_cost(value, ranks, known)) >= least:
                    found.append(("guess", start, end, cost))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("guess_cost", T.DoubleType()),
    ]
)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 8.0, words: list[str] | None = None
) -> DataFrame:
    """Each document's id with ``spans``: kind, start, end (code points, end exclusive), guess cost.

    ``assign``, ``access`` and ``hex`` spans match fixed patterns and always count.
    ``guess`` spans are values after a credential word, outside the others, that
    take at least ``10 ** least`` guesses. ``words`` replaces the built-in list of
    words in passwords, most common first. A null or empty text has no spans;
    repeated rows are each answered; no row is dropped.
    """
    ranks = RANKS if words is None else {word: rank for rank, word in reversed(list(enumerate(words, 1)))}
    known = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, text_col))

    def make() -> Callable[[str], tuple]:
        def spans(text: str) -> tuple:
            return ([dict(zip(SPAN.names, span)) for span in text_spans(text, least, ranks, known.value)],)

        return spans

    return map_texts(docs, make, [T.StructField("spans", T.ArrayType(SPAN))], id_col, text_col)


def span_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per kind, all spans as ``kind:start:end`` text, and a digest of the fixed-pattern ones."""
    base = F.filter("spans", lambda s: s["kind"] != "guess")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        id_col, *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars", least: float = 8.0) -> DataFrame:
    """The same rows and columns, with every secret replaced by ``[secret]``.

    Overlapping spans are replaced as one. ``length_col``, if there is one,
    follows the new text where the text changed. Null texts stay null.
    """
    ship_package(docs.sparkSession)
    names = docs.columns
    known = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, text_col))

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for _, start, end, _ in text_spans(text, least, RANKS, known.value) if text else ():
            if start >= at:
                out += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    def run(batches):
        for batch in pieces(batches):
            old = batch.column(names.index(text_col)).to_pylist()
            new = [clean(text) for text in old]
            columns = list(batch.columns)
            columns[names.index(text_col)] = pa.array(new, type=batch.schema.field(names.index(text_col)).type)
            if length_col in names:
                k = names.index(length_col)
                lengths = [n if a == b else len(b) for n, a, b in zip(batch.column(k).to_pylist(), old, new)]
                columns[k] = pa.array(lengths, type=batch.schema.field(k).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
