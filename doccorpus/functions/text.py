"""Text measures as Spark column expressions.

Words are maximal runs of characters outside the 29 code points that Python's
``str.split()`` treats as white space. Spark's ``\\s`` misses several of them
(U+001C to U+001F, U+0085, U+00A0 and the wide spaces), so the class is spelled
out. Word processors mark table cells with U+0007, which is not white space:
by default a lone mark counts as a word, and the ``clean`` variants add it to
the white-space set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doccorpus.config import BYTES_PER_MB

# The 29 white-space code points of Python's str.split(), as a Java regex class body:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

# Table-cell mark that word processors leave in extracted text.
CELL_MARK = r"\x{07}"

WORD = f"[^{WHITESPACE_CLASS}]+"
WORD_CLEAN = f"[^{WHITESPACE_CLASS}{CELL_MARK}]+"
NON_SPACE = f"[^{WHITESPACE_CLASS}]"
# A run of the plain count made only of cell marks.
MARK_ONLY_WORD = f"(?<![^{WHITESPACE_CLASS}])[{CELL_MARK}]+(?![^{WHITESPACE_CLASS}])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: Column | str, clean: bool = False) -> Column:
    """Number of words in ``text``; 0 for empty or white-space-only text, null for null."""
    return F.regexp_count(_col(text), F.lit(WORD_CLEAN if clean else WORD))


def mark_word_count(text: Column | str) -> Column:
    """Words of the plain count that consist only of table-cell marks."""
    return F.regexp_count(_col(text), F.lit(MARK_ONLY_WORD))


def has_text(text: Column | str) -> Column:
    """True when ``text`` holds at least one non-white-space character."""
    return _col(text).rlike(NON_SPACE)


def is_blank(text: Column | str) -> Column:
    """True when ``text`` holds no character outside the white-space set (empty included)."""
    return ~has_text(text)


def utf8_bytes(text: Column | str) -> Column:
    """Length of ``text`` in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast("bigint")


def whole_mb(n_bytes: Column | str) -> Column:
    """Bytes as whole mebibytes, halves rounded to even, as a double."""
    return F.bround(_col(n_bytes).cast("double") / F.lit(float(BYTES_PER_MB)), 0).cast("double")
