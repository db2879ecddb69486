"""File-path helpers as Spark column expressions.

A listed document is known by the last segment of its path (its base name):
stored originals, extracted texts and the done check all key on it. The term
of a document is the path segment right after the files prefix, when that is a
small decimal integer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from doccorpus.config import FILES_PREFIX, TERM_BOUND, WORD_SUFFIXES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def after_first(text: Column | str, token: str) -> Column:
    """Text after the first occurrence of ``token``; null when absent."""
    t = _col(text)
    pos = F.instr(t, token)
    return F.when(pos > 0, t.substr(pos + F.lit(len(token)), F.lit(1 << 30)))


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` (the whole path when there is none)."""
    return F.substring_index(_col(path), "/", -1)


def suffix(path: Column | str) -> Column:
    """Text after the last ``.``, case kept (the whole path when there is none)."""
    return F.substring_index(_col(path), ".", -1)


def file_format(path: Column | str) -> Column:
    """Lower-cased suffix; any suffix containing ``aspx`` becomes ``aspx``.

    The rule is not URL-aware on purpose: ``a.pdf?v=2`` gives ``pdf?v=2``.
    """
    s = F.lower(suffix(path))
    return F.when(s.contains("aspx"), F.lit("aspx")).otherwise(s)


def is_word(path: Column | str, suffixes: Iterable[str] = WORD_SUFFIXES) -> Column:
    """True when the suffix is exactly one of ``suffixes`` (case-sensitive)."""
    return suffix(path).isin(list(suffixes))


def path_term(path: Column | str, prefix: str = FILES_PREFIX, bound: int = TERM_BOUND) -> Column:
    """Term named by the segment right after the first ``prefix`` in the path.

    The segment must be a decimal integer (leading zeros allowed) below
    ``bound``; otherwise, or when the prefix is absent, the result is null.
    A media path with an empty segment (``prefix + "/MEDIA/..."``) and a year
    folder such as ``2013`` have no term.
    """
    segment = F.substring_index(after_first(path, prefix), "/", 1)
    number = segment.try_cast("bigint")
    return F.when(segment.rlike(r"^[0-9]+\z") & (number < F.lit(bound)), number.cast("int"))


def strip_txt(file_name: Column | str) -> Column:
    """Document name of a text file: one trailing ``.txt`` removed, if present."""
    return F.regexp_replace(_col(file_name), r"\.txt\z", "")


def text_file_name(doc_name: Column | str) -> Column:
    """Text file name of a document: the base name, original suffix kept, plus ``.txt``."""
    return F.concat(_col(doc_name), F.lit(".txt"))
