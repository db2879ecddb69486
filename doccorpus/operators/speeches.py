"""Protocols split into speeches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doccorpus.functions.text import WHITESPACE_CLASS, word_count

PARAGRAPH_END = r"[\x{07}\n-\r]"
# White space, direction marks and the byte order mark, at either end.
MARGIN = f"[{WHITESPACE_CLASS}" + r"\x{200e}\x{200f}\x{feff}]+"
SPEAKER_LETTERS = (2, 60)


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, rf"\A{MARGIN}|{MARGIN}\z", "")


def protocol_speeches(texts: DataFrame) -> DataFrame:
    """One row per speech: what stands between one speaker line and the next.

    A speaker line is a short paragraph that ends in a colon. What comes before the first
    one is speech 0, without a speaker. Each text is cut where it is read, by array
    functions: no shuffle, and no row per paragraph.
    """
    paragraphs = F.filter(F.transform(F.split("content", PARAGRAPH_END), trimmed), lambda p: p != "")
    cut = texts.select("file_id", "source", F.inline(F.array(F.struct(paragraphs.alias("paragraphs")))))

    def opens(line: Column) -> Column:
        return line.endswith(":") & F.length(line).between(*SPEAKER_LETTERS)

    count = F.size("paragraphs")
    places = F.filter(F.transform("paragraphs", lambda p, k: F.when(opens(p), k + 1)), lambda k: k.isNotNull())
    cut = cut.filter(count > 0).select("*", F.inline(F.array(F.struct(places.alias("places")))))

    def speech(number: Column) -> Column:
        start = F.coalesce(F.get("places", number - 1), F.lit(0))  # of speech 0: before the first paragraph
        stop = F.coalesce(F.get("places", number), count + 1)
        line = F.get("paragraphs", start - 1)
        return F.struct(
            number.alias("speech_no"),
            F.when(number > 0, trimmed(F.left(line, F.length(line) - 1))).alias("speaker"),
            F.array_join(F.slice("paragraphs", start + 1, stop - start - 1), "\n").alias("text"),
        )

    speeches = cut.select("file_id", "source", F.inline(F.transform(F.sequence(F.lit(0), F.size("places")), speech)))
    spoken = speeches.filter((F.col("speech_no") > 0) | (F.col("text") != ""))
    return spoken.select("file_id", "speech_no", "source", "speaker", "text", word_count("text").cast("bigint").alias("n_words"))
