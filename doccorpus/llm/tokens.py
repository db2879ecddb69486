"""Exact token counts at every word end, so that truncation and budget questions need no second encoding.

The tokenizer never joins text across white space, so the count of a prefix that
ends with a word is the count of the prefix before it plus the word's own count.
That recurrence fills a table per document from a cache of counts per word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doccorpus.llm.common import map_texts

CACHED_WORDS = 1_000_000

# Words in these letters need no normalisation but lower case, so the model can be asked directly.
SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# How the vocabulary's tokenizer cuts such a word into the parts that it encodes one by one.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w]|_)+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordCounts(dict):
    """Token counts by word (UTF-8 bytes), filled as words are met and emptied when full."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {b: letter for b, letter in _byte_letters().items() if chr(b) != letter}
        self.parts: dict[str, int] = {}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if SIMPLE.fullmatch(text) and "<|" not in text:
            count = sum(map(self.part, PARTS.findall(text.lower())))
        else:
            count = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = count
        return count

    def part(self, text: str) -> int:
        if (count := self.parts.get(text)) is None:
            if len(self.parts) >= CACHED_WORDS:
                self.parts.clear()
            spelled = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
            count = self.parts[text] = len(self.tokenizer.model.tokenize(spelled))
        return count


SPACE = np.zeros(128, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_ends(text: str) -> np.ndarray:
    """Positions (code points) just past each run of characters other than ASCII white space."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    space = SPACE[np.minimum(codes, 127)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(codes)) if len(codes) and not space[-1] else ends


_COUNTS: dict[str, WordCounts] = {}


def prefix_tokens(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's id and bytes, with two arrays: the end of each word, and the tokens of the text up to there.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words end at white
    space; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR``
    names. Counts are those of the library without begin, end or added special
    tokens. Null and blank texts get empty arrays; repeated rows are each answered.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def make() -> Callable[[str], tuple]:
        if path not in _COUNTS:
            _COUNTS[path] = WordCounts(path)
        counts = _COUNTS[path]

        def table(text: str) -> tuple:
            raw = text.encode("utf-8", "replace")
            words = raw.split()
            there = np.cumsum(np.fromiter(map(counts.__getitem__, words), np.int32, len(words)), dtype=np.int32)
            return len(raw), word_ends(text), there

        return table

    ints = T.ArrayType(T.IntegerType())
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("word_ends", ints), T.StructField("tokens_there", ints)]
    return map_texts(docs, make, fields, id_col, text_col)


def total_tokens() -> Column:
    """Tokens of the whole text, from a prefix table."""
    return F.coalesce(F.try_element_at("tokens_there", F.lit(-1)), F.lit(0)).cast("long")


def cut_for_budget(budget: int) -> Column:
    """How many code points to keep so that the text ends with a word and has at most ``budget`` tokens."""
    kept = F.size(F.filter("tokens_there", lambda n: n <= budget))
    return F.when(kept == 0, 0).otherwise(F.get("word_ends", kept - 1)).cast("long")
