"""Prefix hashes against plain arithmetic, on texts made up to share the hashes of weaker schemes."""

import random

import numpy as np

from doccorpus.llm.fingerprints import BASE, PRIME, SYMBOLS, HashedText, common_extension, fingerprint, likeness, product


def test_products_and_spans_equal_plain_arithmetic():
    rng = random.Random(1)
    edge = [0, 1, 2**31 - 1, 2**31, 2**32, PRIME - 1, PRIME - 2]
    a, b = ([*edge, *(rng.randrange(PRIME) for _ in range(500))] for _ in range(2))
    rng.shuffle(b)
    assert product(np.array(a, np.uint64), np.array(b, np.uint64)).tolist() == [x * y % PRIME for x, y in zip(a, b)]
    text = "".join(rng.choice("ab é漢👍") for _ in range(3000))
    hashed = HashedText(text)
    for start, end in [(0, 0), (0, 3000), (17, 18), (1234, 2999)]:
        assert hashed.span(start, end) == sum(int(SYMBOLS[ord(c)]) * pow(BASE, k, PRIME) for k, c in enumerate(text[start:end])) % PRIME


def test_regular_texts_differ():
    for n in (1024, 2048, 8192):
        ones = [bin(k).count("1") % 2 for k in range(n)]
        a, b = ("".join(letters[one] for one in ones) for letters in ("ab", "ba"))
        x, y = HashedText(a), HashedText(b)
        assert fingerprint(x) != fingerprint(y) and likeness(fingerprint(x), fingerprint(y)) < 1
        assert common_extension(x, 0, y, 0) == 0 and common_extension(x, 0, HashedText(a + "c"), 0) == n
