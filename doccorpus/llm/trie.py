"""A compact n-gram trie: Elias-Fano pointers, quantised probabilities, memory-mapped levels.

The long orders can be split into shards by the last symbols of the context: those
of one shard need no n-gram of another one. The short orders are a table whose size
the alphabet bounds.
"""

from __future__ import annotations

import io
import json
import tempfile

import numpy as np

SYMBOL_BITS = 7
SYMBOLS = 1 << SYMBOL_BITS
ORDER = 6
SHORT = 3  # orders up to this one are in the table
ONE = np.uint64(1)


class EliasFano:
    """A non-decreasing sequence: low bits as they are, high bits in unary with a running count per word."""

    def __init__(self, low: np.ndarray, high: np.ndarray, before: np.ndarray, shift: int):
        self.low, self.high, self.before, self.shift = low, high, before, shift

    @staticmethod
    def arrays(values: np.ndarray) -> dict[str, np.ndarray]:
        """The parts to store for ``values``."""
        n, top = len(values), int(values[-1]) + 1
        shift = max(0, (top // n).bit_length() - 1)
        low = (values & ((1 << shift) - 1)).astype(np.min_scalar_type((1 << shift) - 1))
        places = (values >> shift) + np.arange(n)
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[:-1]])
        return {"low": low, "high": high, "before": counts.astype(np.int32), "shift": np.array([shift])}

    def at(self, i: np.ndarray) -> np.ndarray:
        """The values at positions ``i``."""
        word = np.searchsorted(self.before, i, side="right") - 1
        rest, bits, place = i - self.before[word], self.high[word], np.zeros(len(i), np.int64)
        for step in (32, 16, 8, 4, 2, 1):  # find the set bit number ``rest`` by halving the word
            below = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = rest >= below
            rest = rest - below * beyond
            bits = np.where(beyond, bits >> np.uint64(step), bits)
            place += step * beyond
        return (word * 64 + place - i << self.shift) + self.low[i]


def long_orders(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted grams and counts of each order from the highest down to ``SHORT``; below the highest, a gram's count is
    in how many contexts it occurs."""
    orders = [(grams, counts)]
    for k in range(ORDER - 1, SHORT - 1, -1):
        orders.append(np.unique(orders[-1][0] % SYMBOLS**k, return_counts=True))
    return orders


def rare_counts(counts: np.ndarray) -> np.ndarray:
    """How many grams have count 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def discounts(rare: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2, and 3 or more."""
    ones, twos, threes, fours = np.maximum(rare, 1)
    y = ones / (ones + 2 * twos)
    cuts = np.clip([1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes], 0.1, [0.9, 1.9, 2.9])
    return np.concatenate([[0.0], cuts])


def short_table(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 probability of the last symbol of every possible gram of ``SHORT`` symbols."""
    orders = [np.zeros((SYMBOLS,) * SHORT, np.int64)]
    orders[0].reshape(-1)[grams] = counts
    while orders[-1].ndim > 1:
        orders.append((orders[-1] > 0).sum(axis=0))
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for n in reversed(orders):
        cut = discounts(rare_counts(n.reshape(-1)))[np.minimum(n, 3)]
        total = n.sum(axis=-1, keepdims=True)
        spare = np.where(total > 0, cut.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
        chance = (n - cut) / np.maximum(total, 1) + spare * chance
    return np.log10(chance).astype(np.float32).reshape(-1)


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One byte per value and the 256 levels they stand for: half at even shares of the values, half at even steps."""
    steps = np.linspace(values.min(), values.max(), 128)
    levels = np.sort(np.concatenate([np.quantile(values, np.linspace(0, 1, 128)), steps])).astype(np.float32)
    nearest = np.clip(np.searchsorted((levels[1:] + levels[:-1]) / 2, values), 0, 255)
    return nearest.astype(np.uint8), levels


def build(
    grams: np.ndarray, counts: np.ndarray, cuts: list[np.ndarray] | None = None, short: np.ndarray | None = None
) -> bytes:
    """The trie of a text's n-grams (sorted numbers in base ``SYMBOLS``) and their counts, as one file's content.

    For a shard, ``cuts`` are the discounts of the long orders, highest first, and
    ``short`` is the table of the short ones, both of the whole text. Otherwise they are
    taken from the n-grams, and the table is part of the content.
    """
    parts: dict[str, np.ndarray] = {}
    *orders, last = long_orders(grams, counts)
    if cuts is None:
        cuts = [discounts(rare_counts(n)) for _, n in orders]
    if short is None:
        short = parts["short"] = short_table(*last)

    # Interpolated probabilities of each long order from the lowest up, and what each context leaves for lower orders.
    smoothed: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    spared: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for k, (found, n), own in zip(range(SHORT + 1, ORDER + 1), reversed(orders), reversed(cuts)):
        heads, first, which = np.unique(found // SYMBOLS, return_index=True, return_inverse=True)
        cut = own[np.minimum(n, 3)]
        total, spare = np.add.reduceat(n, first), np.add.reduceat(cut, first)
        shorter = found % SYMBOLS ** (k - 1)
        below = 10.0 ** short[shorter] if k == SHORT + 1 else chance[np.searchsorted(lower, shorter)]
        chance, lower = (n - cut) / total[which] + (spare / total)[which] * below, found
        smoothed[k], spared[k - 1] = (found, np.log10(chance)), (heads, np.log10(spare / total))

    # Each level has its own grams and the beginnings of longer ones.
    levels = [grams]
    for k in range(ORDER - 1, 0, -1):
        own = [pairs[k][0] for pairs in (smoothed, spared) if k in pairs]
        levels.append(np.unique(np.concatenate([levels[-1] // SYMBOLS, *own])))
    above = np.zeros(1, np.int64)
    for k, nodes in enumerate(reversed(levels), 1):
        starts = np.searchsorted(nodes // SYMBOLS, np.append(above, SYMBOLS**k))  # where each parent's children begin
        parts |= {f"{k}.{name}": part for name, part in EliasFano.arrays(starts).items()}
        parts[f"{k}.symbol"] = (nodes % SYMBOLS).astype(np.uint8)
        for name, pairs in (("chance", smoothed), ("weight", spared)):
            codes, steps = np.zeros(len(nodes), np.uint8), np.zeros(256, np.float32)
            if k in pairs:
                codes[np.searchsorted(nodes, pairs[k][0])], steps = _quantised(pairs[k][1])
            parts[f"{k}.{name}"], parts[f"{k}.{name}s"] = codes, steps
        above = nodes
    out = io.BytesIO()
    table = [(name, str(part.dtype), len(part)) for name, part in parts.items()]
    head = json.dumps(table).encode()
    out.write(len(head).to_bytes(8, "little") + head)
    for part in parts.values():
        out.write(b"\0" * (-out.tell() % 8) + part.tobytes())
    return out.getvalue()


class Trie:
    """Scores n-grams from a memory-mapped trie; the file has no name and goes with the process."""

    def __init__(self, content: bytes, short: np.ndarray | None = None):
        file = tempfile.TemporaryFile()
        file.write(content)
        file.flush()
        mapped = np.memmap(file, np.uint8, "r")
        size = int.from_bytes(content[:8], "little")
        at, parts = 8 + size, {}
        for name, kind, length in json.loads(content[8:at]):
            at += -at % 8
            end = at + length * np.dtype(kind).itemsize
            parts[name], at = mapped[at:end].view(kind), end
        self.short = parts["short"] if short is None else short
        self.levels = []
        for k in range(1, ORDER + 1):
            starts = EliasFano(*(parts[f"{k}.{name}"] for name in ("low", "high", "before")), int(parts[f"{k}.shift"][0]))
            self.levels.append((starts, *(parts[f"{k}.{name}"] for name in ("symbol", "chance", "chances", "weight", "weights"))))

    def find(self, grams: np.ndarray, length: int) -> np.ndarray:
        """The node of each gram of ``length`` symbols, -1 if it has none: from its first symbol down, the successor
        of each symbol is searched among the children of the context so far."""
        node = np.zeros(len(grams), np.int64)
        for k in range(length):
            starts, symbols = self.levels[k][:2]
            wanted = grams >> SYMBOL_BITS * (length - 1 - k) & SYMBOLS - 1
            known = np.maximum(node, 0)
            low, end = starts.at(known), starts.at(known + 1)
            high = end
            for _ in range(SYMBOL_BITS + 1):
                middle = low + high >> 1
                less = (low < high) & (symbols[np.minimum(middle, len(symbols) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(less, high, np.maximum(middle, low))
            found = (node >= 0) & (low < end) & (symbols[np.minimum(low, len(symbols) - 1)] == wanted)
            node = np.where(found, low, -1)
        return node

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last symbol after the others."""
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        for length in range(ORDER, SHORT, -1):
            part = grams[left] & (1 << SYMBOL_BITS * length) - 1
            node = self.find(part, length)
            chance, chances = self.levels[length - 1][2:4]
            hit = (node >= 0) & (part % SYMBOLS > 0)  # symbol 0 stands before a text and follows nothing
            out[left[hit]] += chances[chance[node[hit]]]
            left, part = left[~hit], part[~hit]
            if not len(left):
                return out
            context = self.find(part >> SYMBOL_BITS, length - 1)
            weight, weights = self.levels[length - 2][4:6]
            out[left] += np.where(context >= 0, weights[weight[np.maximum(context, 0)]], 0)
        out[left] += self.short[grams[left] & (1 << SYMBOL_BITS * SHORT) - 1]
        return out
