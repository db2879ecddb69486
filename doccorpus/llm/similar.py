"""Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

The join is exact and works in three steps.

1. A document can only have a partner if three quarters of its shingles occur in
   other documents too. Shingles are counted in packed buckets; few documents remain.
2. Of any two linked documents, the rarest quarter of one shares a shingle with the
   rarest quarter of the other. Documents connected in that way form families.
3. Each family is searched by a signature tree: its nodes hold OR-combined bitmaps of
   their shingles and the range of set sizes, and two nodes are compared at once. A
   pair of nodes is dropped when its largest possible overlap is too small, or when
   all its documents are linked already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.llm.common import col, pieces
from doccorpus.llm.components import connected_components
from doccorpus.session import ship_package, work_dir
from doccorpus.sources.tables import store

WORDS = 5
CHUNK = 4000  # documents of a family that one task searches at a time
CHUNK_BYTES = 16 << 20  # and about the most bytes of their shingles
PIVOTS = 20  # documents of a family that every one of its chunks holds, which links most chunks at once
LEAF = 256
BITS = 1 << 16  # in the bitmap of a set
HEAD = 16  # words of it that are compared first
KNOWN_WORDS = 1_000_000

# Hashes of a batch of documents: 64 for each bucket, within these bounds; and the most documents in one.
LEAST_HASHES, MOST_HASHES = 150_000, 4_000_000
MOST_DOCUMENTS = 10_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


class WordHashes(dict):
    """A 64-bit hash per word, kept while there is room."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles; of all its words if it has fewer."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    length = min(WORDS, len(words))
    n = len(words) - length + 1
    made = np.full(n, length, np.uint64)
    for k in range(length):
        made = (made ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        made ^= made >> np.uint64(32)
    return np.unique(made)


def set_hash(hashes: np.ndarray) -> int:
    """A 63-bit hash of the set; 0 for the empty one."""
    import xxhash

    return (xxhash.xxh3_64_intdigest(hashes.tobytes()) >> 1 | 1) if len(hashes) else 0


def shingle_set(text: str) -> tuple[np.ndarray, int]:
    """The text's shingles with the hash of the whole set."""
    own = shingles(text)
    return own, set_hash(own)


def bucket_rows(
    docs: DataFrame, hashed: Callable[[str], tuple[np.ndarray, int]], id_col: str, text_col: str, all_marks: bool = False
) -> DataFrame:
    """Per batch of documents and bucket of the hash range: the low halves of the hashes, document after document.

    ``steps`` has, for each hash, how many documents further it belongs than the one before
    it. A batch grows with the number of buckets, so that a row holds many hashes; buckets
    without any have no row. Only the first one always has: its row also carries the ids and
    the documents' own hashes. With ``all_marks`` the others carry the own hashes of the
    documents they have something of. ``hashed`` gives a text's sorted hashes and its own one.
    """
    buckets = max(16, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    enough = min(MOST_HASHES, max(LEAST_HASHES, 64 * buckets))
    width = np.uint64(2**64 // buckets + 1)

    def packed(batch_id: int, ids: list, sets: list[np.ndarray], own: list[int]) -> pa.RecordBatch:
        hashes = np.concatenate(sets)
        bucket = (hashes // width).astype(np.uint16 if buckets <= 65536 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        low, owner = hashes[order].astype(np.uint32), np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
        found, starts = np.unique(bucket[order], return_index=True)
        steps = np.diff(owner, prepend=0)
        steps[starts] = owner[starts]
        if not len(found) or found[0]:
            found, starts = np.append(0, found), np.append(0, starts)
        spans = list(zip(starts, [*starts[1:], len(low)]))
        steps, own_hashes = steps.astype(np.uint16), np.array(own, np.int64)
        others = [own_hashes[np.unique(owner[a:b])] if all_marks else None for a, b in spans[1:]]
        columns = [
            pa.array([batch_id] * len(found)),
            pa.array(found.astype(np.int32)),
            pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([steps[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([ids] + [None] * len(others), pa.list_(pa.int64())),
            pa.array([own_hashes, *others], pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["batch", "bucket", "hashes", "steps", "ids", "marks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        ids, sets, own, held = [], [], [], 0
        for batch in pieces(batches):
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes, mark = hashed(text or "")
                ids.append(key)
                sets.append(hashes)
                own.append(mark)
                held += len(hashes)
                if held >= enough or len(ids) >= MOST_DOCUMENTS:
                    yield packed(batch_id, ids, sets, own)
                    ids, sets, own, held = [], [], [], 0
                    batch_id += 1
        if ids:
            yield packed(batch_id, ids, sets, own)

    kind = "batch long, bucket int, hashes binary, steps binary, ids array<long>, marks array<long>"
    return docs.select(col(id_col).cast("long"), col(text_col)).mapInArrow(run, kind)


def owners(steps: bytes) -> np.ndarray:
    """For each hash of a row, the place of its document in the batch."""
    return np.cumsum(np.frombuffer(steps, np.uint16), dtype=np.int64)


def count_bucket(table: pa.Table) -> pa.Table:
    """Replace each hash by the number of documents that have it; above 128, by a step for each quarter of a doubling.

    So shingles still differ in rarity when the corpus is large and all of them are frequent.
    """
    parts = [np.frombuffer(h, np.uint32) for h in table["hashes"].to_pylist()]
    _, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    found = np.where(counts < 128, counts, 128 + 4 * np.log2(counts / 128)).astype(np.uint8)[which]
    ends = np.cumsum([len(p) for p in parts])[:-1]
    counted = pa.array([part.tobytes() for part in np.split(found, ends)], pa.binary())
    return table.set_column(2, "hashes", counted)


def gather_batch(table: pa.Table, least: float) -> pa.Table:
    """One row per document: id, own hash, number of hashes, and their counts if at least that share is found elsewhere."""
    table = table.sort_by("bucket")
    ids, marks = table["ids"][0].as_py(), table["marks"][0].as_py()
    owner = np.concatenate([owners(s) for s in table["steps"].to_pylist()])
    counts = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint8)[np.argsort(owner, kind="stable")]
    sizes = np.bincount(owner, minlength=len(ids))
    kept = [
        own.tobytes() if np.count_nonzero(own > 1) >= max(1, least * len(own)) else None for own in np.split(counts, np.cumsum(sizes)[:-1])
    ]
    return pa.table(
        {"id": pa.array(ids, pa.int64()), "mark": pa.array(marks, pa.int64()), "n": sizes.astype(np.int64), "counts": pa.array(kept, pa.binary())}
    )


def _with_sets(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each chosen set hash: the sorted shingles, and the rarest ones, of which linked sets share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for text, mark, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = shingles(text or "")
                if set_hash(own) != mark:
                    continue  # another row with the same id
                common = np.frombuffer(counts, np.uint8)
                order = np.lexsort((own, common))[: len(own) - (3 * len(own) + 3) // 4 + 1]
                rare = own[order[common[order] > 1]]
                out.append((mark, own.tobytes(), rare.view(np.int64)))
            if out:
                marks, sets, rare = zip(*out)
                columns = [pa.array(marks, pa.int64()), pa.array(sets, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["mark", "shingles", "rare"])

    texts = docs.select(col(id_col).cast("long").alias("id"), col(text_col).alias("text")).join(chosen, "id")
    return texts.select("text", "mark", "counts").mapInArrow(run, "mark long, shingles binary, rare array<long>")


class Tree:
    """A signature tree over sets: per node the OR of their bitmaps, the range of sizes and of shingles without a bit.

    Each shingle that several sets have owns one bit, the most frequent ones first. Only
    where there are more than ``BITS`` of them do some have none.
    """

    def __init__(self, sets: list[np.ndarray], labels: list[int]):
        self.sets = sets
        self.sizes = np.array(list(map(len, sets)))
        self.group = np.unique(labels, return_inverse=True)[1]
        _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        shared = np.count_nonzero(counts > 1)
        bits = min(BITS, -(-max(shared, 1) // 64) * 64)
        place = np.empty(len(counts), np.int64)
        place[order] = np.arange(len(counts))
        self.maps = np.zeros((len(sets), bits // 64), np.uint64)
        self.others, self.tails = np.zeros((2, len(sets)), np.int64)
        for k, own in enumerate(np.split(place[which], np.cumsum(self.sizes)[:-1])):
            bitmap = np.zeros(bits, bool)
            bitmap[own[own < min(bits, shared)]] = True
            self.maps[k] = np.packbits(bitmap).view(np.uint64)
            self.others[k] = np.count_nonzero((own >= bits) & (own < shared))
            self.tails[k] = np.count_nonzero((own >= min(bits, 64 * HEAD)) & (own < shared))
        self.nodes: list[tuple] = []

    def build(self, start: int, end: int) -> int:
        """Make the node of the sets ``start`` to ``end`` and return its number."""
        if end - start <= LEAF:
            children = ()
            bitmap = np.bitwise_or.reduce(self.maps[start:end])
            sizes, others = self.sizes[start:end], int(self.others[start:end].max())
            low, high = int(sizes.min()), int(sizes.max())
        else:
            middle = (start + end) // 2
            children = (self.build(start, middle), self.build(middle, end))
            a, b = (self.nodes[c] for c in children)
            bitmap, low, high, others = a[0] | b[0], min(a[1], b[1]), max(a[2], b[2]), max(a[3], b[3])
        self.nodes.append((bitmap, low, high, others, start, end, children))
        return len(self.nodes) - 1

    def links(self, i: int, j: int) -> Iterator[tuple[int, int]]:
        """Pairs of linked sets, one of each node, that connect all sets which any such links connect."""
        waiting = [(i, j)]
        while waiting:
            i, j = waiting.pop()
            a, b = self.nodes[i], self.nodes[j]
            overlap = min(a[2], b[2], int(np.bitwise_count(a[0] & b[0]).sum()) + min(a[3], b[3]))
            if 4 * overlap < 3 * max(a[1], b[1]):  # an overlap is at least 3/4 of the larger set
                continue
            first = self.group[a[4]]
            if all((self.group[node[4] : node[5]] == first).all() for node in (a, b)):
                continue
            if a[6] and (not b[6] or a[5] - a[4] >= b[5] - b[4]):
                left, right = a[6]
                waiting += [(left, right), (right, right), (left, left)] if i == j else [(left, j), (right, j)]
            elif b[6]:
                waiting += [(i, b[6][0]), (i, b[6][1])]
            else:
                for x in range(a[4], a[5]):
                    yield from self.partners(x, x + 1 if i == j else b[4], b[5])

    def partners(self, x: int, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Links of ``x`` to sets from ``start`` to ``end`` that it was not connected with."""
        ys = np.arange(start, end)[self.group[start:end] != self.group[x]]
        for words, rest in ((HEAD, self.tails), (None, self.others)):
            common = np.bitwise_count(self.maps[x, :words] & self.maps[ys, :words]).sum(1, dtype=np.int64)
            most = common + np.minimum(rest[x], rest[ys])
            ys = ys[7 * most >= 3 * (self.sizes[x] + self.sizes[ys])]  # a similarity of 3/4 is an overlap of 3/7 of both sizes
        for y in ys.tolist():
            if self.group[x] != self.group[y] and (not min(self.others[x], self.others[y]) or linked(self.sets[x], self.sets[y])):
                self.group[self.group == self.group[y]] = self.group[x]
                yield x, y


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the similarity of two sorted sets is 0.75 or more."""
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 75 * (len(a) + len(b) - common)


def _search(table: pa.Table) -> pa.Table:
    """Edges that connect the linked sets of one group; sets with equal labels count as connected already.

    A group of two parts is searched for links from one part to the other only.
    """
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    marks, labels, parts = (table[name].to_pylist() for name in ("mark", "label", "part"))
    # Neighbours in the tree share their least hash, as similar sets mostly do.
    order = sorted(range(len(sets)), key=lambda k: (parts[k], int(sets[k][0]), len(sets[k]), marks[k]))
    pairs = []
    if len(set(labels)) > 1:
        tree = Tree([sets[k] for k in order], [labels[k] for k in order])
        second = parts.count(min(parts)) % len(parts)
        first = tree.build(0, second or len(parts))
        pairs = [(marks[order[x]], marks[order[y]]) for x, y in tree.links(first, tree.build(second, len(parts)) if second else first)]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _family_links(sets: DataFrame) -> DataFrame:
    """Edges that connect all linked sets; ``sets`` has ``family``, ``mark`` and ``shingles``.

    A large family is dealt into chunks that share a few pivots, which connects
    most of it. If parts stay apart, each two chunks are also searched for links between them.
    """
    folder = work_dir(sets.sparkSession, "links")
    chunks = F.ceil(F.greatest(F.count("*") / CHUNK, F.sum(F.length("shingles")) / CHUNK_BYTES)).cast("int")
    sizes = sets.groupBy("family").agg(chunks.alias("chunks"))
    dealt = sets.join(sizes, "family").withColumn("chunk", F.pmod(F.xxhash64("mark"), "chunks").cast("int"))
    pivot = F.pmod(F.xxhash64("mark", F.lit(1)), F.col("chunks") * (CHUNK // PIVOTS)) == 0
    everywhere = F.when((F.col("chunks") > 1) & pivot, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("chunk"))
    first = dealt.select("family", F.explode(everywhere).alias("chunk"), "mark", F.col("mark").alias("label"), F.lit(0).alias("part"), "shingles")
    links = store(first.groupBy("family", "chunk").applyInArrow(_search, "a long, b long"), f"{folder}/first")

    large = dealt.filter("chunks > 1")
    if large.isEmpty():
        return links
    labels = connected_components(links)
    large = large.join(labels.withColumnRenamed("node", "mark"), "mark", "left").withColumn("label", F.coalesce("label", "mark"))
    apart = large.groupBy("family").agg(F.min("label").alias("l"), F.max("label").alias("h")).filter("l <> h").select("family")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("chunk"))
    pairs = large.join(apart, "family").withColumn("other", F.explode(others))
    pairs = pairs.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other"))
    pairs = pairs.select("family", "low", "high", "mark", "label", F.col("chunk").alias("part"), "shingles")
    return links.union(pairs.groupBy("family", "low", "high").applyInArrow(_search, "a long, b long"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_shingles``, and ``component_id``, the smallest id that links lead to.

    Ids are whole numbers. Words are parted by ASCII white space, A-Z in lower case. A
    text with fewer than five words has all of them as its one shingle; a null or blank
    text has none and is linked with nothing. Rows with equal ids are each answered.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-copies")
    packed = bucket_rows(docs, shingle_set, id_col, text_col)
    counted = packed.groupBy("bucket").applyInArrow(count_bucket, packed.schema)

    def possible_partners(table: pa.Table) -> pa.Table:
        return gather_batch(table, 0.75)

    gathered = counted.groupBy("batch").applyInArrow(possible_partners, "id long, mark long, n long, counts binary")
    rows = store(gathered, f"{folder}/rows")

    copied = rows.filter("counts is not null")
    chosen = copied.groupBy("mark").agg(F.min(F.struct("id", "counts")).alias("one")).select("one.*", "mark")
    sets = store(_with_sets(docs, chosen, id_col, text_col).dropDuplicates(["mark"]), f"{folder}/sets")

    rare = sets.select("mark", F.explode("rare").alias("shingle"))
    least = rare.groupBy("shingle").agg(F.min("mark").alias("least"), F.max("mark").alias("most")).filter("least < most")
    families = connected_components(rare.join(least, "shingle").select(F.col("mark").alias("a"), F.col("least").alias("b")))
    members = sets.join(families.select(F.col("node").alias("mark"), F.col("label").alias("family")), "mark")
    labels = connected_components(_family_links(members.select("family", "mark", "shingles")))

    firsts = copied.groupBy("mark").agg(F.min("id").alias("first"))
    firsts = firsts.join(labels.withColumnRenamed("node", "mark"), "mark", "left").withColumn("label", F.coalesce("label", "mark"))
    smallest = firsts.groupBy("label").agg(F.min("first").alias("smallest"))
    found = firsts.join(smallest, "label").select("mark", "smallest")
    alone = rows.filter("counts is null").select("id", "n", F.col("id").alias("smallest"))
    both = copied.join(found, "mark").select("id", "n", "smallest").union(alone)
    return both.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("smallest").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of linked documents, that with the smallest id stays.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    found = near_copies(docs, id_col, text_col)
    copies = found.filter(col(id_col) != F.col("component_id")).select(col(id_col)).distinct()
    return docs.join(copies, id_col, "left_anti").select(*map(col, docs.columns))
