"""Packed hashes: the number of shuffle partitions changes neither the counts nor, by much, the bytes moved."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from doccorpus.llm.repeats import names
from doccorpus.llm.similar import bucket_rows, count_bucket, gather_batch, shingle_set
from doccorpus.session import ship_package

ROW = 64  # bytes that a row takes besides its contents


def test_bytes_and_counts_do_not_depend_on_partitions(spark):
    ship_package(spark)
    # Made-up texts: random words, some texts twice, some blank or missing.
    rng = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.choice((2, 100, 400)))) for _ in range(600)]
    rows = list(enumerate([*texts, *texts[:100], "", None, " "]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)

    def every(table: pa.Table) -> pa.Table:
        return gather_batch(table, 0.0)

    before = spark.conf.get("spark.sql.shuffle.partitions")
    found, moved = [], []
    try:
        for partitions in ("16", "2048"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            packed = bucket_rows(docs, shingle_set, "doc_id", "text")
            size = F.octet_length("hashes") + F.octet_length("steps") + ROW + 8 * F.coalesce(F.size("ids") + F.size("marks"), F.lit(0))
            moved.append(packed.agg(F.sum(size)).first()[0])
            counted = packed.groupBy("bucket").applyInArrow(count_bucket, packed.schema)
            gathered = counted.groupBy("batch").applyInArrow(every, "id long, mark long, n long, counts binary")
            found.append(sorted((r.id, r.mark, r.n, bytes(r.counts or b"")) for r in gathered.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    assert [n for _, _, n, _ in found[0]] == [len(shingle_set(text or "")[0]) for _, text in rows]
    assert [bool(counts) for *_, counts in found[0]][:100] == [True] * 100
    assert moved[1] < 1.5 * moved[0]


def test_rows_name_the_texts_they_hold(spark):
    ship_package(spark)
    texts = ["", "a" * 150, "b" * 50, "ab" * 300]
    packed = bucket_rows(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), names, "doc_id", "text", all_marks=True)
    marks = [names(text)[1] for text in texts]
    rows = packed.orderBy("bucket").collect()
    assert rows[0].ids == [0, 1, 2, 3] and rows[0].marks == marks
    assert all(row.marks and set(row.marks) <= {marks[1], marks[3]} and row.hashes for row in rows[1:])
