"""Lost documents found by counts alone, asked of a made-up service that answers from a folder."""

import json
import os
import random

from pyspark.sql import functions as F

from doccorpus.operators.gaps import missing_documents
from doccorpus.sources.odata import count_ranges


def test_gaps_are_found_from_counts(spark):
    rng = random.Random(4)
    server = {"A": sorted(rng.sample(range(5000), 600)), "B": [0, 1, 70_000], "C": [3], "D": list(range(10, 40))}
    lost = {"A": {*server["A"][:7], *server["A"][100:130], server["A"][300], server["A"][-1]}, "B": {0, 1, 70_000}, "C": set(), "D": set(range(14, 37)) - {31}}
    asked = []

    def count(ranges):
        rows = ranges.collect()
        asked.append(len(rows))
        return spark.createDataFrame([(*r, sum(r.lo < i <= r.hi for i in server[r.source])) for r in rows], "source string, lo long, hi long, n long")

    listed = spark.createDataFrame([(s, i) for s, ids in server.items() for i in ids if i not in lost[s]], "source string, doc_id long")
    sources = spark.createDataFrame([(s,) for s in server], "source string")
    found = {tuple(r) for r in missing_documents(listed, sources, count).collect()}
    a = server["A"]
    assert found == {("A", a[0], a[6], 7), ("A", a[100], a[129], 30), ("A", a[300], a[300], 1), ("A", a[-1], a[-1], 1), ("B", 0, 70_000, 3), ("D", 14, 30, 17), ("D", 32, 36, 5)}
    assert len(asked) <= 2 * 5 + 2


def test_counts_come_from_the_service(spark, scratch):
    base = "https://api.example.org/odata/Info.svc/"
    with open(os.path.join(scratch, "n"), "w", encoding="utf-8-sig") as out:
        out.write("12\r\n")
    with open(os.path.join(scratch, "index.json"), "w") as out:
        json.dump({f"{base}DocBill/$count?$filter=Id gt -1 and Id le 15": [[200, "n"]]}, out)
    ranges = spark.range(1).select(F.lit("DocBill").alias("source"), F.lit(-1).cast("long").alias("lo"), F.lit(15).cast("long").alias("hi"))
    assert [tuple(r) for r in count_ranges(ranges, base, f"folder:{scratch}").collect()] == [("DocBill", -1, 15, 12)]
