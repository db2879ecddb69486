"""Lloyd's clustering of vectors whose components are spread over column blocks.

Vectors are cut into blocks of columns. A task that holds one block of some vectors
knows only that slice of the centroids; it computes exact partial squared distances,
which are added per vector over the blocks to find the nearest centroid. The labels go
back to the blocks, and each updates its own slice of the centroids. All arithmetic is
on integers, so the result does not depend on how the work was dealt out.

Many vectors share one row, as packed matrices, which keeps Spark's rows few and the
arithmetic in numpy. A block of ``width`` columns sends ``clusters`` numbers per vector
and round; it is itself stored in hash buckets once and never shuffled again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from doccorpus.llm.common import col, pieces
from doccorpus.session import ship_package, work_dir
from doccorpus.sources.tables import store, store_bucketed

CHUNK = 4096  # vectors in one row
SCALE = 64
LARGEST = 2**27  # integer components are held within this, so that squared distances fit into 64 bits


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """Components as floor(64 x); beyond two million they count as two million."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int32)


def usable(vectors: DataFrame, id_col: str, vector_col: str, dims: int) -> DataFrame:
    """Ids and vectors with exactly ``dims`` components, all of them finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    return named.filter((F.size("vector") == dims) & F.coalesce(finite, F.lit(False)))


def first_centroids(kept: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; repeated ids go by their components."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = kept.orderBy(chance, "vector").limit(clusters).collect()
    return to_integers(np.array([r["vector"] for r in rows], np.float64)).astype(np.int64)


def column_blocks(kept: DataFrame, width: int) -> DataFrame:
    """One row per chunk of vectors and block of columns, with the slice as packed 32-bit integers.

    The ids go with the first block only.
    """
    schema = T.StructType(
        [
            T.StructField("chunk", T.LongType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("ids", T.ArrayType(kept.schema["id"].dataType)),
            T.StructField("slice", T.BinaryType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 32
        for batch in pieces(batches, CHUNK):
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            whole = to_integers(flat.reshape(batch.num_rows, -1))
            slices = [whole[:, at : at + width].tobytes() for at in range(0, whole.shape[1], width)]
            ids = [batch.column("id").to_pylist(), *[None] * (len(slices) - 1)]
            columns = [[chunk] * len(slices), range(len(slices)), ids, slices]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)
            chunk += 1

    return kept.mapInArrow(cut, schema)


def partial_distances(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """Squared distances of each block's slices to the same slice of every centroid, packed as 64-bit integers."""
    schema = T.StructType([blocks.schema["chunk"], blocks.schema["ids"], T.StructField("parts", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 16):
            parts = []
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("slice").to_pylist()):
                near = centroids[:, block * width : (block + 1) * width]
                own = np.frombuffer(packed, np.int32).reshape(-1, near.shape[1]).astype(np.int64)
                squares = (own * own).sum(1)[:, None] + (near * near).sum(1) - 2 * (own @ near.T)
                parts.append(squares.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), batch.column("ids"), pa.array(parts, pa.binary())], schema=arrow)

    return blocks.select("chunk", "block", "ids", "slice").mapInArrow(measure, schema)


def nearest(parts: DataFrame, clusters: int) -> DataFrame:
    """Add the partial distances of each chunk over its blocks and take the nearest centroid, ties by its number.

    A group holds one row per block of columns, so its size is fixed by ``CHUNK``
    and the number of components.
    """
    schema = T.StructType(
        [
            parts.schema["chunk"],
            parts.schema["ids"],
            T.StructField("labels", T.BinaryType()),
            T.StructField("distances", T.ArrayType(T.LongType())),
        ]
    )
    arrow = to_arrow_schema(schema)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.int64) for part in table["parts"].to_pylist()).reshape(-1, clusters)
        labels = total.argmin(1)
        ids = next(ids for ids in table["ids"].to_pylist() if ids is not None)
        columns = [[table["chunk"][0].as_py()], [ids], [labels.astype(np.int32).tobytes()], [total.min(1)]]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return parts.groupBy("chunk").applyInArrow(add, schema)


def moved(blocks: DataFrame, labelled: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids after each block has averaged its own columns over every cluster; empty clusters stay.

    Tasks add up their rows first, and Spark adds up the tasks' sums; one number per
    centroid and component comes to the driver.
    """
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("cluster", "component", "total", "members")])
    arrow = to_arrow_schema(schema)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros(centroids.shape, np.int64), np.zeros(centroids.shape, np.int64)
        for batch in pieces(batches, 16):
            for block, packed, labels in zip(*(batch.column(c).to_pylist() for c in ("block", "slice", "labels"))):
                of = np.frombuffer(labels, np.int32)
                own = np.frombuffer(packed, np.int32).reshape(len(of), -1).astype(np.int64)
                here = slice(block * width, block * width + own.shape[1])
                for c in np.unique(of):
                    totals[c, here] += own[of == c].sum(0)
                    members[c, here] += (of == c).sum()
        cluster, component = np.nonzero(members)
        columns = [cluster, component, totals[cluster, component], members[cluster, component]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=arrow)

    of_tasks = blocks.join(labelled.select("chunk", "labels"), "chunk").select("block", "slice", "labels").mapInArrow(sums, schema)
    new = centroids.copy()
    for row in of_tasks.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        new[row["cluster"], row["component"]] = row["total"] // row["members"]
    return new


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dims: int = 64,
    seed: int = 1,
    width: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Each vector's ``cluster`` and squared ``distance`` to its centroid after ``rounds`` updates.

    ``cluster_inertia`` and ``inertia`` add the distances up over the cluster and over
    all; ``centroid_sha256`` is the digest of the final centroid's components. Components
    count as floor(64 x). Vectors that are null, have other than ``dims`` components, or
    hold a null or non-finite one are left out. Repeated rows are each answered; a null id
    is kept. With fewer vectors than ``clusters``, each starts a cluster. An empty table
    gives no rows. Other columns of ``vectors`` are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "clusters")
    kept = usable(vectors, id_col, vector_col, dims)
    centroids = first_centroids(kept, clusters, seed)
    labelled_schema = T.StructType(
        [vectors.schema[id_col], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    )
    if not len(centroids):
        centroids = np.zeros((1, dims), np.int64)

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = store_bucketed(column_blocks(kept, width), f"{folder}/blocks", ["chunk"], buckets)
    for k in range(rounds):
        labelled = store(nearest(partial_distances(blocks, centroids, width), len(centroids)), f"{folder}/{k}")
        centroids = moved(blocks, labelled, centroids, width)

    arrow = to_arrow_schema(labelled_schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            labels = np.frombuffer(batch.column("labels")[0].as_py(), np.int32)
            columns = [batch.column("ids").flatten(), pa.array(labels), batch.column("distances").flatten()]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    last = nearest(partial_distances(blocks, centroids, width), len(centroids)).select("ids", "labels", "distances")
    answers = store(last.mapInArrow(unpack, labelled_schema), f"{folder}/answers")
    sums = answers.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("s")).collect()
    inertia = sum(int(r["s"]) for r in sums)
    fit = 2**63 - 1  # sums beyond 64 bits count as the largest number
    about = [
        (r["cluster"], min(int(r["s"]), fit), min(inertia, fit), hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest())
        for r in sums
    ]
    table = spark.createDataFrame(about, "of int, cluster_inertia long, inertia long, centroid_sha256 string")
    joined = answers.join(F.broadcast(table), answers["cluster"] == table["of"])  # one row per cluster
    return joined.drop(table["of"])
