"""Helpers shared by the document operators: running a text function in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from doccorpus.session import ship_package

ROWS = 500


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``; Spark does the reading, so any store it knows works."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def col(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col(f"`{name}`")


def pieces(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what Python holds at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[str], tuple]],
    fields: list[T.StructField],
    keep: str | list[str],
    text_col: str,
) -> DataFrame:
    """One row per document: the columns to ``keep``, then the values that the text function gives.

    ``make`` runs once per task and returns the text function, so caches and
    loaded files live there. A null text counts as empty. Other columns of
    ``docs`` are left out, whatever their names.
    """
    ship_package(docs.sparkSession)
    keep = [keep] if isinstance(keep, str) else keep
    schema = T.StructType([*(docs.schema[name] for name in keep), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = make()
        for batch in pieces(batches):
            made = [of_text(text or "") for text in batch.column(len(keep)).to_pylist()]
            kept = [batch.column(k).cast(arrow.field(k).type) for k in range(len(keep))]
            columns = [pa.array(values, type=field.type) for values, field in zip(zip(*made), list(arrow)[len(keep) :])]
            yield pa.RecordBatch.from_arrays([*kept, *columns], schema=arrow)

    return docs.select(*map(col, keep), col(text_col)).mapInArrow(run, schema)
