"""Metadata entities (plenum sessions, committees) from their archived pages.

One current table per entity: one row per record ``Id``, the record from the
page with the latest fetched_at winning (ties to the larger page_id). The
choice is a max over a struct, a partial aggregate, so an entity re-read many
times costs one row per id per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doccorpus.functions.odata import COMMITTEE_RECORD, META_KEY, PLENUM_SESSION_RECORD
from doccorpus.operators.pages import valid_pages

RECORDS = {"PlenumSession": PLENUM_SESSION_RECORD, "Committee": COMMITTEE_RECORD}


def metadata_table(pages: DataFrame, entity: str, record: StructType | None = None) -> DataFrame:
    """Current table of ``entity`` from its valid archived pages."""
    record = record or RECORDS[entity]
    parsed = valid_pages(pages, record).filter(F.col("page").getField(META_KEY).endswith(f"$metadata#{entity}"))
    rows = parsed.select("page_id", "fetched_at", F.posexplode("page.value").alias("pos", "r")).filter(
        F.col("r.Id").isNotNull()
    )
    latest = rows.groupBy(F.col("r.Id").alias("_id")).agg(
        F.max(F.struct("fetched_at", "page_id", "pos", "r")).alias("w")
    )
    return latest.select(*[F.col("w.r").getField(f.name).alias(f.name) for f in record.fields])
