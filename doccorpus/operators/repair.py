"""What it takes to bring the text store in line with the listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.functions.paths import strip_txt, text_file_name
from doccorpus.functions.text import has_text
from doccorpus.operators.listing import word_records
from doccorpus.operators.triage import position_key

NAME = ["source", "doc_name"]


def repair_plan(flat: DataFrame, texts: DataFrame, quarantine: DataFrame, extracted: DataFrame) -> DataFrame:
    """One action per name listed or stored.

    ``stray`` names are not listed. Of the listed ones, ``keep`` those with a usable text,
    leave ``quarantined`` ones, ``extract`` those whose original yields text (``extracted``
    says from which fetch) and ``fetch`` the rest, from ``file_path``. The texts
    themselves take no part: all joins are between names.
    """
    listed = word_records(flat).groupBy(*NAME).agg(F.min_by("file_path", position_key("page_id", "pos")).alias("listed_path"))
    stored = texts.select("source", strip_txt("file_name").alias("doc_name"), has_text("content").alias("usable"))
    stored = stored.groupBy(*NAME).agg(F.bool_or("usable").alias("usable"))
    blocked = quarantine.select("doc_name").distinct().withColumn("blocked", F.lit(True))
    names = listed.join(stored, NAME, "full").join(blocked, "doc_name", "left")
    names = names.join(extracted.select(*NAME, F.col("fetch_id").alias("from_fetch")), NAME, "left")
    action = (
        F.when(F.col("listed_path").isNull(), "stray")
        .when(F.col("usable"), "keep")
        .when(F.col("blocked"), "quarantined")
        .when(F.col("from_fetch").isNotNull(), "extract")
        .otherwise("fetch")
    )
    return names.withColumn("action", action).select(
        *NAME,
        "action",
        F.when(F.col("action") == "extract", F.col("from_fetch")).alias("fetch_id"),
        F.when(F.col("action") == "fetch", F.col("listed_path")).alias("file_path"),
    )


def repaired_texts(plan: DataFrame, texts: DataFrame, extracted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The text files after the repair, and the stray ones to set aside; both as source, file_name and content."""
    named = texts.select("source", "file_name", "content", strip_txt("file_name").alias("doc_name"))
    of = {action: plan.filter(F.col("action") == action).select(*NAME) for action in ("keep", "extract", "stray")}
    columns = ["source", "file_name", "content"]
    new = extracted.join(of["extract"], NAME, "left_semi").select("source", text_file_name("doc_name").alias("file_name"), F.col("text").alias("content"))
    kept = named.filter(has_text("content")).join(of["keep"], NAME, "left_semi").select(*columns)
    return kept.unionByName(new), named.join(of["stray"], NAME, "left_semi").select(*columns)
