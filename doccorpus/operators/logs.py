"""The crawl's own logs: quarantine list, error log, remote row counts, and fetch attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doccorpus.functions.odata import ID_PATH_RECORD
from doccorpus.functions.paths import base_name
from doccorpus.operators.pages import valid_pages
from doccorpus.operators.prefix import running_sums


def quarantine_names(quarantine: DataFrame) -> DataFrame:
    """Distinct quarantined names with how often each was logged."""
    return quarantine.groupBy("doc_name").agg(F.count(F.lit(1)).alias("n_entries"))


# A value in a printed Python dict: a single- or double-quoted string, None, or a bare token.
_PY_STRING = r"""'((?:[^'\\]|\\.)*)'|"((?:[^"\\]|\\.)*)\""""


def _dict_value(doc, key: str):
    """String value of ``key`` in a record printed as a Python dict; null when absent or None."""
    pattern = rf"['\"]{key}['\"]\s*:\s*(?:{_PY_STRING})"
    single = F.regexp_extract(doc, pattern, 1)
    double = F.regexp_extract(doc, pattern, 2)
    found = doc.rlike(pattern)
    raw = F.when(found, F.when(single != "", single).otherwise(double))
    # Python's escapes are JSON's, but for quotes and two-digit codes.
    text = F.regexp_replace(F.regexp_replace(raw, r"\\'", "'"), r'(?<!\\)"', r'\\"')
    text = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\x([0-9a-f]{2})", r"$1\\u00$2")
    decoded = F.from_json(F.concat(F.lit('{"text":"'), text, F.lit('"}')), "text string")["text"]
    return F.coalesce(decoded, F.regexp_replace(raw, r"\\(['\"\\])", "$1"))


def error_log_parse(errors: DataFrame) -> DataFrame:
    """Typed document id, path and name of each error row, with the first line of the error."""
    doc = F.col("doc")
    doc_id = F.regexp_extract(doc, r"['\"]Id['\"]\s*:\s*(-?[0-9]+)", 1)
    file_path = _dict_value(doc, "FilePath")
    err = F.col("error")
    return errors.select(
        F.when(doc_id != "", doc_id.try_cast("bigint")).alias("doc_id"),
        file_path.alias("file_path"),
        base_name(file_path).alias("doc_name"),
        F.substring_index(err, "\n", 1).alias("error_line"),
        F.size(F.split(err, "\n", -1)).cast("int").alias("error_lines"),
    )


def claimed_counts(counts: DataFrame) -> DataFrame:
    """Per (entity, request_url): id range and the latest parseable claimed count."""
    cleaned = F.regexp_replace(F.regexp_replace(F.col("response"), r"^\x{feff}", ""), r"^\s+|\s+$", "")
    parsed = F.when(cleaned.rlike(r"^[0-9]+\z"), cleaned.try_cast("bigint"))
    rows = counts.select(
        "entity",
        "request_url",
        F.regexp_extract("request_url", r"Id gt (-?[0-9]+)", 1).try_cast("bigint").alias("lo"),
        F.regexp_extract("request_url", r"Id le (-?[0-9]+)", 1).try_cast("bigint").alias("hi"),
        "requested_at",
        parsed.alias("claimed"),
    )
    return rows.groupBy("entity", "request_url").agg(
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.max_by("claimed", F.when(F.col("claimed").isNotNull(), F.col("requested_at"))).alias("claimed"),
    )


def entity_count_check(counts: DataFrame, pages: DataFrame) -> DataFrame:
    """Claimed row count per listing id range against the distinct ids actually listed.

    ``listed`` for a range (lo, hi] is C(hi) - C(lo), with C(x) the number of
    distinct ids of the entity not above x. C is read off one running count
    over the ids and the range ends sorted together, so no range is joined
    against the ids (no range join, no broadcast, no hot entity key).
    """
    ranges = claimed_counts(counts)
    ids = (
        valid_pages(pages, ID_PATH_RECORD)
        .select(F.col("entity"), F.explode("page.value.Id").alias("key"))
        .filter(F.col("key").isNotNull())
        .distinct()
        .select("entity", "key", F.lit(0).alias("kind"), F.lit(1).cast("bigint").alias("w"))
    )
    ends = (
        ranges.select("entity", F.col("lo").alias("key"))
        .unionByName(ranges.select("entity", F.col("hi").alias("key")))
        .filter(F.col("key").isNotNull())
        .distinct()
        .select("entity", "key", F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("w"))
    )
    counted = running_sums(ids.unionByName(ends), ["entity"], ["key", "kind"], ["w"])
    at = counted.filter(F.col("kind") == 1).select("entity", "key", F.col("cum_w").alias("c"))
    # Both ends of every range meet the running count in one join.
    range_ends = ranges.select(
        "entity", "request_url", F.explode(F.array(
            F.struct(F.lit("lo").alias("end"), F.col("lo").alias("key")),
            F.struct(F.lit("hi").alias("end"), F.col("hi").alias("key")),
        )).alias("e")
    ).select("entity", "request_url", "e.end", "e.key")
    ends_counted = range_ends.join(at, ["entity", "key"], "left").groupBy("entity", "request_url").agg(
        F.max(F.when(F.col("end") == "lo", F.col("c"))).alias("c_lo"),
        F.max(F.when(F.col("end") == "hi", F.col("c"))).alias("c_hi"),
    )
    out = ranges.join(ends_counted, ["entity", "request_url"], "left")
    listed = F.greatest(F.coalesce(F.col("c_hi"), F.lit(0)) - F.coalesce(F.col("c_lo"), F.lit(0)), F.lit(0))
    return out.select(
        "entity",
        "request_url",
        "lo",
        "hi",
        "claimed",
        listed.cast("bigint").alias("listed"),
        (F.col("claimed") - listed).cast("bigint").alias("gap"),
    )


def fetch_outcomes(raw: DataFrame) -> DataFrame:
    """Transport result of each fetch attempt: raised, http_error, empty or ok."""
    status = F.col("http_status")
    n_bytes = F.octet_length("content").cast("bigint")
    result = (
        F.when(status.isNull(), F.lit("raised"))
        .when(status != 200, F.lit("http_error"))
        .when(F.col("content").isNull() | (n_bytes == 0), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return raw.select("fetch_id", "source", base_name("file_path").alias("doc_name"), result.alias("result"), n_bytes.alias("n_bytes"))


def latest_fetch(raw: DataFrame) -> DataFrame:
    """Stored original per (source, base name): the latest successful fetch with content.

    The choice runs on key columns only; the bytes stay out of the shuffle.
    """
    keyed = raw.select(
        "source",
        base_name("file_path").alias("doc_name"),
        "fetch_id",
        "file_path",
        "fetched_at",
        "http_status",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    )
    ok = F.col("http_status") == 200
    agg = keyed.groupBy("source", "doc_name").agg(
        F.max(F.when(ok & F.col("n_bytes").isNotNull(), F.struct("fetched_at", "fetch_id", "file_path", "n_bytes"))).alias(
            "best"
        ),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    return agg.filter(F.col("best").isNotNull()).select(
        "source",
        "doc_name",
        F.col("best.fetch_id").alias("fetch_id"),
        F.col("best.file_path").alias("file_path"),
        F.col("best.n_bytes").alias("n_bytes"),
        "n_fetches",
    )
