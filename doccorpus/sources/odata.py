"""Live crawling: the OData listing reader, remote row counts and document fetches.

* ``spark.read.format("odata")`` pages through each configured entity from its
  start cursor, following ``odata.nextLink`` until a page has none. Each entity
  is one input partition (a cursor chain is sequential), or, with ``splitIds``,
  one partition per id range, since a cursor is the last id of the page before.
  Every response is returned, bad ones too, as rows shaped like the page
  archive; a page without
  ``value`` is requested again after a bounded, growing wait, and an entity that
  runs out of retries ends with a row flagged ``gave_up``.
* ``spark.readStream.format("odata")`` delivers the same rows as the listings grow. Its
  checkpoint holds the last id read of each entity, from where a restarted stream goes on.
* ``entity_counts`` asks the ``/$count`` endpoint of each entity for an id range.
* ``fetch_documents`` downloads documents with ``mapInArrow``; the number of
  partitions caps concurrent requests against the server.

The transport is a spec string, so executors can rebuild it: ``http`` (with a
timeout per request) or ``folder:/path``, a folder of archived responses whose
``index.json`` maps each URL to ``[status, file name or null]``, used for tests
and for replaying a crawl.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from doccorpus.config import API_BASE

PAGE_ROW_SCHEMA = (
    "entity string, split int, seq long, attempt int, request_url string, fetched_at timestamp, "
    "http_status int, body string, gave_up boolean"
)


# -- transports -----------------------------------------------------------------------------------


class HttpTransport:
    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def get(self, url: str) -> tuple[int | None, bytes | None, str | None]:
        """(status, body, error): status None and the error text when the request raised."""
        try:
            with urllib.request.urlopen(urllib.request.Request(url.replace(" ", "%20")), timeout=self.timeout) as resp:
                return resp.status, resp.read(), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, None
        except Exception as exc:  # transport failures become data, not task failures
            return None, None, f"{type(exc).__name__}: {exc}"


class FolderTransport:
    """Responses served from a folder: ``index.json`` maps URL to [status, file or null]."""

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, "index.json"), encoding="utf-8") as fh:
            self.index = json.load(fh)
        self.calls: dict[str, int] = {}

    def get(self, url: str):
        entry = self.index.get(url)
        if entry is None:
            return None, None, f"ConnectionError: no route to {url}"
        n = self.calls.get(url, 0)
        self.calls[url] = n + 1
        # A list of responses is served in turn, the last one repeating (retries).
        if entry and isinstance(entry[0], list):
            entry = entry[min(n, len(entry) - 1)]
        status, name = entry
        body = None
        if name is not None:
            with open(os.path.join(self.folder, name), "rb") as fh:
                body = fh.read()
        return status, body, None


def make_transport(spec: str, timeout: float = 60.0):
    if spec == "http":
        return HttpTransport(timeout)
    if spec.startswith("folder:"):
        return FolderTransport(spec[len("folder:") :])
    raise ValueError(f"unknown transport {spec!r}")


# -- listing reader -------------------------------------------------------------------------------


def first_url(base: str, entity: str, start_token: str | None) -> str:
    """Request URL of an entity's first page, or of the page at a saved cursor."""
    url = f"{base}{entity}?$format=json"
    if start_token:
        token = start_token.split("?$", 1)[1] if "?$" in start_token else start_token
        url += "&$" + token
    return url


def follow_url(base: str, next_link: str) -> str:
    """Request URL of the page a next link points to."""
    head, _, tail = next_link.partition("?$")
    return f"{base}{head.split('?', 1)[0]}?$format=json&$" + tail


def newest_url(base: str, entity: str) -> str:
    """Request URL of an entity's record with the largest id."""
    return f"{base}{entity}?$format=json&$orderby=Id desc&$top=1"


def _usable(body: bytes | None):
    if not body:
        return None
    try:
        page = json.loads(body.decode("utf-8"))
    except ValueError:
        return None
    if isinstance(page, dict) and isinstance(page.get("value"), list):
        return page
    return None


class EntityPartition(InputPartition):
    def __init__(self, entity: str, start_token: str | None, stop_id: int | None = None, index: int = 0):
        super().__init__((entity, index))
        self.entity = entity
        self.start_token = start_token
        self.stop_id = stop_id
        self.index = index


class ODataReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base = options.get("base", API_BASE)
        self.entities = [e.strip() for e in options.get("entities", "").split(",") if e.strip()]
        self.start_tokens = json.loads(options.get("startTokens", "{}"))
        self.transport = options.get("transport", "http")
        self.max_retries = int(options.get("maxRetries", "5"))
        self.backoff = float(options.get("backoffSeconds", "10"))
        self.timeout = float(options.get("timeoutSeconds", "60"))
        self.max_pages = int(options.get("maxPages", "0"))
        self.splits = {e: sorted(int(i) for i in ids) for e, ids in json.loads(options.get("splitIds", "{}")).items()}

    def partitions(self):
        """One partition per entity, or per id range when split ids are given for it.

        With split ids ``[a, b]`` an entity is read as three chains started at
        its first page, at ``$skiptoken=aL`` and at ``$skiptoken=bL``; each
        stops once its pages pass the next split id. Page boundaries then
        differ from a single sequential crawl, and so can page terms.
        """
        parts = []
        for e in self.entities:
            ids = self.splits.get(e, [])
            starts = [self.start_tokens.get(e)] + [f"{e}?$skiptoken={i}L" for i in ids]
            stops = ids + [None]
            parts.extend(EntityPartition(e, start, stop, k) for k, (start, stop) in enumerate(zip(starts, stops)))
        return parts

    def wait(self, attempt: int) -> None:
        """Pause before the given retry, each time twice as long."""
        time.sleep(min(self.backoff * (2 ** (attempt - 1)), 300.0))

    def read(self, partition: EntityPartition) -> Iterator[tuple]:
        transport = make_transport(self.transport, self.timeout)
        url = first_url(self.base, partition.entity, partition.start_token)
        seq = 0
        while url is not None:
            attempt = 0
            while True:
                status, body, error = transport.get(url)
                text = body.decode("utf-8", errors="replace") if body is not None else (error or "")
                page = _usable(body) if status == 200 else None
                gave_up = page is None and attempt >= self.max_retries
                yield (
                    partition.entity,
                    partition.index,
                    seq,
                    attempt,
                    url,
                    dt.datetime.now(dt.timezone.utc),
                    status,
                    text,
                    gave_up,
                )
                if page is not None or gave_up:
                    break
                attempt += 1
                self.wait(attempt)
            seq += 1
            if page is None or (self.max_pages and seq >= self.max_pages):
                return
            link = page.get("odata.nextLink")
            if link and partition.stop_id is not None:
                cursor = link.rsplit("$skiptoken=", 1)[-1].rstrip("L")
                if cursor.isdigit() and int(cursor) >= partition.stop_id:
                    return
            url = follow_url(self.base, link) if link else None


class ODataStreamReader(DataSourceStreamReader):
    """New pages of each entity; the offset is the last id read per entity, -1 before the first page.

    Each micro-batch asks the service for the newest id of every entity and reads the pages
    up to it, with the same options and id ranges as a single crawl. A page without a usable
    answer fails its task after the last retry, so a stream never moves past it. Documents that
    appear while a batch is read can come twice, in its last page and in the next batch.
    """

    def __init__(self, options: dict):
        self.crawl = ODataReader(options)
        self.crawl.max_pages = 0  # a chain cut short would leave a gap behind the offset

    def initialOffset(self) -> dict:
        tokens = {e: self.crawl.start_tokens.get(e) for e in self.crawl.entities}
        return {e: int(token.rsplit("=", 1)[-1].rstrip("L")) if token else -1 for e, token in tokens.items()}

    def latestOffset(self) -> dict:
        transport = make_transport(self.crawl.transport, self.crawl.timeout)
        return {e: self._newest(transport, e) for e in self.crawl.entities}

    def _newest(self, transport, entity: str) -> int:
        url = newest_url(self.crawl.base, entity)
        for attempt in range(self.crawl.max_retries + 1):
            if attempt:
                self.crawl.wait(attempt)
            status, body, _ = transport.get(url)
            page = _usable(body) if status == 200 else None
            if page is not None:
                return max((record["Id"] for record in page["value"]), default=-1)
        raise RuntimeError(f"no usable answer from {url}")

    def partitions(self, start: dict, end: dict) -> list[EntityPartition]:
        parts = []
        for entity, last in end.items():
            first = start.get(entity, -1)
            if last > first:
                cuts = [first, *(i for i in self.crawl.splits.get(entity, []) if first < i < last), last]
                tokens = [f"{entity}?$skiptoken={i}L" if i >= 0 else None for i in cuts]
                parts += [EntityPartition(entity, token, stop, k) for k, (token, stop) in enumerate(zip(tokens, cuts[1:]))]
        return parts

    def read(self, partition: EntityPartition) -> Iterator[tuple]:
        for row in self.crawl.read(partition):
            if row[-1]:
                raise RuntimeError(f"no usable answer from {row[4]}")
            yield row


class ODataDataSource(DataSource):
    """``spark.read.format("odata").option("entities", "DocBill,DocPlenumSession").load()``."""

    @classmethod
    def name(cls) -> str:
        return "odata"

    def schema(self) -> str:
        return PAGE_ROW_SCHEMA

    def reader(self, schema):
        return ODataReader(self.options)

    def streamReader(self, schema):
        return ODataStreamReader(self.options)


def read_listing(spark: SparkSession, entities, **options) -> DataFrame:
    """Crawl ``entities`` now; options as in ``ODataReader`` (base, transport, startTokens, ...)."""
    return _load(spark, spark.read, entities, options)


def stream_listing(spark: SparkSession, entities, **options) -> DataFrame:
    """Follow the listings of ``entities`` as a stream; options as for ``read_listing``, without ``maxPages``."""
    return _load(spark, spark.readStream, entities, options)


def _load(spark: SparkSession, reader, entities, options: dict) -> DataFrame:
    from doccorpus.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ODataDataSource)
    reader = reader.format("odata").option("entities", ",".join(entities))
    for key, value in options.items():
        reader = reader.option(key, json.dumps(value) if isinstance(value, dict) else str(value))
    return reader.load()


def to_page_archive(crawl: DataFrame, after: int = 0) -> DataFrame:
    """Rows of a stored crawl in the shape of the page archive (``odata_pages``), ready to be appended.

    Page ids follow the order in which responses arrived and start above
    ``after``, the archive's largest id so far. The column ``gave_up`` stays:
    where it is true, the entity's listing ends before its last page.
    """
    from pyspark.sql import functions as F

    from doccorpus.operators.prefix import running_sums

    numbered = running_sums(crawl, [], ["fetched_at", "entity", "split", "seq", "attempt"], [])
    return numbered.select(
        (F.col("row_index") + 1 + after).alias("page_id"),
        "request_url",
        "fetched_at",
        "http_status",
        "body",
        "gave_up",
    )


# -- remote counts and document fetches -----------------------------------------------------------


def count_url(base: str, entity: str, lo: int, hi: int) -> str:
    return f"{base}{entity}/$count?$filter=Id gt {lo} and Id le {hi}"


def entity_counts(spark: SparkSession, ranges, base: str = API_BASE, transport: str = "http") -> DataFrame:
    """Ask the count endpoint for each (entity, lo, hi); rows shaped like the entity_counts table."""
    from doccorpus.session import ship_package

    ship_package(spark)
    todo = spark.createDataFrame([(e, count_url(base, e, lo, hi)) for e, lo, hi in ranges], "entity string, request_url string")

    def ask(batches):
        client = make_transport(transport)
        for batch in batches:
            out = {"entity": [], "request_url": [], "requested_at": [], "response": []}
            for entity, url in zip(batch.column("entity").to_pylist(), batch.column("request_url").to_pylist()):
                status, body, error = client.get(url)
                out["entity"].append(entity)
                out["request_url"].append(url)
                out["requested_at"].append(dt.datetime.now(dt.timezone.utc))
                out["response"].append(body.decode("utf-8", errors="replace") if body is not None else (error or ""))
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [("entity", pa.string()), ("request_url", pa.string()), ("requested_at", pa.timestamp("us", tz="UTC")), ("response", pa.string())]
                ),
            )

    return todo.mapInArrow(ask, "entity string, request_url string, requested_at timestamp, response string")


def count_ranges(ranges: DataFrame, base: str = API_BASE, transport: str = "http") -> DataFrame:
    """``ranges`` of (source, lo, hi) with ``n``, the number of documents the service counts in each.

    The questions are asked by tasks. An answer that is no number fails its task, which Spark then repeats.
    """
    from doccorpus.session import ship_package

    ship_package(ranges.sparkSession)

    def ask(batches):
        client = make_transport(transport)
        for batch in batches:
            rows = batch.to_pylist()
            bodies = [client.get(count_url(base, r["source"], r["lo"], r["hi"]))[1] or b"" for r in rows]
            counts = [int(body.decode("utf-8-sig")) for body in bodies]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=["source", "lo", "hi", "n"])

    return ranges.select("source", "lo", "hi").mapInArrow(ask, "source string, lo long, hi long, n long")


GROUP_ROWS = 1000  # fetched documents handed on together, if they are small

_FETCH_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("file_path", pa.string()),
        ("http_status", pa.int32()),
        ("content", pa.binary()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("error", pa.string()),
    ]
)


def fetched_groups(work: Iterable[tuple[str, str]], client, group_bytes: int) -> Iterator[pa.RecordBatch]:
    """Fetch each (source, path) in turn; a group is handed on once its documents reach ``group_bytes``."""
    rows, held = [], 0
    for source, path in work:
        status, body, error = client.get(path)
        content = body if status == 200 else None
        rows.append((source, path, status, content, dt.datetime.now(dt.timezone.utc), error))
        held += len(content or b"")
        if held >= group_bytes or len(rows) >= GROUP_ROWS:
            yield _as_batch(rows)
            rows, held = [], 0
    if rows:
        yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), _FETCH_SCHEMA)], schema=_FETCH_SCHEMA)


def fetch_documents(
    work: DataFrame, transport: str = "http", concurrency: int = 4, timeout: float = 60.0, group_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Download each (source, file_path) of ``work``; ``concurrency`` partitions fetch at once.

    A task holds ``group_bytes`` of documents and one document more at most. A request that
    raises gives a row with null status and the error text; it never fails the task. Write
    the result once and read it back: every action on an unsaved fetch would download again.
    """
    from doccorpus.session import ship_package

    ship_package(work.sparkSession)

    def fetch(batches):
        client = make_transport(transport, timeout)
        paths = (pair for batch in batches for pair in zip(*(column.to_pylist() for column in batch.columns)))
        yield from fetched_groups(paths, client, group_bytes)

    return (
        work.select("source", "file_path")
        .repartition(concurrency)
        .mapInArrow(
            fetch,
            "source string, file_path string, http_status int, content binary, fetched_at timestamp, error string",
        )
    )
