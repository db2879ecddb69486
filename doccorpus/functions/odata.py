"""OData page envelopes as Spark column expressions.

An archived listing response is a JSON object ``{"odata.metadata": ".../$metadata#Entity",
"value": [records], "odata.nextLink": "Entity?$skiptoken=NL"}``; the last page
of a chain has no next link. Bodies are parsed once with a declared schema, so
bad responses (HTML error pages, empty or cut-off bodies, error objects) come
out with a null ``value`` and are flagged rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from doccorpus.config import API_BASE
from doccorpus.functions.paths import after_first

META_KEY = "odata.metadata"
NEXT_KEY = "odata.nextLink"

# Fields of a document listing record, across the three document entities.
LISTING_RECORD = StructType(
    [
        StructField("Id", LongType()),
        StructField("BillId", LongType()),
        StructField("PlenumSessionId", LongType()),
        StructField("CommitteeSessionId", LongType()),
        StructField("GroupTypeId", IntegerType()),
        StructField("GroupTypeDesc", StringType()),
        StructField("FormatId", IntegerType()),
        StructField("FormatDesc", StringType()),
        StructField("FilePath", StringType()),
        StructField("LastUpdated", StringType()),
        StructField("IsDeleted", BooleanType()),
    ]
)

PLENUM_SESSION_RECORD = StructType(
    [
        StructField("Id", LongType()),
        StructField("Number", IntegerType()),
        StructField("TermNo", IntegerType()),
        StructField("Name", StringType()),
        StructField("StartDate", StringType()),
        StructField("FinishDate", StringType()),
        StructField("IsSpecialMeeting", BooleanType()),
        StructField("LastUpdated", StringType()),
    ]
)

COMMITTEE_RECORD = StructType(
    [
        StructField("Id", LongType()),
        StructField("Name", StringType()),
        StructField("CategoryId", IntegerType()),
        StructField("CategoryDesc", StringType()),
        StructField("TermNo", IntegerType()),
        StructField("TypeId", IntegerType()),
        StructField("TypeDesc", StringType()),
        StructField("Email", StringType()),
        StructField("StartDate", StringType()),
        StructField("FinishDate", StringType()),
        StructField("ParentCommitteeId", LongType()),
        StructField("IsCurrent", BooleanType()),
        StructField("LastUpdated", StringType()),
    ]
)

# Only the Id of a metadata record, for audits that must not depend on its other fields.
ID_RECORD = StructType([StructField("Id", LongType())])

# Id and path of a listing record, for reports that look at nothing else.
ID_PATH_RECORD = StructType([StructField("Id", LongType()), StructField("FilePath", StringType())])


# A listing record with all fields that it has, whatever their names and types.
WHOLE_RECORD = VariantType()


def record_path(record: Column) -> Column:
    """The path of a ``WHOLE_RECORD``."""
    return F.try_variant_get(record, "$.FilePath", "string")


def whole_record(record: Column) -> Column:
    """Id and path of a ``WHOLE_RECORD``, and ``content``: its fields as JSON, sorted by name and without nulls.

    Records are equal exactly if their contents are: 7 and "7" differ, a missing field and a null do not.
    """
    filled = F.map_filter(F.try_variant_get(record, "$", "map<string,variant>"), lambda _, value: ~F.is_variant_null(value))
    # Inside the list the text is made once; only the few with nulls are made again without them.
    content = F.transform(
        F.array(F.to_json(record)),
        lambda text: F.when(F.contains(text, F.lit(":null")), F.coalesce(F.to_json(filled), text)).otherwise(text),
    )
    return F.struct(
        F.try_variant_get(record, "$.Id", "long").alias("Id"),
        record_path(record).alias("FilePath"),
        F.get(content, 0).alias("content"),
    )


def page_schema(record: DataType = LISTING_RECORD) -> StructType:
    """Schema of a page envelope holding records of type ``record``."""
    return StructType(
        [
            StructField(META_KEY, StringType()),
            StructField("value", ArrayType(record)),
            StructField(NEXT_KEY, StringType()),
        ]
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_page(body: Column | str, record: DataType = LISTING_RECORD) -> Column:
    """Parse a body into the page envelope; a bad body gives null."""
    return _only_value(body, page_schema(record))


def is_json_object(body: Column | str) -> Column:
    """True when the body is a complete JSON object (white space around it allowed)."""
    return _only_value(body, MapType(StringType(), StringType())).isNotNull()


def _only_value(body: Column | str, kind: DataType) -> Column:
    """The body as one JSON value of type ``kind``; null if it is anything else.

    Spark's parser stops after the first value, and takes single quotes and NaN unless
    told otherwise. The body is read as the only element of a list that more text
    follows: whatever stands behind the value then breaks the whole, and a body that is
    cut short never reaches the end. The filter keeps the parse in one place, so it runs
    once.
    """
    whole = StructType([StructField("pages", ArrayType(kind)), StructField("end", IntegerType())])
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit('{"pages":['), _col(body), F.lit('],"end":1}')), whole, options)
    complete = F.filter(F.array(parsed), lambda p: (F.size(p["pages"]) == 1) & (p["end"] == 1))
    return F.get(F.get(complete, F.lit(0))["pages"], F.lit(0))


def entity_of_metadata(meta: Column | str) -> Column:
    """Entity named by ``odata.metadata``: the text after ``$metadata#``."""
    return after_first(meta, "$metadata#")


def entity_of_url(url: Column | str) -> Column:
    """Entity of a request URL: the text between ``Info.svc/`` and the next ``?``."""
    return F.substring_index(after_first(url, "Info.svc/"), "?", 1)


def skiptoken(text: Column | str) -> Column:
    """The integer N of ``$skiptoken=NL`` in a URL or next link; null when absent."""
    digits = F.regexp_extract(_col(text), r"\$skiptoken=([0-9]+)L", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def page_name(next_link: Column | str) -> Column:
    """Archive file name of a page: its next link with ``?$skiptoken=`` replaced by ``_``,
    or ``last_json`` for the last page of a chain."""
    return F.coalesce(F.replace(_col(next_link), F.lit("?$skiptoken="), F.lit("_")), F.lit("last_json"))


def next_url(next_link: Column | str, api_base: str = API_BASE) -> Column:
    """Request URL of the page a next link points to; null without a next link.

    ``DocBill?$skiptoken=3L`` gives ``{api_base}DocBill?$format=json&$skiptoken=3L``.
    """
    link = _col(next_link)
    return F.when(
        link.isNotNull(),
        F.concat(
            F.lit(api_base),
            F.substring_index(link, "?", 1),
            F.lit("?$format=json&$"),
            F.coalesce(after_first(link, "?$"), F.lit("")),
        ),
    )
