"""Saved warehouse query responses: parsing, positional-row decoding, page
union and typed casting by the declared field types.

A response is JSON text: ``{"jobComplete", "totalRows", "schema": {"fields":
[{"name", "type", "mode"}]}, "rows": [{"f": [{"v": ...}]}], "pageToken"}``.
Only a query's first complete response carries the schema; later pages carry
rows only, and poll responses carry neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkforge.functions.text import campaign_id_value, strip_ws

FIELD = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("type", T.StringType()), T.StructField("mode", T.StringType())]
)
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("jobComplete", T.BooleanType()),
        T.StructField("totalRows", T.StringType()),
        T.StructField("schema", T.StructType([T.StructField("fields", T.ArrayType(FIELD))])),
        T.StructField(
            "rows",
            T.ArrayType(T.StructType([T.StructField("f", T.ArrayType(T.StructType([T.StructField("v", T.StringType())])))])),
        ),
        T.StructField("pageToken", T.StringType()),
    ]
)

INT_TYPES = ("INT64", "INTEGER")
FLOAT_TYPES = ("FLOAT64", "FLOAT", "NUMERIC", "BIGNUMERIC")
BOOL_TYPES = ("BOOL", "BOOLEAN")
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = r"^[+-]?(NaN|Infinity)$"
TRUE_TEXT = ("true", "t", "yes", "y", "1")
FALSE_TEXT = ("false", "f", "no", "n", "0")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed payload, or null when the payload is not a
    JSON object (``json_object_keys`` is null exactly then)."""
    is_object = F.json_object_keys("payload").isNotNull()
    return pages.withColumn("doc", F.when(is_object, F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})))


def unparsable(pages: DataFrame) -> DataFrame:
    """Responses whose payload is not a JSON object: quarantine them."""
    return parse_pages(pages).where(F.col("doc").isNull()).select("page_id", "query_id", "page_no", "payload")


def schema_captures(parsed: DataFrame) -> DataFrame:
    """Every response carrying a schema: ``query_id, page_no, page_id, fields``."""
    return parsed.where(F.col("doc.schema.fields").isNotNull()).select(
        "query_id", "page_no", "page_id", F.col("doc.schema.fields").alias("fields")
    )


def first_fields(captures: DataFrame) -> DataFrame:
    """Per query, the field list of its first schema capture (page order,
    then capture id)."""
    return captures.groupBy("query_id").agg(
        F.min_by(F.col("fields"), F.struct("page_no", "page_id")).alias("fields")
    )


def query_fields(parsed: DataFrame) -> DataFrame:
    """Per query, the field list of its first response carrying a schema."""
    return first_fields(schema_captures(parsed))


def page_rows(parsed: DataFrame) -> DataFrame:
    """One row per positional row of each response: ``row_in_page`` and the
    cell texts (null for a null value)."""
    return parsed.select(
        "page_id", "query_id", "page_no",
        F.posexplode(F.col("doc.rows")).alias("row_in_page", "r"),
    ).select(
        "page_id", "query_id", "page_no",
        F.col("row_in_page").cast("int"),
        F.coalesce(F.transform(F.col("r.f"), lambda c: c["v"]), F.array().cast("array<string>")).alias("cells"),
    )


def page_union(pages: DataFrame) -> DataFrame:
    """Rows of every captured response, duplicates kept."""
    return page_rows(parse_pages(pages)).select(
        "page_id", "query_id", "page_no", "row_in_page",
        F.size("cells").cast("int").alias("n_cells"), "cells",
    )


def decode_with_fields(parsed: DataFrame, fields: DataFrame,
                       names: tuple[str, ...] = ("account_id", "campaign_id"),
                       output: tuple[str, ...] = ("account_id", "campaign_id_raw")) -> DataFrame:
    """Decode parsed responses of the queries whose field names (from the
    ``fields`` table) are exactly ``names``."""
    wanted = fields.where(
        F.transform("fields", lambda f: f["name"]) == F.array(*[F.lit(n) for n in names])
    ).select("query_id")
    rows = page_rows(parsed.join(wanted, "query_id", "left_semi"))
    return rows.select(
        "page_id", "query_id", "page_no", "row_in_page",
        *[F.get("cells", i).alias(out) for i, out in enumerate(output)],
    )


def decode_result_pages(pages: DataFrame, names: tuple[str, ...] = ("account_id", "campaign_id"),
                        output: tuple[str, ...] = ("account_id", "campaign_id_raw")) -> DataFrame:
    """Named columns from the responses of queries whose field names are
    exactly ``names``: short rows padded with null, extra cells ignored."""
    parsed = parse_pages(pages)
    return decode_with_fields(parsed, query_fields(parsed), names, output)


def distinct_responses(pages: DataFrame) -> DataFrame:
    """One capture of each response: the smallest page id per query and page number."""
    first = Window.partitionBy("query_id", "page_no").orderBy("page_id")
    return pages.withColumn("_k", F.row_number().over(first)).where(F.col("_k") == 1).drop("_k")


def response_totals(pages: DataFrame, names: tuple[str, ...] = ("account_id", "campaign_id")) -> DataFrame:
    """Rows declared and received for each query whose first schema names
    exactly the fields ``names``; ``complete`` when both agree."""
    parsed = parse_pages(distinct_responses(pages))
    header = F.when(F.col("doc.schema.fields").isNotNull(), F.struct("page_no", "doc.schema.fields", "doc.totalRows"))
    totals = parsed.select("query_id", "page_no", header.alias("h"), F.greatest(F.size("doc.rows"), F.lit(0)).alias("n")).groupBy("query_id").agg(
        F.min_by("h", F.when(F.col("h").isNotNull(), F.col("page_no"))).alias("h"), F.sum("n").alias("received_rows")
    )
    declared = F.col("h.totalRows").try_cast("bigint")
    return totals.where(F.transform("h.fields", lambda f: f["name"]) == F.array(*[F.lit(n) for n in names])).select(
        "query_id", declared.alias("declared_rows"), "received_rows", F.coalesce(declared == F.col("received_rows"), F.lit(False)).alias("complete")
    )


def audience_from_responses(pages: DataFrame, totals: DataFrame) -> DataFrame:
    """The cleaned audience of each complete query in ``totals`` (see
    :func:`response_totals`): distinct pairs with a valid campaign id."""
    complete = totals.where("complete").select("query_id")
    rows = page_rows(parse_pages(distinct_responses(pages.join(complete, "query_id", "left_semi"))))
    pairs = rows.select("query_id", F.get("cells", 0).alias("account_id"), F.get("cells", 1).alias("campaign_id_raw")).distinct()
    return pairs.select("query_id", "account_id", campaign_id_value("campaign_id_raw").alias("campaign_id")).where("campaign_id is not null")


def _numbered_rows(pages: DataFrame) -> DataFrame:
    """Rows of distinct responses (smallest page id per query and page number)
    of queries with a schema, numbered from 0 in page order, with the fields."""
    parsed = parse_pages(distinct_responses(pages))
    fields = query_fields(parsed)
    counted = parsed.join(fields, "query_id").select(
        "query_id", "page_no", "page_id", "fields", F.coalesce(F.size("doc.rows"), F.lit(0)).alias("n"), "doc",
    ).where(F.col("n") > 0)
    before = Window.partitionBy("query_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offset = counted.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return page_rows(offset).join(offset.select("page_id", "offset", "fields"), "page_id").select(
        "query_id",
        (F.col("offset") + F.col("row_in_page")).cast("bigint").alias("row_no"),
        "fields",
        "cells",
    )


def to_long(value) -> F.Column:
    return campaign_id_value(value)


def to_double(value) -> F.Column:
    t = strip_ws(value)
    return F.when(t.rlike(_NUMBER) | t.rlike(_SPECIAL), t.try_cast("double"))


def to_bool(value) -> F.Column:
    t = F.lower(strip_ws(value))
    return F.when(t.isin(*TRUE_TEXT), F.lit(True)).when(t.isin(*FALSE_TEXT), F.lit(False))


def load_source_extract(pages: DataFrame) -> DataFrame:
    """One typed cell per decoded row and field: raw text plus its value as
    long, double or boolean according to the declared field type."""
    rows = _numbered_rows(pages)
    cells = rows.select(
        "query_id", "row_no", "cells", F.posexplode("fields").alias("field_no", "fd")
    ).select(
        "query_id", "row_no",
        F.col("field_no").cast("int"),
        F.col("fd.name").alias("field_name"),
        F.coalesce(F.col("fd.type"), F.lit("STRING")).alias("field_type"),
        F.get("cells", F.col("field_no")).alias("value"),
    )
    ty = F.upper(F.col("field_type"))
    return cells.select(
        "*",
        F.when(ty.isin(*INT_TYPES), to_long("value")).alias("value_long"),
        F.when(ty.isin(*FLOAT_TYPES), to_double("value")).alias("value_double"),
        F.when(ty.isin(*BOOL_TYPES), to_bool("value")).alias("value_bool"),
    )


# Field list of the seven-field typed extract.
TYPED_EXTRACT_FIELDS = [
    ("account_id", "STRING"), ("campaign_id", "INT64"), ("limit_amount", "NUMERIC"),
    ("score", "FLOAT64"), ("eligible", "BOOL"), ("due_date", "DATE"), ("segment", None),
]


def cast_by_declared_type(value, declared: str | None) -> F.Column:
    """One text value as its declared warehouse type: INT64/INTEGER to bigint,
    FLOAT64/FLOAT/NUMERIC/BIGNUMERIC to double (decimals lose precision),
    BOOL/BOOLEAN to boolean; bad values become null. DATE and every other or
    missing type stay text."""
    ty = (declared or "STRING").upper()
    if ty in INT_TYPES:
        return to_long(value)
    if ty in FLOAT_TYPES:
        return to_double(value)
    if ty in BOOL_TYPES:
        return to_bool(value)
    return value if isinstance(value, F.Column) else F.col(value)


def cast_fields(df: DataFrame, fields) -> DataFrame:
    """Cast the text columns of ``df`` named in ``fields`` (``(name, type)``
    pairs) by their declared types, in one projection."""
    return df.select(*[cast_by_declared_type(name, ty).alias(name) for name, ty in fields])


def schema_cast(pages: DataFrame, fields=TYPED_EXTRACT_FIELDS) -> DataFrame:
    """Typed columns for queries whose field list is exactly ``fields``
    (name and declared type, ``None`` for a field without a type)."""
    rows = _numbered_rows(pages)
    want = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(t).cast("string").alias("t")) for n, t in fields])
    got = F.transform("fields", lambda f: F.struct(f["name"].alias("n"), f["type"].alias("t")))
    matching = rows.where(got == want)
    return matching.select(
        "query_id", "row_no",
        *[cast_by_declared_type(F.get("cells", i), ty).alias(name) for i, (name, ty) in enumerate(fields)],
    )
