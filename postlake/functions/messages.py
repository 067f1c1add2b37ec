"""Encoding and strict decoding of keyed JSON post messages.

A message's key is the UTF-8 keyword (``default`` when the record has none) and
its value the UTF-8 JSON object of the five post-record fields, written without
ASCII escaping and with nulls kept.

Decoding never fails a job.  Each message gets a status, the first that
applies:

* ``empty``        value is null, zero bytes or only ASCII whitespace;
* ``bad_utf8``     value is not valid UTF-8;
* ``bad_json``     value is not exactly one strict JSON value (double quotes
                   only, nothing but whitespace after it);
* ``not_a_record`` the value is not an object, or is an empty object;
* ``bad_type``     ``id`` is present, non-null and not a 64-bit integer, or a
                   text field is present, non-null and not a string;
* ``ok``           otherwise; only then are the record fields filled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.schemas import POST_RECORD

RECORD_FIELDS = [f.name for f in POST_RECORD.fields]
TEXT_FIELDS = ["username", "text", "date", "keyword"]
DEFAULT_KEY = "default"

STATUS_OK = "ok"
STATUSES = ["empty", "bad_utf8", "bad_json", "not_a_record", "bad_type", STATUS_OK]

_WS = " \t\n\x0b\f\r"


def message_key(keyword: str | Column = "keyword") -> Column:
    kw = F.col(keyword) if isinstance(keyword, str) else keyword
    return F.coalesce(kw, F.lit(DEFAULT_KEY)).cast("binary")


def message_value(*fields: str) -> Column:
    """UTF-8 JSON of the record fields; nulls written, non-ASCII unescaped."""
    names = list(fields) or RECORD_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def decoded_columns(raw: Column, s: Column, v: Column) -> dict[str, Column]:
    """Status and typed record fields of a message value, as column expressions.

    ``raw`` is the value bytes, ``s`` the same bytes read as a string and ``v``
    its VARIANT parse (``try_parse_json(s)``).  Callers materialise ``s`` and
    ``v`` in a projection first, so the JSON is parsed once per message; a
    second, cheap check rejects trailing content after the first JSON value.
    """
    shape = F.schema_of_variant(v)
    ftype = {n: F.schema_of_variant(F.variant_get(v, f"$.{n}", "variant")) for n in RECORD_FIELDS}
    id_ok = ftype["id"].isNull() | ftype["id"].isin("TINYINT", "SMALLINT", "INT", "BIGINT", "VOID")
    text_ok = F.lit(True)
    for n in TEXT_FIELDS:
        text_ok = text_ok & (ftype[n].isNull() | ftype[n].isin("STRING", "VOID"))
    # Followed by its own digest in a list, a lone value leaves the digest in second place.
    listed = F.try_parse_json(F.concat(F.lit("["), s, F.lit(',"'), F.md5(raw), F.lit('"]')))
    single_value = F.try_variant_get(listed, "$[1]", "string") == F.md5(raw)
    status = (
        F.when(raw.isNull() | (F.length(raw) == 0), "empty")
        .when(~F.is_valid_utf8(s), "bad_utf8")
        .when(F.btrim(s, F.lit(_WS)) == "", "empty")
        .when(v.isNull() | ~F.coalesce(single_value, F.lit(False)), "bad_json")
        .when(~shape.startswith("OBJECT<") | (shape == "OBJECT<>"), "not_a_record")
        .when(~(id_ok & text_ok), "bad_type")
        .otherwise(STATUS_OK)
    )
    return {"status": status}


def record_fields(v: Column, is_ok: Column) -> dict[str, Column]:
    """Typed record fields of a parsed value, null unless the message is usable."""
    cols = {"id": F.when(is_ok, F.try_variant_get(v, "$.id", "bigint"))}
    for n in TEXT_FIELDS:
        cols[n] = F.when(is_ok, F.try_variant_get(v, f"$.{n}", "string"))
    return cols
