"""Load notifications: base64 of a UTF-8 JSON object ``{table_name, status, rows_loaded}``.

Decoding is strict and never raises: text that is not standard base64, bytes
that are not UTF-8 and text that is not exactly one JSON value are each
classified ``IGNORED`` with the reason, instead of failing the batch.
Everything runs as built-in expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64: groups of four from A-Z a-z 0-9 + /, with '=' padding only at the end.
BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def encode_notice(table_name: Column, status: Column, rows_loaded: Column) -> tuple[Column, Column]:
    """``(payload, data)``: the JSON text and its base64."""
    payload = F.to_json(
        F.struct(table_name.alias("table_name"), status.alias("status"), rows_loaded.cast("long").alias("rows_loaded"))
    )
    # Spark's base64 breaks lines every 76 characters; notices carry one line.
    return payload, F.regexp_replace(F.base64(F.encode(payload, "UTF-8")), r"[\r\n]", "")


def _typed_field(parsed: Column, path: str, type_name: str, cast: str) -> Column:
    """A field of the parsed value, only when it has the given JSON type."""
    v = F.try_variant_get(parsed, path, "variant")
    return F.when(F.schema_of_variant(v) == F.lit(type_name), F.try_variant_get(parsed, path, cast))


def decode_notice(data) -> Column:
    """Struct ``(status, reason, table_name, load_status, rows_loaded)`` of one notice.

    ``rows_loaded`` is kept only when it is a JSON integer that fits a long;
    the text fields only when they are JSON strings.
    """
    data = F.col(data) if isinstance(data, str) else data
    is_b64 = data.rlike(BASE64_PATTERN)
    text = F.when(is_b64, F.unbase64(data).cast("string"))
    is_utf8 = F.is_valid_utf8(text)
    parsed = F.when(is_utf8, F.try_parse_json(text))
    # try_parse_json stops after the first value.  Trailing text can close an
    # array or an object around the value early, but never both.
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == F.lit(1)
    single = in_array & in_object
    is_json = parsed.isNotNull() & F.coalesce(single, F.lit(False))
    reason = F.when(~is_b64, F.lit("base64")).when(~is_utf8, F.lit("utf8")).when(~is_json, F.lit("json"))
    ok = reason.isNull()
    return F.struct(
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("IGNORED")).alias("status"),
        reason.alias("reason"),
        F.when(ok, _typed_field(parsed, "$.table_name", "STRING", "string")).alias("table_name"),
        F.when(ok, _typed_field(parsed, "$.status", "STRING", "string")).alias("load_status"),
        F.when(ok, _typed_field(parsed, "$.rows_loaded", "BIGINT", "bigint")).alias("rows_loaded"),
    )
