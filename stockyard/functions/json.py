"""Strict decoding of JSON text columns.

``from_json`` is lenient (it accepts a lone object for an array, turns numbers
into strings and returns null for bad text).  The catalog and the sign-up
webhook need the stricter rules of a typed decoder, so text is parsed to
VARIANT and every present field's JSON type is checked natively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPEC_TYPE = "array<struct<name:string,value:string>>"


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, however often it is read or filtered on.

    Spark copies the expression of a plain column into filters above it, which
    would parse the same text again and again; it doesn't look into an explode.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_json_value(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add the one JSON value that a text column holds, as VARIANT; null where the text is anything else.

    The parser stops after the first value, so the text is read as the first
    element of an array whose second one must be the end mark, a digest of the
    text that it cannot contain.  Of a repeated key the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = f"sha2({column}, 256)"
    listed = once(df, "_listed", F.expr(
        f"try_variant_get(try_parse_json(concat('[', {column}, ',\"', {mark}, '\"]')), '$', 'array<variant>')"))
    return once(listed, name, F.expr(
        f"CASE WHEN size(_listed) = 2 AND try_variant_get(_listed[1], '$', 'string') = {mark} "
        "THEN _listed[0] END")).drop("_listed")


def _kind(expr: str) -> str:
    return f"schema_of_variant({expr})"


def specs_struct(col: str, parsed: str) -> Column:
    """struct(valid boolean, specs array<struct<name, value>>) of a specs text column.

    ``parsed`` names the column that ``with_json_value`` adds for it.

    Null text gives ([] , valid).  Otherwise the text must be one JSON array
    whose elements are objects or null; in an object the keys ``spec_name``
    and ``spec_value`` (matched ignoring case, other keys ignored) must hold a
    string or null.  A missing or null value becomes ''; a null element
    becomes ('', '').  Anything else is invalid with null specs.
    """
    elems = f"try_variant_get({parsed}, '$', 'array<variant>')"
    # Each element's fields whose lower-cased key is the wanted name.
    def field(e: str, name: str) -> str:
        return (f"map_values(map_filter(try_variant_get({e}, '$', 'map<string,variant>'), "
                f"(k, x) -> lower(k) = '{name}'))")

    def elem_ok(e: str) -> str:
        def vals_ok(name: str) -> str:
            return (f"forall({field(e, name)}, x -> {_kind('x')} IN ('STRING', 'VOID'))")
        return (f"({_kind(e)} = 'VOID' OR ({_kind(e)} LIKE 'OBJECT%' AND "
                f"{vals_ok('spec_name')} AND {vals_ok('spec_value')}))")

    def value(e: str, name: str) -> str:
        return (f"coalesce(try_element_at(filter(transform({field(e, name)}, "
                f"x -> try_variant_get(x, '$', 'string')), s -> s IS NOT NULL), -1), '')")

    valid = (f"CASE WHEN {col} IS NULL THEN true "
             f"WHEN {elems} IS NULL THEN false "
             f"ELSE forall({elems}, e -> {elem_ok('e')}) END")
    specs = (f"CASE WHEN {col} IS NULL THEN cast(array() AS {SPEC_TYPE}) "
             f"WHEN {valid} THEN transform({elems}, e -> named_struct("
             f"'name', {value('e', 'spec_name')}, 'value', {value('e', 'spec_value')})) END")
    return F.expr(f"named_struct('valid', {valid}, 'specs', {specs})")


# Sign-up envelope: which JSON kind each present field must have.
_STRING = ("STRING",)
_INTEGER = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is(path_expr: str, kinds: tuple[str, ...]) -> str:
    k = _kind(path_expr)
    allowed = ", ".join(f"'{x}'" for x in kinds + ("VOID",))
    return f"({path_expr} IS NULL OR {k} IN ({allowed}))"


def _is_object(path_expr: str) -> str:
    return f"({path_expr} IS NULL OR {_kind(path_expr)} = 'VOID' OR {_kind(path_expr)} LIKE 'OBJECT%')"


def _is_array(path_expr: str) -> str:
    return f"({path_expr} IS NULL OR {_kind(path_expr)} = 'VOID' OR {_kind(path_expr)} LIKE 'ARRAY%')"


def signup_envelope(parsed: str) -> Column:
    """Decode a sign-up webhook body into a typed struct, or null if it does not decode.

    ``parsed`` names the column that ``with_json_value`` adds for the body.

    The body must be one JSON object; present fields must have the envelope's
    JSON types (null allowed anywhere); unknown keys are ignored.
    """
    v = parsed

    def g(path: str) -> str:
        return f"try_variant_get({v}, '{path}', 'variant')"

    def email_ok(e: str) -> str:
        def sub(path: str) -> str:
            return f"try_variant_get({e}, '{path}', 'variant')"
        return (f"({_kind(e)} = 'VOID' OR ({_kind(e)} LIKE 'OBJECT%' AND "
                f"{_is(sub('$.id'), _STRING)} AND {_is(sub('$.email_address'), _STRING)} AND "
                f"{_is_object(sub('$.verification'))} AND "
                f"{_is(sub('$.verification.status'), _STRING)} AND "
                f"{_is(sub('$.verification.strategy'), _STRING)}))")

    emails = f"try_variant_get({v}, '$.data.email_addresses', 'array<variant>')"
    checks = [
        f"{v} IS NOT NULL", f"{_kind(v)} LIKE 'OBJECT%'",
        _is(g("$.type"), _STRING), _is(g("$.object"), _STRING),
        _is(g("$.instance_id"), _STRING), _is(g("$.timestamp"), _INTEGER),
        _is_object(g("$.data")),
        *[_is(g(f"$.data.{f}"), _STRING)
          for f in ("id", "first_name", "last_name", "image_url", "external_id")],
        _is(g("$.data.created_at"), _INTEGER), _is(g("$.data.updated_at"), _INTEGER),
        _is_array(g("$.data.email_addresses")),
        f"coalesce(forall({emails}, e -> {email_ok('e')}), true)",
    ]
    ok = " AND ".join(f"coalesce({c}, false)" for c in checks)
    email_t = "array<struct<id:string,email_address:string,verification:struct<status:string,strategy:string>>>"
    decoded = (
        "named_struct("
        f"'type', try_variant_get({v}, '$.type', 'string'), "
        f"'object', try_variant_get({v}, '$.object', 'string'), "
        f"'timestamp', try_variant_get({v}, '$.timestamp', 'bigint'), "
        f"'instance_id', try_variant_get({v}, '$.instance_id', 'string'), "
        "'data', named_struct("
        f"'id', try_variant_get({v}, '$.data.id', 'string'), "
        f"'first_name', try_variant_get({v}, '$.data.first_name', 'string'), "
        f"'last_name', try_variant_get({v}, '$.data.last_name', 'string'), "
        f"'image_url', try_variant_get({v}, '$.data.image_url', 'string'), "
        f"'external_id', try_variant_get({v}, '$.data.external_id', 'string'), "
        f"'created_at', try_variant_get({v}, '$.data.created_at', 'bigint'), "
        f"'updated_at', try_variant_get({v}, '$.data.updated_at', 'bigint'), "
        f"'email_addresses', transform({emails}, e -> CASE WHEN {_kind('e')} = 'VOID' THEN NULL "
        "ELSE named_struct("
        "'id', try_variant_get(e, '$.id', 'string'), "
        "'email_address', try_variant_get(e, '$.email_address', 'string'), "
        "'verification', named_struct("
        "'status', try_variant_get(e, '$.verification.status', 'string'), "
        "'strategy', try_variant_get(e, '$.verification.strategy', 'string'))) END)"
        "))")
    return F.expr(f"CASE WHEN {ok} THEN {decoded} END").cast(
        "struct<type:string,object:string,timestamp:bigint,instance_id:string,"
        "data:struct<id:string,first_name:string,last_name:string,image_url:string,"
        f"external_id:string,created_at:bigint,updated_at:bigint,email_addresses:{email_t}>>")
