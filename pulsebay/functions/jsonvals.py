"""JSON message bodies as variants: strict decoding, key presence and JSON types.

Spark's ``try_parse_json`` accepts a value followed by trailing text. A message body
counts as JSON only when nothing but white space follows the first value, so bodies
are parsed inside the wrapper ``[body]``: trailing text then fails the parse unless
it starts with a comma (a second element shows it) or closes the array early. Only
bodies containing ``]`` can close it early; for those a second wrapper
``{"v": body}`` must parse too, which fails on such text. Together they accept
exactly one JSON value, and most bodies are parsed once.

``with_json`` adds the decoded value as a column, parsed once per row; the column
forms ``json_value`` and ``json_object`` are for small inputs and tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Type names that schema_of_variant gives JSON numbers.
NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Text whose first non-blank character opens a JSON object.
OBJECT_START = r"^[ \t\r\n]*\{"


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n]")))


def _exact(text: Column, wrapped: Column) -> Column:
    one = wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    closes_early = F.instr(text, "]") > 0
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("\n}"))).isNotNull()
    return one & F.when(closes_early, in_object).otherwise(F.lit(True))


def with_json(df: DataFrame, text: str, out: str, objects_only: bool = True) -> DataFrame:
    """Add column ``out``: the variant of column ``text`` when it is exactly one JSON
    value (one object when ``objects_only``), else NULL. The wrapper is parsed once
    into a helper column, and the check and the extraction read it."""
    helper = f"{out}__wrapped"
    t = F.col(text)
    staged = df.withColumn(helper, _wrapped(t))
    ok = _exact(t, F.col(helper))
    if objects_only:
        ok = ok & t.rlike(OBJECT_START)
    value = F.when(ok, F.try_variant_get(F.col(helper), "$[0]", "variant"))
    return staged.withColumn(out, value).drop(helper)


def json_value(text: Column) -> Column:
    """Column form of ``with_json(..., objects_only=False)``."""
    wrapped = _wrapped(text)
    return F.when(_exact(text, wrapped), F.try_variant_get(wrapped, "$[0]", "variant"))


def json_object(text: Column) -> Column:
    """Column form of ``with_json``: the variant of ``text`` when it is exactly one
    JSON object, else NULL."""
    wrapped = _wrapped(text)
    ok = _exact(text, wrapped) & text.rlike(OBJECT_START)
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """JSON type name of a variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, or VOID for an explicit null; NULL when the variant is NULL."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_number_type(type_name: Column) -> Column:
    return F.coalesce(type_name.rlike(NUMBER_TYPE_PATTERN), F.lit(False))


def path_of(key: str) -> str:
    """Variant path of a key; dots separate nested keys."""
    return "$" + "".join("." + k if k.isidentifier() else "['" + k.replace("'", "\\'") + "']"
                         for k in key.split("."))


def member(obj: Column, key: str) -> Column:
    """Member ``key`` of a JSON object as a variant: SQL NULL when absent, a variant
    null when present with JSON null."""
    return F.try_variant_get(obj, path_of(key), "variant")


def has_key(obj: Column, key: str) -> Column:
    """Whether the object has ``key``; an explicit null counts as present."""
    return member(obj, key).isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    return is_number_type(json_type(v))


def string_member(obj: Column, key: str) -> Column:
    """Member ``key`` when it is a JSON string, else NULL (numbers are not turned into text)."""
    m = member(obj, key)
    return F.when(is_string(m), F.try_variant_get(m, "$", "string"))


def number_member(obj: Column, key: str, to: str = "double") -> Column:
    """Member ``key`` as ``to`` when it is a JSON number, else NULL."""
    m = member(obj, key)
    return F.when(is_number(m), F.try_variant_get(m, "$", to))


def is_falsy(v: Column) -> Column:
    """JSON values that count as false: null, false, 0, "", [] and {}."""
    t = json_type(v)
    text = F.to_json(v)
    return ((t == F.lit("VOID"))
            | ((t == F.lit("BOOLEAN")) & (text == F.lit("false")))
            | (is_number_type(t) & (F.try_variant_get(v, "$", "double") == F.lit(0.0)))
            | text.isin('""', "[]", "{}"))


class Fields:
    """Members of a JSON object column extracted once each, with their JSON types.

    ``add`` appends one column per member and one per member type, in two
    projections; every accessor then reads those columns, so checks and values
    that use the same member do not extract it again."""

    def __init__(self, source: str, keys, tag: str):
        self.source = source
        self.keys = tuple(dict.fromkeys(keys))
        self.tag = tag

    def name(self, kind: str, key: str) -> str:
        """Column name of a member (``kind`` "m") or of its JSON type ("t")."""
        return f"_{self.tag}_{kind}_{key.replace('.', '__')}"

    def add(self, df: DataFrame) -> DataFrame:
        src = F.col(self.source)
        df = df.select("*", *[member(src, k).alias(self.name("m", k)) for k in self.keys])
        return df.select("*", *[json_type(F.col(self.name("m", k))).alias(self.name("t", k))
                                for k in self.keys])

    def m(self, key: str) -> Column:
        return F.col(self.name("m", key))

    def t(self, key: str) -> Column:
        return F.col(self.name("t", key))

    def has(self, key: str) -> Column:
        return self.m(key).isNotNull()

    def is_string(self, key: str) -> Column:
        return F.coalesce(self.t(key) == F.lit("STRING"), F.lit(False))

    def is_number(self, key: str) -> Column:
        return is_number_type(self.t(key))

    def is_object(self, key: str) -> Column:
        return F.coalesce(self.t(key).startswith("OBJECT"), F.lit(False))

    def is_null(self, key: str) -> Column:
        return F.coalesce(self.t(key) == F.lit("VOID"), F.lit(False))

    def string(self, key: str) -> Column:
        return F.when(self.is_string(key), F.try_variant_get(self.m(key), "$", "string"))

    def text(self, key: str) -> Column:
        """The member as text whatever its JSON scalar type (numbers become text)."""
        return F.try_variant_get(self.m(key), "$", "string")

    def number(self, key: str, to: str = "double") -> Column:
        return F.when(self.is_number(key), F.try_variant_get(self.m(key), "$", to))

    def cast(self, key: str, to: str) -> Column:
        return F.try_variant_get(self.m(key), "$", to)
