"""JSON-schema rules as column checks.

A schema document is compiled once into checks over extracted members, so rules can be kept as
data and applied to any JSON column without a Python function per row. A document may say
``type`` (or ``bsonType``; one name or a list), ``enum``, ``required`` and ``properties``, nested to any
depth. Other keywords are refused rather than ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebay.functions.jsonvals import Fields, is_number_type, with_json

# Patterns of the variant types that each type name of a schema stands for.
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))"
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
TYPE_PATTERNS = {
    "string": "^STRING", "object": "^OBJECT", "array": "^ARRAY", "boolean": "^BOOLEAN", "bool": "^BOOLEAN",
    "null": "^VOID", "integer": _INTEGER, "number": _NUMBER,
    # Stores that tell number widths apart take any JSON number for a double.
    "double": _NUMBER, "decimal": _NUMBER, "int": _INTEGER, "long": _INTEGER,
}
KEYWORDS = {"type", "bsonType", "enum", "required", "properties", "title", "description"}

Check = tuple[Column, str]


def _types(schema: Mapping[str, Any]) -> tuple[str, ...]:
    names = schema.get("type", schema.get("bsonType", ()))
    names = (names,) if isinstance(names, str) else tuple(names)
    unknown = set(names) - set(TYPE_PATTERNS)
    if unknown:
        raise ValueError(f"unknown types in schema: {sorted(unknown)}")
    return names


def members(schema: Mapping[str, Any], path: str = "") -> list[str]:
    """Dotted paths of all members that a schema has rules for."""
    unknown = set(schema) - KEYWORDS
    if unknown:
        raise ValueError(f"unsupported keywords in schema: {sorted(unknown)}")
    names = dict.fromkeys([*schema.get("required", ()), *schema.get("properties", {})])
    found = []
    for name in names:
        found += [path + name, *members(schema.get("properties", {}).get(name, {}), f"{path}{name}.")]
    return found


def _allowed(f: Fields, key: str, values: Sequence[Any], text: Mapping[str, Column]) -> Column:
    """Whether a member equals one of the values; null if none of them has its type."""
    strings = [v for v in values if isinstance(v, str)]
    numbers = [float(v) for v in values if isinstance(v, (int, float)) and not isinstance(v, bool)]
    others = ["null" if v is None else str(v).lower() for v in values if v is None or isinstance(v, bool)]
    if len(strings) + len(numbers) + len(others) < len(values):
        raise ValueError(f"values of {key} must be text, numbers, true, false or null")
    literal = F.to_json(f.m(key)).isin(others) if others else F.lit(False)
    return (F.when(f.is_string(key), text.get(key, f.string(key)).isin(strings) if strings else F.lit(False))
            .when(is_number_type(f.t(key)), f.number(key).isin(numbers) if numbers else F.lit(False))
            .otherwise(literal))


def checks(schema: Mapping[str, Any], f: Fields, text: Mapping[str, Column] | None = None, path: str = "") -> list[Check]:
    """Each rule of ``schema`` as a condition that holds when it is broken, with a label.

    ``f`` has the members extracted. Labels are ``missing:`` (required, absent), ``type:`` (an explicit
    null has the type null) and ``enum:`` with the member's path. Rules inside an object apply
    when it is one, and a value of a wrong type isn't also reported by its enumeration. ``text`` gives
    members whose text is mapped before it is compared."""
    text, properties, inside = text or {}, schema.get("properties", {}), F.lit(True)
    if path:
        inside = f.is_object(path[:-1])
    found: list[Check] = []

    def typed(name: str) -> Column | None:
        patterns = [f.t(path + name).rlike(TYPE_PATTERNS[t]) for t in _types(properties.get(name, {}))]
        return F.coalesce(F.greatest(*patterns, F.lit(False)), F.lit(False)) if patterns else None

    def type_check(name: str) -> list[Check]:
        right = typed(name)
        return [] if right is None else [(f.has(path + name) & ~right, f"type:{path}{name}")]

    required = list(schema.get("required", ()))
    for name in required:
        found += [(inside & ~f.has(path + name), f"missing:{path}{name}"), *type_check(name)]
    for name, rule in properties.items():
        if name not in required:
            found += type_check(name)
        if "enum" in rule:
            right = typed(name)
            judged = f.has(path + name) if right is None else f.has(path + name) & right
            found.append((judged & ~F.coalesce(_allowed(f, path + name, rule["enum"], text), F.lit(False)), f"enum:{path}{name}"))
        found += checks(rule, f, text, f"{path}{name}.")
    return found


def labels(rules: Sequence[Check]) -> Column:
    """Labels of all broken rules, in rule order."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(label)) for broken, label in rules])) if rules else F.array().cast("array<string>")


def validate_schema(rows: DataFrame, schema: Mapping[str, Any], column: str = "value", out: str = "broken") -> DataFrame:
    """Add ``out``: the rules of ``schema`` that the JSON text in ``column`` breaks, empty if it is valid.

    Text that isn't exactly one JSON object, or null, breaks the rule ``not_json_object`` alone."""
    f = Fields("_judged", members(schema), "j")
    parsed = f.add(with_json(rows, column, "_judged"))
    broken = F.when(F.col("_judged").isNull(), F.array(F.lit("not_json_object"))).otherwise(labels(checks(schema, f)))
    return parsed.select(*[F.col(f"`{c}`") for c in rows.columns], broken.alias(out))
