"""Strict parsing, canonical serialization and schema validation for tool call JSON."""

import json
import math
import operator
import re
from collections.abc import Iterable, Iterator, Mapping

type Json = None | bool | int | float | str | list[Json] | dict[str, Json]

# An object with only this key is a reference to the result of the named call.
_REFERENCE_KEY = "$ref"

_MAX_DEPTH = 200

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each constraint keyword to the type it applies to and the predicate a value must satisfy.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_strict_json(text: str) -> Json:
    """Parse JSON, normalizing whole-number floats such as 1.0 to integers.

    Raises ValueError for duplicate keys, non-finite numbers or more than 200 levels of nesting.
    """
    hooks = {
        "object_pairs_hook": _parse_object,
        "parse_float": _parse_number,
        "parse_constant": _parse_number,
    }
    try:
        level = [value := json.loads(text, **hooks)]
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    for _ in range(_MAX_DEPTH):
        if not (level := [child for parent in level for child in _children(parent)]):
            return value
    raise ValueError("nested too deeply")


def _children(value: Json) -> Iterable[Json]:
    if isinstance(value, dict):
        return value.values()
    return value if isinstance(value, list) else ()


def _parse_object(pairs: list[tuple[str, Json]]) -> dict[str, Json]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def _parse_number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError("not a finite number")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def to_canonical_json(value: Json) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return _escape_surrogates(
        json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    )


def _escape_surrogates(text: str) -> str:
    """Escape lone surrogates, which JSON can represent but UTF-8 cannot."""
    return text.encode(errors="backslashreplace").decode()


def _is_reference(value: Json) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(_REFERENCE_KEY), str)
    )


def find_references(value: Json) -> set[str]:
    """Return the ids of the calls whose results `value` references."""
    call_ids, stack = set(), [value]
    while stack:
        if _is_reference(value := stack.pop()):
            call_ids.add(_escape_surrogates(value[_REFERENCE_KEY]))
        else:
            stack.extend(_children(value))
    return call_ids


def validate_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if a JSON Schema uses a keyword that `find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    element_schemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *element_schemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        validate_schema(subschema)


def find_violations(
    value: Json, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each schema violation as '<path>: <keyword>'.

    References are still unresolved, so they match any type.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_rule(value, keyword, rule)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = properties.get(key, additional_schema)
            yield from find_violations(
                value[key], subschema, f"{path}.{_escape_surrogates(key)}"
            )


def _satisfies_rule(value: Json, keyword: str, rule) -> bool:
    match keyword:
        case "type":
            return any(
                type(value) in _TYPES[t]
                for t in ([rule] if isinstance(rule, str) else rule)
            )
        case "const":
            return value == rule and isinstance(value, bool) == isinstance(rule, bool)
        case "enum":
            return any(_satisfies_rule(value, "const", option) for option in rule)
        case "anyOf":
            return any(not any(find_violations(value, option)) for option in rule)
        case _ if keyword in _LIMIT_KEYWORDS:
            json_type, predicate = _LIMIT_KEYWORDS[keyword]
            return type(value) not in _TYPES[json_type] or bool(predicate(value, rule))
    return True
