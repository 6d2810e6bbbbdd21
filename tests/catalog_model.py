"""Pure-Python reference implementation of catalog line parsing and validation."""

import ast
import json
import warnings

REQUIRED_KEYS = {
    "asin",
    "title",
    "price",
    "related",
    "salesRank",
    "brand",
    "categories",
}


def record_of(line: str) -> dict | None:
    for parser in (json.loads, ast.literal_eval):
        try:
            with warnings.catch_warnings(action="ignore"):
                value = parser(line)
        except (ValueError, SyntaxError):
            continue
        return value if isinstance(value, dict) else None
    return None


def get_rejection_reason(record: dict | None) -> str | None:
    if record is None:
        return "malformed"
    if REQUIRED_KEYS - set(record):
        return "missing_keys"
    if not isinstance(record["brand"], str):
        return "brand_not_text"
    return None if record["brand"].split() else "brand_blank"


def _match_shape(schema: object, value: object) -> object:
    """Conform ``value`` to ``schema``, recursively replacing mismatched values with None.

    ``schema`` is a type, ``[element schema]`` or ``{str: value schema}``.
    """
    if isinstance(schema, list):
        return (
            [_match_shape(schema[0], item) for item in value]
            if type(value) is list
            else None
        )
    if isinstance(schema, dict):
        return (
            {k: _match_shape(schema[str], v) for k, v in value.items()}
            if type(value) is dict
            else None
        )
    if schema is float and type(value) is int:
        return float(value)
    is_valid = type(value) is schema and (
        schema is not int or -(2**63) <= value < 2**63
    )
    return value if is_valid else None


def record_to_row(record: dict) -> tuple:
    field_schemas = {
        "asin": str,
        "title": str,
        "price": float,
        "brand": str,
        "related": {str: [str]},
        "salesRank": {str: int},
        "categories": [[str]],
    }
    return tuple(
        _match_shape(schema, record.get(key)) for key, schema in field_schemas.items()
    )


def accepted_rows(lines: list[str]) -> list[tuple]:
    return [
        record_to_row(record)
        for record in map(record_of, lines)
        if not get_rejection_reason(record)
    ]
