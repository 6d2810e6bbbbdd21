"""Typed SQL accessors for ``variant`` values. Mismatched types give null and are never coerced."""

from collections.abc import Callable

Reader = Callable[[str], str]


def kind(value: str) -> str:
    """Return SQL for the value's type name: null, boolean, integer, float, string, list or dict."""
    return f"""
        CASE regexp_extract(schema_of_variant({value}), '^[A-Z]+', 0)
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'DECIMAL' THEN 'float'
            WHEN 'DOUBLE' THEN 'float'
            WHEN 'STRING' THEN 'string'
            WHEN 'ARRAY' THEN 'list'
            WHEN 'OBJECT' THEN 'dict'
            ELSE 'null'
        END"""


def is_empty(value: str) -> str:
    """Return SQL that checks whether the value is an empty string, list or dict."""
    return f"""coalesce(to_json({value}) IN ('""', '[]', '{{}}'), false)"""


def text(value: str) -> str:
    """Return SQL that reads the value if it is a string."""
    return (
        f"IF(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )


def integer(value: str) -> str:
    """Return SQL that reads the value if it is an integer literal that fits in 64 bits."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def number(value: str) -> str:
    """Return SQL that reads the value as a double if it is numeric."""
    return (
        f"IF({kind(value)} IN ('integer', 'float'), try_cast({value} AS double), NULL)"
    )


def texts(value: str) -> str:
    """Return SQL that reads a string array. Only mixed-type arrays are checked per element."""
    is_string_array = f"schema_of_variant({value}) = 'ARRAY<STRING>'"
    return f"IF({is_string_array}, try_cast({value} AS array<string>), {list_of(text)(value)})"


def list_of(element_reader: Reader) -> Reader:
    """Build a list reader that applies ``element_reader`` to each element."""
    return lambda value: (
        f"transform(try_cast({value} AS array<variant>), item -> {element_reader('item')})"
    )


def dict_of(value_reader: Reader) -> Reader:
    """Build a dict reader that applies ``value_reader`` to each value."""
    return lambda value: (
        f"transform_values(try_cast({value} AS map<string,variant>), (k, v) -> {value_reader('v')})"
    )
