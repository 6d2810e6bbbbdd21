"""Converts Python dict literals to JSON, for lines that Spark's JSON reader cannot parse.

Lines are only parsed, never executed.
"""

import ast
import json
import sys
import warnings
from contextlib import suppress

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize the helpers with the UDF so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARSE_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    OverflowError,
    MemoryError,
    RecursionError,
)
_TYPE_NAMES = {
    "NoneType": "null",
    "bool": "boolean",
    "int": "integer",
    "float": "float",
    "str": "string",
    "list": "list",
    "dict": "dict",
}


def _parse_json(line: str) -> object:
    # int() rejects NaN and Infinity, which are not valid JSON.
    return json.loads(line, parse_constant=int)


def _to_json_compatible(value: object) -> object:
    """Recursively drop non-string keys and replace values of non-JSON types with None."""
    if isinstance(value, dict):
        return {
            key: _to_json_compatible(item)
            for key, item in value.items()
            if isinstance(key, str)
        }
    if isinstance(value, list):
        return [_to_json_compatible(item) for item in value]
    return value if isinstance(value, (str, int, float)) else None


def _describe_value(value: object) -> dict:
    return {
        "kind": _TYPE_NAMES.get(type(value).__name__, "other"),
        "is_empty": value in ("", [], {}),
    }


def _line_to_json(line: str | None) -> tuple[str | None, str | None]:
    if line is None:
        return None, None
    for parse in (_parse_json, ast.literal_eval):
        with suppress(*_PARSE_ERRORS):
            record = parse(line)
            if isinstance(record, dict):
                cleaned = _to_json_compatible(record)
                return json.dumps(cleaned), json.dumps(
                    {key: _describe_value(record[key]) for key in cleaned}
                )
    return None, None


def _batch_to_json(lines: pd.Series) -> pd.DataFrame:
    with warnings.catch_warnings(action="ignore"):
        return pd.DataFrame(
            map(_line_to_json, lines), columns=["record", "shapes"], dtype=object
        )


def dict_literal_to_json(line: Column) -> Column:
    """Parse a line into a struct of two JSON strings, ``record`` and ``shapes``.

    ``shapes`` maps each key to the type (``kind``) and ``is_empty`` flag of its original value.
    Both fields are null unless the line is exactly one dict literal or JSON object.
    """
    return F.pandas_udf(_batch_to_json, "record string, shapes string")(line)
