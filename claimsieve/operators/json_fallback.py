"""Fallback parsing for request bodies that are valid JSON but are rejected by Spark's parser.

Spark rejects duplicate keys, numbers over 1,000 digits, nesting over 1,000 levels, keys over 50,000
characters and strings over 20 million characters. Such bodies are parsed in Python instead and reserialized
with only the values needed for validation. For duplicate keys, the last value is kept.
"""

import json
import math
import re
import sys
from collections.abc import Collection

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Three levels: body, claims array and claim. Anything deeper only needs to be well-formed.
_MAX_DEPTH = 3
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]|[^][{}"]++', re.DOTALL)
_DOUBLE_OVERFLOW_LITERAL = "9" * 400


def simplify_json_body(
    body: Column, keys: Collection[str], numeric_keys: Collection[str]
) -> Column:
    """Reserialize ``body`` with only ``keys`` and ``claims``, or return null if it is not a valid JSON object."""

    def simplify_claim(payload: object) -> dict | None:
        if not isinstance(payload, dict):
            return None
        return {
            key: _simplify_value(payload[key], key in numeric_keys)
            for key in keys
            if key in payload
        }

    def simplify_body(text: str) -> str | None:
        try:
            document = _parse_json(_prune_deep_containers(text))
        except ValueError:
            return None
        if (simplified := simplify_claim(document)) is None:
            return None
        if "claims" in document:
            claims = document["claims"]
            simplified["claims"] = (
                [simplify_claim(claim) for claim in claims]
                if isinstance(claims, list)
                else None
            )
        return json.dumps(simplified)

    @arrow_udf("string")
    def simplify_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and simplify_body(text)
                for text in bodies.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    return simplify_bodies(make_valid_utf8(body))


def _simplify_value(value: object, is_numeric: bool) -> object:
    """Simplify a value without changing its validation result.

    Containers become null, which fails validation the same way. Numbers that overflow a double become
    an overflowing literal in numeric fields and null elsewhere.
    """
    if isinstance(value, float) and math.isinf(value):
        return "-" * (value < 0) + _DOUBLE_OVERFLOW_LITERAL if is_numeric else None
    return None if isinstance(value, dict | list) else value


def _parse_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    return json.loads(text, parse_int=float, parse_constant=reject_constant)


def _prune_deep_containers(text: str) -> str:
    """Validate containers nested deeper than ``_MAX_DEPTH`` and replace them with empty arrays.

    The innermost containers are processed first, which avoids recursion.
    """
    stack: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = "".join(stack.pop())
            if len(stack) > _MAX_DEPTH:
                _parse_json(container)
                container = "[]"
            stack[-1].append(container)
    if len(stack) > 1:
        raise ValueError("A list or an object is not closed.")
    return "".join(stack[0])


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
