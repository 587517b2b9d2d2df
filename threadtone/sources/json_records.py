"""Strict decoding of JSON lines, one Arrow batch at a time.

Spark's JSON reader coerces objects to strings, accepts arrays and trailing text, and rejects quoted
integers. Its variant parser is strict, but fails on duplicate keys, long numbers, long strings and
deep nesting, even in unused fields. This decoder has no such limits, and provides both the
types and the values from a single parse.
"""

import json
import re
import sys
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTED_INTEGER = re.compile(r"(-?)0*([0-9]{1,19})")
STRING_OR_BRACKET = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}])')
# Maps Python type names to JSON types; objects are decoded as tuples of key-value pairs.
JSON_TYPES = {
    "str": "string",
    "int": "number",
    "float": "number",
    "bool": "boolean",
    "tuple": "object",
    "list": "array",
    "NoneType": "null",
}


def parse_records(lines: pa.Array, schema: pa.Schema) -> pa.StructArray:
    """Parse the string and bigint fields of ``schema``, setting ``reason`` on invalid lines."""
    records = list(_decode_objects(lines))
    reasons = ["malformed" if record is None else None for record in records]
    records, columns = [record or {} for record in records], {}
    for field in schema:
        values = list(map(dict.get, records, repeat(field.name)))
        column = columns[field.name] = (
            _to_int64_array if field.type == pa.int64() else _to_string_array
        )(values)
        if field.name == "id":
            invalid_indices = _nonzero_indices(pc.equal(column.fill_null(""), ""))
            reason = "no_id"
        else:
            invalid_indices = [
                i for i in _nonzero_indices(column.is_null()) if values[i] is not None
            ]
            reason = "bad_type"
        for i in invalid_indices:
            if reasons[i] in (None, "bad_type"):
                reasons[i] = reason
    columns["reason"] = pa.array(reasons, pa.string())
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def infer_field_types(lines: pa.Array) -> pa.ListArray:
    """Return each line's distinct top-level ``(field, json_type)`` pairs; null for non-objects."""

    def get_field_types(pairs: tuple) -> list[tuple]:
        return list(
            {
                (_encode_utf8(name), JSON_TYPES[type(value).__name__])
                for name, value in pairs
            }
        )

    objects = _decode_objects(lines, object_pairs_hook=tuple)
    entry_type = pa.struct({"field": pa.string(), "json_type": pa.string()})
    return pa.array(
        [None if x is None else get_field_types(x) for x in objects],
        pa.list_(entry_type),
    )


def _decode_objects(lines: pa.Array, **hooks) -> Iterator[dict | tuple | None]:
    """Yield each decoded line, or ``None`` if it is not exactly one well-formed JSON object."""
    default_decoder = json.JSONDecoder(parse_constant=_reject_constant, **hooks)
    fallback_decoder = json.JSONDecoder(
        parse_constant=_reject_constant, parse_int=_parse_json_int, **hooks
    )
    for raw in (
        lines.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    ):
        line = raw.strip(b" \t\r\n").decode("utf-8", "replace")
        try:
            value, end = default_decoder.raw_decode(line)
            value = value if end == len(line) else None
        except json.JSONDecodeError:
            value = None
        except (ValueError, RecursionError):
            value = _decode_iteratively(line, fallback_decoder)
        yield value if isinstance(value, (dict, tuple)) else None


def _decode_iteratively(line: str, decoder: json.JSONDecoder) -> object:
    """Decode JSON of any depth. Nested arrays and objects are validated separately and emptied."""
    stack: list[list[str]] = [[]]
    try:
        for token in STRING_OR_BRACKET.split(line):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                nested = stack.pop()
                decoder.decode("".join(nested))
                stack[-1].append(nested[0] + token)
        return decoder.decode("".join(map("".join, stack))) if len(stack) <= 2 else None
    except json.JSONDecodeError:
        return None


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError("not a JSON number", constant, 0)


def _parse_json_int(digits: str) -> int | float:
    """Parse an integer, using float for those too long for bigint to avoid Python's digit limit."""
    return int(digits) if len(digits) <= 20 else float(digits)


def _nonzero_indices(mask: pa.BooleanArray) -> list[int]:
    return pc.indices_nonzero(mask).to_numpy().tolist()


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates (from JSON escapes) with ``?``."""
    return text.encode(errors="replace")


def _to_string_array(values: list) -> pa.Array:
    strings = [value if type(value) is str else None for value in values]
    try:
        return pa.array(strings, pa.string())
    except UnicodeEncodeError:
        return pa.array([text and _encode_utf8(text) for text in strings], pa.string())


def _to_int64_array(values: list) -> pa.Array:
    numbers = [
        _parse_quoted_integer(value) if type(value) is str else value
        for value in values
    ]
    int64_values = [
        n if type(n) is int and -(2**63) <= n < 2**63 else None for n in numbers
    ]
    return pa.array(int64_values, pa.int64())


def _parse_quoted_integer(text: str) -> int | None:
    match = QUOTED_INTEGER.fullmatch(text)
    return match and int(match[1] + match[2])
