"""Read JSON objects from text strictly, as typed properties.

Spark's own JSON functions accept more than the standard, and don't tell ``1`` from ``1.0``.
Each distinct text of a batch is parsed once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PROPERTY_TYPE = "array<struct<property string, value_type string, number double, text string>>"
_ARROW_TYPE = pa.list_(
    pa.struct([("property", pa.string()), ("value_type", pa.string()), ("number", pa.float64()), ("text", pa.string())])
)


class _Integer(str):
    """A number written without fraction or exponent, as written."""


class _Number(str):
    """Any other number, as written."""


class _Object(dict):
    """A JSON object."""


def _once(pairs: list[tuple]) -> _Object:
    found = _Object(pairs)
    if len(found) != len(pairs):
        raise ValueError("a key occurs twice")
    return found


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_once, parse_int=_Integer, parse_float=_Number, parse_constant=_refuse)


def _valid_text(value: str) -> str:
    """Escapes can name half a character; such halves become the replacement character."""
    return value if value.isascii() else value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def read_properties(text: str | None) -> list[tuple[str | None, str, float | None, str | None]]:
    """The top-level properties of one object: name, type, number and text.

    Text that is missing, no valid object (one that names a key twice isn't) or an object
    without keys gives one nameless property of type ``missing``, ``unreadable`` or ``empty``.
    ``text`` holds strings, and numbers and booleans as written.
    """
    if text is None:
        return [(None, "missing", None, None)]
    try:
        found = _DECODER.decode(text.strip(" \t\r\n"))
    except (ValueError, RecursionError):  # also what is nested too deeply to be read
        found = None
    if not isinstance(found, _Object):
        return [(None, "unreadable", None, None)]
    rows, used = [], set()
    for name, value in found.items():
        name = _valid_text(name)
        while name in used:  # two names can differ in half characters alone
            name += "\ufffd"
        used.add(name)
        if isinstance(value, _Integer | _Number):
            kind = "integer" if isinstance(value, _Integer) else "number"
            rows.append((name, kind, float(value), str(value)))
        elif isinstance(value, str):
            rows.append((name, "string", None, _valid_text(value)))
        elif isinstance(value, bool):
            rows.append((name, "boolean", None, str(value).lower()))
        else:
            kind = "null" if value is None else "object" if isinstance(value, dict) else "array"
            rows.append((name, kind, None, None))
    return rows or [(None, "empty", None, None)]


def with_properties(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with the properties of the JSON text in ``column`` as an array of structs ``name``."""
    keep = [c for c in df.columns if c != name]
    schema = T.StructType([df.schema[c] for c in keep]).add(name, T._parse_datatype_string(PROPERTY_TYPE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("property", "value_type", "number", "text")
        for batch in batches:
            coded = batch.column(column).dictionary_encode()
            parsed = [[dict(zip(fields, p, strict=True)) for p in read_properties(t)] for t in [*coded.dictionary.to_pylist(), None]]
            made = pa.array(parsed, _ARROW_TYPE).take(coded.indices.fill_null(len(parsed) - 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), made], names=[*keep, name])

    return df.select(*[f"`{c}`" for c in keep]).mapInArrow(run, schema)
