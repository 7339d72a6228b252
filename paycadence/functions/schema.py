"""Flat schemas from short "name type, ..." text, usable before a session exists."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _split(text: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in text:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    return out


def data_type(text: str) -> T.DataType:
    text = text.strip().lower()
    if text in _SIMPLE:
        return _SIMPLE[text]
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", text)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    m = re.fullmatch(r"array<(.+)>", text)
    if m:
        return T.ArrayType(data_type(m.group(1)))
    raise ValueError(f"unsupported type {text}")


def schema(text: str) -> T.StructType:
    """StructType from 'name type, name type, ...'."""
    fields = []
    for item in _split(text):
        name, typ = item.split(None, 1)
        fields.append(T.StructField(name, data_type(typ)))
    return T.StructType(fields)
