"""Pure-Python decoders and comparison helpers for the tests.

They decode one record at a time with the standard library, independently of
Spark, so Spark results can be checked against a brute-force version.
"""

from __future__ import annotations

import ast
import json
import math
import re

INT_RE = re.compile(r"[+-]?[0-9]+")
REAL_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WS = " \t\n\r\x0b\x0c"


def to_int(text, bits):
    if text is None:
        return None
    t = text.strip(_WS)
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def to_real(text):
    if text is None:
        return None
    t = text.strip(_WS)
    if not REAL_RE.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def field(parts, i):
    return parts[i] if parts is not None and i < len(parts) else None


def text(b):
    return None if b is None else bytes(b).decode("utf-8")


def decode_view(key, value):
    parts = None if value is None else text(value).split(",")
    return (
        text(key),
        to_real(field(parts, 0)),
        field(parts, 1),
        to_int(field(parts, 2), 32),
        to_int(field(parts, 3), 32),
    )


def decode_meter(key, value, raw_usage=False):
    parts = None if value is None else text(value).split(",")
    usage = field(parts, 2)
    return (
        text(key),
        to_int(field(parts, 0), 64),
        usage if raw_usage else to_real(usage),
        to_int(field(parts, 1), 64),
        field(parts, 3),
    )


LOCATION = [("name", str), ("region", str), ("country", str), ("lat", float), ("lon", float),
            ("tz_id", str), ("localtime_epoch", int), ("localtime", str)]
CURRENT = [("temp_c", float), ("temp_f", float), ("is_day", int), ("wind_mph", float), ("wind_kph", float),
           ("wind_degree", float), ("wind_dir", str), ("pressure_mb", float), ("pressure_in", float),
           ("precip_in", float), ("precip_mm", float), ("humidity", float), ("cloud", float),
           ("feelslike_c", float), ("feelslike_f", float)]


def _has_python_literal(obj):
    if obj is None or isinstance(obj, bool):
        return True
    if isinstance(obj, dict):
        return any(_has_python_literal(v) for v in obj.values())
    if isinstance(obj, list):
        return any(_has_python_literal(v) for v in obj)
    return False


def parse_document(value):
    """A weather document in either quote style, or None when invalid."""
    if value is None:
        return None
    s = text(value)
    try:
        doc = json.loads(s)
    except ValueError:
        try:
            doc = ast.literal_eval(s)
        except (ValueError, SyntaxError):
            return None
        # Python's None/True/False are not JSON tokens: such documents are invalid.
        if _has_python_literal(doc):
            return None
    return doc if isinstance(doc, dict) else None


def _typed(v, t):
    if v is None:
        return None
    if t is str:
        return v if isinstance(v, str) else None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if t is int:
        return v if isinstance(v, int) else None
    return float(v)


def decode_weather(key, value):
    doc = parse_document(value)
    out = [text(key)]
    for obj, fields in (("location", LOCATION), ("current", CURRENT)):
        part = doc.get(obj) if isinstance(doc, dict) else None
        for name, t in fields:
            out.append(_typed(part.get(name), t) if isinstance(part, dict) else None)
    return tuple(out)


def norm(row, digits=None):
    out = []
    for v in row:
        if isinstance(v, float) and digits is not None:
            v = round(v, digits)
        if isinstance(v, (bytes, bytearray)):
            v = bytes(v)
        out.append(v)
    return tuple(out)


def multiset(rows, digits=None):
    return sorted((norm(r, digits) for r in rows), key=repr)
