"""A plain-Python decoder of wire datagrams, used as a brute-force check of the Spark decoder."""

from __future__ import annotations

import json
import math
import re

import numpy as np

_F32_MAX = float(np.finfo(np.float32).max)


class _Bad(Exception):
    pass


def _constant(name):
    raise _Bad(name)


def _number(v):
    if v is None:
        return 0.0
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise _Bad("not a number")
    f = float(np.float32(v)) if abs(v) <= 1e39 else math.inf
    if not math.isfinite(f):
        raise _Bad("out of float32 range")
    return f


def _fold(pairs):
    out = {}
    for k, v in pairs:
        out[k.lower()] = v
    return out


def decode(payload: str):
    """(service_name, ts, cpu, ram_total, ram_free, disk_total, disk_free) or None."""
    text = payload.rstrip(" ")
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=_fold, parse_constant=_constant).raw_decode(text)
    except (ValueError, _Bad):
        return None
    if not isinstance(obj, dict):
        return None
    try:
        name = obj.get("servicename")
        if name is None:
            name = ""
        elif isinstance(name, bool) or not isinstance(name, (str, int, float)):
            return None
        ts = obj.get("timestamp")
        if ts is None:
            ts = 0
        elif isinstance(ts, bool) or not isinstance(ts, int) or not -(2**63) <= ts < 2**63:
            return None
        pairs = []
        for key in ("ram", "disk"):
            sub = obj.get(key)
            if sub is None:
                sub = {}
            if not isinstance(sub, dict):
                return None
            pairs += [_number(sub.get("total")), _number(sub.get("free"))]
        return (str(name), ts, _number(obj.get("cpu")), *pairs)
    except _Bad:
        return None


def ingestable(decoded) -> bool:
    return decoded is not None and re.fullmatch(r"[0-9]+", decoded[0]) is not None and int(decoded[0]) < 2**31


class _Type(Exception):
    pass


class _Range(Exception):
    pass


def _checked_number(v):
    if v is None:
        return 0.0
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise _Type()
    f = float(np.float32(v)) if abs(v) <= 1e39 else math.inf
    if not math.isfinite(f):
        raise _Range()
    return f


def reason(payload: str):
    """Why a datagram cannot be ingested, or None when it can."""
    text = payload.rstrip(" ")
    if not text:
        return "blank"
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=_fold, parse_constant=_constant).raw_decode(text)
    except (ValueError, _Bad):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    name = obj.get("servicename")
    ts = obj.get("timestamp")
    typed = (name is None or (isinstance(name, (str, int, float)) and not isinstance(name, bool))) and (
        ts is None or (isinstance(ts, int) and not isinstance(ts, bool) and -(2**63) <= ts < 2**63)
    )
    out_of_range = False
    values = [obj.get("cpu")]
    for key in ("ram", "disk"):
        sub = obj.get(key)
        if sub is not None and not isinstance(sub, dict):
            typed = False
            sub = {}
        sub = sub or {}
        values += [sub.get("total"), sub.get("free")]
    for v in values:
        try:
            _checked_number(v)
        except _Type:
            typed = False
        except _Range:
            out_of_range = True
    if not typed:
        return "bad_type"
    if out_of_range:
        return "out_of_range"
    return None if ingestable(decode(payload)) else "bad_name"
