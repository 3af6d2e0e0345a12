"""A plain-Python statement of the feed's JSON rules, used to check the Spark jobs.

Bodies are parsed strictly (one document, no duplicate keys, no NaN), and
values are read the way a tree-model JSON library reads them: integers in
decimal, other numbers as Java prints doubles.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

from userfeed.schema import REQUIRED_PATHS, USER_FIELDS


class Bad(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def _constant(name):
    raise Bad(name)


def parse(body):
    if body is None:
        raise Bad("null body")
    try:
        return json.loads(body, object_pairs_hook=_pairs, parse_constant=_constant)
    except (ValueError, RecursionError) as e:
        raise Bad(str(e)) from e


def java_double(d: float) -> str:
    if math.isnan(d):
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1, d) < 0 else "0.0"
    sign = "-" if d < 0 else ""
    t = Decimal(repr(abs(d))).normalize().as_tuple()
    digits = "".join(map(str, t.digits))
    exp10 = len(digits) + t.exponent - 1
    if 1e-3 <= abs(d) < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exp10}"


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def as_text(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    if isinstance(v, str):
        return v
    return ""


def status(body):
    try:
        doc = parse(body)
    except Bad:
        return "malformed", None, None
    if not isinstance(doc, dict) or "users" not in doc:
        return "missing", None, doc
    users = doc["users"]
    if not isinstance(users, list):
        return "not_array", None, doc
    if not users:
        return "empty", None, doc
    return "ok", len(users), doc


_MISSING = object()


def get_path(obj, path):
    cur = obj
    for k in path.split("."):
        if not isinstance(cur, dict) or k not in cur:
            return _MISSING
        cur = cur[k]
    return cur


def missing_paths(element) -> list[str]:
    return [p for p in REQUIRED_PATHS if get_path(element, p) is _MISSING]


def leaves(element) -> dict[str, tuple[int, str, bool]]:
    """path -> (depth, text, is_json_null); the shallower leaf wins a collision."""
    out: dict[str, tuple[int, str, bool]] = {}

    def walk(v, path, depth):
        if isinstance(v, dict):
            for k, x in v.items():
                walk(x, k if depth == 0 else f"{path}.{k}", depth + 1)
        elif isinstance(v, list):
            for i, x in enumerate(v):
                walk(x, str(i) if depth == 0 else f"{path}.{i}", depth + 1)
        else:
            cand = (depth, as_text(v), v is None)
            if path not in out or cand[:2] < out[path][:2]:
                out[path] = cand

    walk(element, "", 0)
    return out


def known_values(element):
    for path, _ in USER_FIELDS:
        v = get_path(element, path)
        if v is not _MISSING:
            yield path, v


_JAVA_DOUBLE = __import__("re").compile(
    r"[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[fFdD]?)")


def _java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def _parse_double(s: str):
    """Java's Double.parseDouble on trimmed text, or None when it throws."""
    s = _java_trim(s)
    if not _JAVA_DOUBLE.fullmatch(s):
        return None
    core = s.rstrip("fFdD") if s[-1:] in "fFdD" and "Infinity" not in s and "NaN" not in s else s
    return float(core.replace("Infinity", "inf"))


def _int_of_double(d: float) -> int:
    if math.isnan(d):
        return 0
    if math.isinf(d):
        return 2**31 - 1 if d > 0 else -2**31
    return max(-2**31, min(2**31 - 1, int(d)))


def _wrap32(n: int) -> int:
    return (n + 2**31) % 2**32 - 2**31


def as_int(v) -> int:
    if v is None or isinstance(v, (list, dict)):
        return 0
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return _wrap32(v)
    if isinstance(v, float):
        return _int_of_double(v)
    s = _java_trim(v)
    if not s:
        return 0
    body = s[1:] if s[0] == "+" else s
    digits = body[1:] if body[:1] == "-" else body
    if all("0" <= c <= "9" for c in digits):
        try:
            n = int(body)
        except ValueError:
            return 0
        return n if -2**31 <= n < 2**31 else 0
    d = _parse_double(body)
    return 0 if d is None else _int_of_double(d)


def as_double(v) -> float:
    if v is None or isinstance(v, (list, dict)):
        return 0.0
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    d = _parse_double(v)
    return 0.0 if d is None else d
