"""Row-at-a-time Python statements of the transaction rules, for tests only."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

FIELDS = ("customer", "amount", "category", "occurred")
NUMBER = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
MAX_MS = 253402300799999
WINDOW_MS = 2592000000


class _Pairs(list):
    pass


class _Number(str):
    """The characters of a JSON number."""


def _strict_constant(name):
    raise ValueError(name)


def _truncate(v):
    """Truncated integer of a JSON number or numeric string; None if not numeric."""
    if isinstance(v, bool):
        return None
    if isinstance(v, str) and NUMBER.match(v):
        try:
            return int(Decimal(v))
        except (InvalidOperation, ValueError):
            return None
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def judge(value: bytes | None, ignored: tuple[str, ...] = ()):
    """(reason, (customer, amount, category, occurred)) for one payload."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_Pairs, parse_int=_Number, parse_float=_Number, parse_constant=_strict_constant)
    except (ValueError, UnicodeDecodeError):
        return "malformed", None
    if not isinstance(obj, _Pairs):
        return "malformed", None
    if any(k not in FIELDS + ignored for k, _ in obj):
        return "unknown_field", None
    last = dict(obj)
    nums = {}
    for f in ("amount", "occurred"):
        v = last.get(f)
        if v is None:
            nums[f] = 0
            continue
        n = _truncate(v)
        if n is None:
            return "bad_number", None
        nums[f] = n
    if not -(2 ** 31) <= nums["amount"] < 2 ** 31:
        return "bad_number", None
    if not 0 <= nums["occurred"] <= MAX_MS:
        return "bad_time", None
    return None, (_text(last.get("customer")), nums["amount"], _text(last.get("category")), nums["occurred"])


def records(pdf):
    """Distinct records of a log (pandas), keyed by (topic, partition, offset)."""
    seen = {}
    for r in pdf.itertuples(index=False):
        seen.setdefault((r.topic, r.partition, r.offset), r)
    return list(seen.values())


def delivery_id(headers):
    if headers is None:
        return None
    for h in headers:
        if h["key"] == "delivery_id":
            return h["value"]
    return None


def counted(pdf):
    """Accepted records, one per delivery identity (earliest by arrival order)."""
    best = {}
    for r in records(pdf):
        reason, vals = judge(r.value)
        if reason is not None:
            continue
        did = delivery_id(r.headers)
        k = ("d", did) if did is not None else ("r", r.topic, r.partition, r.offset)
        order = (r.timestamp, r.partition, r.offset)
        if k not in best or order < best[k][0]:
            best[k] = (order, r, vals)
    return [(r, vals) for _, r, vals in best.values()]


def utc(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
