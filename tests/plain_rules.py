"""A plain-Python statement of the event rules, used to check the Spark jobs.

It reads the stored topic copy with pyarrow and applies the rules record by
record: slow, but simple enough to trust on small tables.
"""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from tillroll.schemas import EVENT_FIELDS

DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def load_messages(tables_dir):
    return pq.read_table(f"{tables_dir}/sale_messages.parquet").to_pylist()


class Number(str):
    """A JSON number as written."""


def json_text(v):
    """A member's text: strings as they are, other values as JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return "Infinity" if v > 0 else "-Infinity"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(value):
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_float=Number, parse_int=Number)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def decode(row):
    obj = parse(row["value"])
    out = {"topic": row["topic"], "partition": row["partition"], "offset": row["offset"], "parsed": obj is not None}
    out["json_keys"] = sorted(obj) if obj is not None else None
    for key, column, _ in EVENT_FIELDS:
        out[column] = json_text(obj.get(key)) if obj is not None else None
    return out


def _is_non_finite(v):
    return isinstance(v, float) and (math.isnan(v) or math.isinf(v))


def _date(text):
    if text is None:
        return None
    if not ISO_DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _sales(v):
    if v is None or _is_non_finite(v) or isinstance(v, bool):
        return None
    text = json_text(v)
    if not DECIMAL_TEXT.match(text):
        return None
    try:
        amount = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return amount if abs(amount) < Decimal(10) ** 14 else None


def validate(row):
    obj = parse(row["value"])
    out = {k: row[k] for k in ("topic", "partition", "offset", "timestamp")}
    if obj is None:
        out.update({c: None for _, c, _ in EVENT_FIELDS}, error="malformed")
        return out
    texts = {}
    for key, column, limit in EVENT_FIELDS:
        if limit:
            v = obj.get(key)
            texts[column] = None if _is_non_finite(v) else json_text(v)
    dates = {c: _date(json_text(obj.get(k))) for k, c in (("Order Date", "order_date"), ("Ship Date", "ship_date"))}
    sales = _sales(obj.get("Sales"))
    error = None
    if any(k not in obj for k, _, _ in EVENT_FIELDS):
        error = "missing_key"
    elif any(texts[c] is None for c in ("order_id", "customer_id", "product_id")):
        error = "null_id"
    elif any(texts[c] is not None and len(texts[c]) > limit for _, c, limit in EVENT_FIELDS if limit):
        error = "too_long"
    elif any(obj.get(k) is not None and dates[c] is None for k, c in (("Order Date", "order_date"), ("Ship Date", "ship_date"))):
        error = "bad_date"
    elif obj.get("Sales") is not None and sales is None:
        error = "bad_number"
    out.update(texts)
    out.update(dates)
    out["sales"] = sales
    out["error"] = error
    return out


def valid_events(messages):
    seen = {}
    for row in messages:
        v = validate(row)
        if v["error"] is None:
            seen[(v["topic"], v["partition"], v["offset"])] = v
    return sorted(seen.values(), key=lambda e: (e["timestamp"], e["partition"], e["offset"]))


CUSTOMER = ["customer_id", "customer_name", "segment", "country", "city", "state", "postal_code", "region"]
PRODUCT = ["product_id", "product_name", "category", "sub_category"]


def first_seen(events, columns):
    kept = {}
    for e in events:
        kept.setdefault(e[columns[0]], tuple(e[c] for c in columns))
    return kept


def fold_lines(events):
    lines = {}
    for e in events:
        key = (e["order_id"], e["product_id"], e["customer_id"])
        if key not in lines:
            lines[key] = [e["order_date"], e["ship_date"], e["ship_mode"], e["sales"]]
        else:
            old = lines[key][3]
            lines[key][3] = None if old is None or e["sales"] is None else old + e["sales"]
    return lines
