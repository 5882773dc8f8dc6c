import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_rules as rules
from conftest import data_dir
from tillroll.plans import events as jobs

SCALES = os.environ.get("TEST_SCALES", "sf0.001,odd").split(",")


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo is None else (ts - ts.utcoffset()).replace(tzinfo=None)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_matches_plain_rules(spark, scale):
    tables = data_dir(scale)
    want = sorted((tuple(r.values()) for r in map(rules.decode, rules.load_messages(tables))), key=repr)
    got = sorted((tuple(r) for r in jobs.decode_events(spark, tables).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_validate_matches_plain_rules(spark, scale):
    tables = data_dir(scale)
    want = sorted(
        ((r["topic"], r["partition"], r["offset"], r["error"], tuple(r[c] for c in rules.CUSTOMER), r["order_date"], r["ship_date"], r["sales"])
         for r in map(rules.validate, rules.load_messages(tables))),
        key=repr,
    )
    rows = jobs.validate_events(spark, tables).collect()
    got = sorted(
        ((r.topic, r.partition, r.offset, r.error, tuple(r[c] for c in rules.CUSTOMER), r.order_date, r.ship_date, r.sales)
         for r in rows),
        key=repr,
    )
    # Typed values are only fixed for valid events.
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g for g in got if g[3] is None] == [w for w in want if w[3] is None]


@pytest.mark.parametrize("scale", SCALES)
def test_error_summary_counts_records_and_rows(spark, scale):
    tables = data_dir(scale)
    messages = rules.load_messages(tables)
    records, rows = {}, {}
    for m in messages:
        label = rules.validate(m)["error"] or "ok"
        rows[label] = rows.get(label, 0) + 1
        records.setdefault(label, set()).add((m["topic"], m["partition"], m["offset"]))
    want = {k: (len(records[k]), rows[k]) for k in rows}
    got = {r.error: (r.records, r.rows) for r in jobs.event_error_summary(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_folds_match_plain_rules(spark, scale):
    tables = data_dir(scale)
    events = rules.valid_events(rules.load_messages(tables))
    customers = rules.first_seen(events, rules.CUSTOMER)
    got = {r[0]: tuple(r) for r in jobs.fold_customers(spark, tables).collect()}
    assert got == customers
    products = rules.first_seen(events, rules.PRODUCT)
    got = {r[0]: tuple(r) for r in jobs.fold_products(spark, tables).collect()}
    assert got == products
    lines = rules.fold_lines(events)
    got = {(r.order_id, r.product_id, r.customer_id): [r.order_date, r.ship_date, r.ship_mode, r.sales]
           for r in jobs.fold_order_lines(spark, tables).collect()}
    assert got == lines


@pytest.mark.parametrize("scale", SCALES)
def test_merges_match_plain_rules(spark, scale):
    tables = data_dir(scale)
    events = rules.valid_events(rules.load_messages(tables))
    existing = pq.read_table(f"{tables}/customers.parquet").to_pylist()
    want = {c["customer_id"]: tuple(c[k] for k in rules.CUSTOMER) for c in existing}
    for cid, row in rules.first_seen(events, rules.CUSTOMER).items():
        want.setdefault(cid, row)
    got = {r[0]: tuple(r) for r in jobs.merge_customers(spark, tables).collect()}
    assert got == want

    lines = {(o["order_id"], o["product_id"], o["customer_id"]): [o["order_date"], o["ship_date"], o["ship_mode"], o["sales"]]
             for o in pq.read_table(f"{tables}/order_lines.parquet").to_pylist()}
    for key, (od, sd, sm, sales) in rules.fold_lines(events).items():
        add = None if sales is None else float(sales)
        if key in lines:
            old = lines[key][3]
            lines[key][3] = None if old is None or add is None else old + add
        else:
            lines[key] = [od, sd, sm, add]
    got = {(r.order_id, r.product_id, r.customer_id): [r.order_date, r.ship_date, r.ship_mode, r.sales]
           for r in jobs.merge_order_lines(spark, tables).collect()}
    assert got.keys() == lines.keys()
    for key, value in lines.items():
        g = got[key]
        assert g[:3] == value[:3]
        assert (g[3] is None and value[3] is None) or g[3] == pytest.approx(value[3], rel=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_late_arrival_days_match_plain_rules(spark, scale):
    tables = data_dir(scale)
    want = {}
    for e in rules.valid_events(rules.load_messages(tables)):
        if e["order_date"] is None:
            continue
        ts = _utc(e["timestamp"])
        late = (ts.date() - e["order_date"]).days
        if late > 0:
            n, latest, most = want.get(e["order_date"], (0, ts, late))
            want[e["order_date"]] = (n + 1, max(latest, ts), max(most, late))
    got = {r.order_date: (r.late_events, _utc(r.latest_arrival), r.max_days_late)
           for r in jobs.late_arrival_days(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_first_seen_conflicts_match_plain_rules(spark, scale):
    tables = data_dir(scale)
    events = rules.valid_events(rules.load_messages(tables))
    kept = {c["customer_id"]: c for c in pq.read_table(f"{tables}/customers.parquet").to_pylist()}
    for cid, row in rules.first_seen(events, rules.CUSTOMER).items():
        kept.setdefault(cid, dict(zip(rules.CUSTOMER, row)))
    want = {}
    for e in events:
        changed = [a for a in rules.CUSTOMER[1:] if e[a] != kept[e["customer_id"]][a]]
        if changed:
            want[(e["topic"], e["partition"], e["offset"])] = (e["customer_id"], changed)
    got = {(r.topic, r.partition, r.offset): (r.customer_id, list(r.changed))
           for r in jobs.customer_first_seen_conflicts(spark, tables).collect()}
    assert got == want


def test_hand_made_edge_cases(spark):
    # Payloads made up for the test, one per validation rule.
    base = {k: "x" for k, _, _ in rules.EVENT_FIELDS}
    base.update({"Order Date": "2025-03-04", "Ship Date": "2025-03-05", "Sales": 12.5})

    def payload(**changes):
        body = dict(base)
        for key, value in changes.items():
            key = key.replace("_", " ")
            if value is ...:
                body.pop(key)
            else:
                body[key] = value
        import json
        return json.dumps(body).encode()

    cases = [
        (None, "malformed"),
        (b"\xff\xfe{}", "malformed"),
        (b"{bad", "malformed"),
        (b"[1, 2]", "malformed"),
        (b"null", "malformed"),
        (payload(Region=...), "missing_key"),
        (payload(**{"Customer ID": None}), "null_id"),
        (payload(**{"Postal Code": "12345678901"}), "too_long"),
        (payload(**{"Order Date": "2025-02-30"}), "bad_date"),
        (payload(Sales="abc"), "bad_number"),
        (payload(Sales="NaN"), "bad_number"),
        (payload(Sales=""), "bad_number"),
        (payload(Region=None), None),
        (payload(Sales="12.5"), None),
        (payload(**{"Postal Code": 42420}), None),
        (payload(**{"Row ID": 7}), None),
    ]
    rows = [("t", 0, i, dt.datetime(2026, 1, 1), None, v) for i, (v, _) in enumerate(cases)]
    rows.append(("t", 0, len(rows), dt.datetime(2026, 1, 1), None, payload().replace(b"12.5", b"NaN")))
    rows.append(("t", 0, len(rows), dt.datetime(2026, 1, 1), None, payload(**{"Postal Code": 1}).replace(b": 1,", b": NaN,")))
    from tillroll.operators.events import validate_events
    from tillroll.schemas import MESSAGES

    got = {r.offset: r for r in validate_events(spark.createDataFrame(rows, MESSAGES)).collect()}
    for i, (_, label) in enumerate(cases):
        assert got[i].error == label, (i, got[i].error, label)
    assert got[len(cases) - 2].postal_code == "42420"
    assert got[len(cases) - 3].sales == Decimal("12.5000")
    assert got[len(cases)].error == "bad_number"
    assert got[len(cases) + 1].error is None and got[len(cases) + 1].postal_code is None


def test_numbers_read_as_written_and_only_one_object_counts(spark):
    # Payloads made up for the test: the sales text, a postal code, and what may follow or precede the object.
    fields = {k: "x" for k, _, _ in rules.EVENT_FIELDS}
    fields |= {"Order Date": "2025-03-04", "Ship Date": "2025-03-05", "Notes": 'a \\ "Sales": 7.10, } 1'}
    fields.pop("Sales"), fields.pop("Postal Code"), fields.pop("Customer ID")

    def payload(sales="1", postal='"p"', customer='"c"'):
        return f'{json.dumps(fields)[:-1]}, "Sales": {sales}, "Postal Code":{postal} ,"Customer ID": {customer}}}'

    numbers = ["12.10", "12345678.5", "1e5", "-0", "-0.50E-2", "99999999999999999999"]
    texts = [payload(n) for n in numbers] + [
        payload(postal="12345678.0"), payload(postal='"\\"NaN\\""'), payload(customer="NaN"),
        payload() * 2, payload() + "," + payload(), payload() + " x}", payload() + "}", payload() + "]", payload() + " \n",
        payload("01"), payload("1.2.3"), payload("+5"), payload("[1.50, {\"a\": 2.0}]"), "{1: 2}", "", " ", "5", '"{}"', "{}",
        payload()[:-1] + ', "Notes": "' + "n\\n" * 50_000 + '"}',
    ]
    from tillroll.operators.events import decode_events, validate_events
    from tillroll.schemas import MESSAGES

    rows = [("t", 0, i, dt.datetime(2026, 1, 1), None, t.encode()) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, MESSAGES)
    decoded = {r.offset: r for r in decode_events(messages).collect()}
    validated = {r.offset: r for r in validate_events(messages).collect()}
    names = ("topic", "partition", "offset", "timestamp", "key", "value")
    assert [decoded[i].sales for i in range(len(numbers))] == numbers
    for i, row in enumerate(rows):
        plain = dict(zip(names, row))
        want = rules.decode(plain)
        assert decoded[i].parsed == want["parsed"], texts[i][-80:]
        assert decoded[i].json_keys == want["json_keys"]
        if "[1.50" not in texts[i]:
            assert all(decoded[i][c] == want[c] for _, c, _ in rules.EVENT_FIELDS), texts[i][-80:]
        assert validated[i].error == rules.validate(plain)["error"], texts[i][-80:]
    assert validated[len(numbers)].postal_code == "12345678.0"
    assert validated[len(numbers) + 1].postal_code == '"NaN"'
    assert validated[len(numbers) + 2].error == "null_id"


def test_noncharacters_inside_texts_stay(spark):
    # Texts made up for the test; \ufffe also marks numbers while a payload is parsed.
    from tillroll.functions.payload import as_written, marked_numbers, payload_members

    members = {"a": "x\ufffey", "b": "\ufffe", "c": "\ufffeName 5", "d": 1.5, "e": ["\ufffe", 2], "f": 'say "\ufffe"'}
    parsed = payload_members(marked_numbers(F.lit(json.dumps(members, ensure_ascii=False))))
    found = spark.range(1).select(*[as_written(parsed[name]).alias(name) for name in members]).first().asDict()
    assert found == members | {"d": "1.5", "e": '["\ufffe",2]'}


@pytest.mark.parametrize("scale", SCALES)
def test_customer_history_matches_plain_rules(spark, scale):
    tables = data_dir(scale)
    versions = {}
    for row in pq.read_table(f"{tables}/customers.parquet").to_pylist():
        versions[row["customer_id"]] = [(tuple(row[c] for c in rules.CUSTOMER[1:]), None)]
    for e in rules.valid_events(rules.load_messages(tables)):
        known = versions.setdefault(e["customer_id"], [])
        details = tuple(e[c] for c in rules.CUSTOMER[1:])
        if not known or known[-1][0] != details:
            known.append((details, _utc(e["timestamp"])))
    want = {}
    for customer, known in versions.items():
        ends = [start for _, start in known[1:]] + [None]
        want |= {(customer, i + 1): (*details, start, end) for i, ((details, start), end) in enumerate(zip(known, ends))}
    rows = jobs.customer_history(spark, tables).collect()
    got = {(r.customer_id, r.version): (*r[2:9], r.valid_from and _utc(r.valid_from), r.valid_to and _utc(r.valid_to)) for r in rows}
    assert len(got) == len(rows) and got == want


@pytest.mark.parametrize("scale", SCALES)
def test_lines_carry_the_version_they_were_sold_under(spark, scale):
    tables = data_dir(scale)
    versions, sold = {}, {}
    for row in pq.read_table(f"{tables}/customers.parquet").to_pylist():
        versions[row["customer_id"]] = [tuple(row[c] for c in rules.CUSTOMER[1:])]
    stored = {(r["order_id"], r["product_id"], r["customer_id"]) for r in pq.read_table(f"{tables}/order_lines.parquet").to_pylist()}
    for e in rules.valid_events(rules.load_messages(tables)):
        known, details = versions.setdefault(e["customer_id"], []), tuple(e[c] for c in rules.CUSTOMER[1:])
        if not known or known[-1] != details:
            known.append(details)
        sold.setdefault((e["order_id"], e["product_id"], e["customer_id"]), len(known))
    sold |= {line: 1 if line[2] in versions else None for line in stored}
    at = [rules.CUSTOMER[1:].index(c) for c in ("segment", "city", "state", "region")]
    want = {line: (v, *(versions[line[2]][v - 1][i] if v else None for i in at)) for line, v in sold.items()}
    rows = jobs.load_customer_versions(spark, tables).collect()
    assert {tuple(r[:3]): tuple(r[4:9]) for r in rows} == want and len(rows) == len(want)
    merged = {(r.order_id, r.product_id, r.customer_id): (r.order_date, r.sales) for r in jobs.merge_order_lines(spark, tables).collect()}
    assert {tuple(r[:3]): (r.order_date, r.sales) for r in rows} == merged


@pytest.mark.parametrize("scale", SCALES)
def test_resent_sales_match_plain_rules(spark, scale):
    tables = data_dir(scale)
    messages = rules.load_messages(tables)
    payloads = {(m["topic"], m["partition"], m["offset"]): m["value"] for m in messages}
    sent = {}
    for e in rules.valid_events(messages):
        sent.setdefault(payloads[e["topic"], e["partition"], e["offset"]], []).append(e)
    want = set()
    for copies in sent.values():
        if len(copies) > 1:
            e, n = copies[0], len(copies)
            extra = None if e["sales"] is None else float(e["sales"] * (n - 1))
            want.add((e["topic"], e["partition"], e["offset"], e["order_id"], e["product_id"], e["customer_id"], n, _utc(copies[-1]["timestamp"]), extra))
    got = [(*r[:7], _utc(r.last_arrival), r.extra_sales) for r in jobs.resent_sales(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_code_generated_for_validation_is_short_enough_to_compile(spark, capsys):
    from tillroll.operators.events import validate_events
    from tillroll.schemas import MESSAGES

    message = ("sales", 0, 0, dt.datetime(2024, 1, 1), None, b"{}")
    validate_events(spark.createDataFrame([message], MESSAGES)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # longer methods are never compiled by the JVM
