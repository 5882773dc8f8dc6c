import datetime as dt

from tillroll.operators.events import bad_values, quarantined_records, validate_events
from tillroll.schemas import MESSAGES


def test_only_bad_records_keep_their_bytes(spark):
    # Messages made up for the test: one that is not JSON, one without a value, one valid.
    names = ["Order ID", "Customer ID", "Product ID", "Ship Mode", "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region", "Product Name", "Category", "Sub-Category"]
    valid = "{" + ", ".join(f'"{n}": "x"' for n in names) + ', "Order Date": "2025-01-01", "Ship Date": "2025-01-02", "Sales": 1.5}'
    values = [b"{cut", None, valid.encode()]
    rows = [("t", 0, i, dt.datetime(2025, 1, 1), None, v) for i, v in enumerate(values)]
    by_name = [dict(zip(("topic", "partition", "offset", "timestamp", "key", "value"), r)) for r in rows]
    sent = spark.createDataFrame([tuple(r[f] for f in MESSAGES.names) for r in by_name], MESSAGES)
    validated = validate_events(sent, keep_value=True)
    kept = bad_values(validated)
    assert {r.offset: r.value and bytes(r.value) for r in kept.collect()} == {0: b"{cut", 1: None, 2: None}
    assert sorted(quarantined_records(kept).collect()) == sorted(quarantined_records(validated).collect())
