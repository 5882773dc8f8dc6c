import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir, duck
from tillroll.operators.quality import reconcile_load, unreconciled_days
from tillroll.plans import quality as q

CASES = [
    (q.duplicate_keys, q.DUPLICATE_KEYS_SQL),
    (q.orphan_order_lines, q.ORPHAN_ORDER_LINES_SQL),
    (q.orphan_sales_facts, q.ORPHAN_SALES_FACTS_SQL),
    (q.reconcile_load, q.RECONCILE_LOAD_SQL),
    (q.unreconciled_days, q.UNRECONCILED_DAYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_reconcile_range_bounds(spark):
    tables = data_dir("sf0.001")
    whole = q.reconcile_load(spark, tables).collect()[0]
    none = q.reconcile_load(spark, tables, "1900-01-01", "1900-12-31").collect()[0]
    assert (none.source_lines, none.loaded_rows, none.missing_lines, none.extra_rows) == (0, 0, 0, 0)
    assert none.null_date_lines == whole.null_date_lines


def test_faults_put_into_a_load_are_found(spark):
    # Order lines made up for the test, and a copy of them with one fault on each of five days.
    day = [dt.date(2025, 1, d) for d in range(1, 8)]
    lines = [(d, f"o{i}", "p", "c", 10.0 + i) for d in day for i in range(3)] + [(None, "o9", "p", "c", 1.0)]
    loaded = [r for r in lines if r[0] and r[:2] != (day[1], "o0")]  # a line is missing
    loaded += [(day[2], "new", "p", "c", 1.0)]  # a fact without a line
    loaded = [(*r[:4], {(day[3], "o1"): 11.5, (day[4], "o1"): None}.get(r[:2], r[4])) for r in loaded]
    loaded = [(day[6], *r[1:]) if r[:2] == (day[5], "o2") else r for r in loaded]  # a fact under the wrong date
    loaded = [(*r[:4], r[4] and r[4] + 1e-6) for r in loaded]  # narrowed amounts are no fault
    schema = "order_date date, order_id string, product_id string, customer_id string, sales double"
    source, star = spark.createDataFrame(lines, schema), spark.createDataFrame(loaded, schema)
    found = {r[0]: tuple(r)[1:] for r in unreconciled_days(source, star).collect()}
    assert found == {day[1]: (1, 0, 0), day[2]: (0, 1, 0), day[3]: (0, 0, 1), day[4]: (0, 0, 1), day[5]: (1, 0, 0), day[6]: (0, 0, 1)}
    assert unreconciled_days(source, source).collect() == []
    first_days = reconcile_load(source, star, day[1], day[1]).first()
    assert (first_days.source_lines, first_days.loaded_rows, first_days.null_date_lines, first_days.missing_lines) == (3, 2, 1, 1)
