import pytest

from conftest import assert_same_rows, data_dir, duck
from tillroll.operators.repair import repair_star
from tillroll.plans import warehouse as w
from tillroll.sources.tables import Star


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_repair_matches_sql(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(w.repair_star_schema(spark, tables), duck(tables), w.REPAIR_STAR_SCHEMA_SQL)


def test_repair_by_hand(spark):
    time_dim = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-01"), (3, None), (4, None)], "time_key long, order_date string")
    customers = spark.createDataFrame([(5, "c", "old"), (9, "c", "new"), (6, "d", "d")], "customer_key long, customer_id string, city string")
    products = spark.createDataFrame([(7, "p"), (8, "P")], "product_key long, product_id string")
    facts = [
        (1, "o", 1, 5, 7, 1.0),
        (2, "o", 2, 9, 7, 2.0),  # the same line, loaded again
        (3, "o", 4, 9, 8, 3.0),
        (4, None, 2, 9, 7, 4.0),
        (5, None, 2, 9, 7, 4.0),  # no order id, so not known to be the same line
        (6, "o", 99, 98, None, None),
    ]
    facts = spark.createDataFrame(facts, "sales_key long, order_id string, time_key long, customer_key long, product_key long, sales double")
    repaired = repair_star(Star(facts, time_dim, customers, products))
    once = sorted(map(tuple, repaired.facts.collect()))
    assert once == [(2, "o", 1, 5, 7, 2.0), (3, "o", 4, 5, 8, 3.0), (4, None, 1, 5, 7, 4.0), (5, None, 1, 5, 7, 4.0), (6, "o", 99, 98, None, None)]
    assert sorted(r.time_key for r in repaired.time_dim.collect()) == [1, 3, 4]
    assert sorted(map(tuple, repaired.customers_dim.collect())) == [(5, "c", "old"), (6, "d", "d")]
    assert repaired.products_dim.count() == 2
    assert sorted(map(tuple, repair_star(repaired).facts.collect())) == once
