import datetime as dt

import pytest

from tillroll.plans.warehouse import InconsistentExtractError, check_extract
from tillroll.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS, TABLE_SCHEMAS
from tillroll.session import run_folder
from tillroll.sources.catalog import create_tables
from tillroll.sources.tables import Operational


def test_create_tables_declares_every_schema(spark):
    location = run_folder(spark, "test-catalog")
    names = create_tables(spark, "tillroll_test", location)
    assert len(names) == 7
    for name in names:
        table = name.split(".")[1]
        assert spark.table(name).schema == TABLE_SCHEMAS[table]
    # Creating again keeps the tables, and an insert reads back unchanged.
    create_tables(spark, "tillroll_test", location)
    row = [("O-1", dt.date(2025, 3, 4), None, "Standard", "C-1", "P-1", 12.5)]
    spark.createDataFrame(row, ORDER_LINES).write.insertInto("tillroll_test.order_lines")
    assert [tuple(r) for r in spark.table("tillroll_test.order_lines").collect()] == row


def test_extract_with_two_rows_for_one_id_is_refused(spark):
    # Customer rows made up for the test; C-1 appears with two cities.
    customers = spark.createDataFrame(
        [("C-1", "A", "S", "US", "Austin", "Texas", "78701", "R"), ("C-1", "A", "S", "US", "Dallas", "Texas", "75201", "R"),
         (None, None, None, None, None, None, None, None)], CUSTOMERS)
    products = spark.createDataFrame([("P-1", "Desk", "Furniture", "Tables")] * 2, PRODUCTS)
    orders = spark.createDataFrame([], ORDER_LINES)
    with pytest.raises(InconsistentExtractError):
        check_extract(Operational(customers, products, orders))
    check_extract(Operational(customers.where("city = 'Austin' OR city IS NULL"), products, orders))
