"""Building and extending the star schema from the operational tables.

The daily extract of a day is its order lines plus, once per line, the
line's customer row and product row (an all-null row when the id is
unknown). A first full load builds the dimensions from the extract of all
lines; a daily load extends them with the ids it has not seen and replaces
the day's facts, keeping every existing key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts
from tillroll.operators.keys import ascending, assign_keys
from tillroll.operators.daily import daily_orders
from tillroll.schemas import CUSTOMER_COLUMNS, LINE_KEY, ORDER_COLUMNS, PRODUCT_COLUMNS
from tillroll.session import checkpoint_root

TIME_COLUMNS = ["order_date", "year", "quarter", "month", "day"]


def _lines(order_lines: DataFrame, as_of) -> DataFrame:
    """All lines when ``as_of`` is None, else the day's lines."""
    return order_lines if as_of is None else daily_orders(order_lines, as_of)


def parent_rows(lines: DataFrame, parent: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Per line, the parent row with that id (all columns), or an all-null row."""
    return left_parent(lines.select(F.col(id_column).alias("_line_id")), parent, id_column, columns)


def left_parent(ids: DataFrame, parent: DataFrame, id_column: str, columns: list[str], keep: list[str] = ()) -> DataFrame:
    # Prefixed names keep the join unambiguous when lines and parents share a source.
    prefixed = parent.select(*[F.col(c).alias(f"_p_{c}") for c in columns])
    joined = ids.join(prefixed, F.col("_line_id") == F.col(f"_p_{id_column}"), "left")
    return joined.select(*[F.col(f"_p_{c}").alias(c) for c in columns], *keep)


def customer_extract(order_lines: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """The customers file of an extract: one customer row per line, repeats kept."""
    return parent_rows(_lines(order_lines, as_of), customers, "customer_id", CUSTOMER_COLUMNS)


def product_extract(order_lines: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """The products file of an extract: one product row per line, repeats kept."""
    return parent_rows(_lines(order_lines, as_of), products, "product_id", PRODUCT_COLUMNS)


def _distinct_parent_rows(lines: DataFrame, parent: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    # Same rows as distinct(parent_rows(...)), but the ids are made distinct
    # before the join: a customer behind a third of all lines costs one
    # partial row per input partition instead of a skewed join partition.
    ids = lines.select(id_column).distinct()
    return parent_rows(ids, parent, id_column, columns).distinct()


def time_rows(order_lines: DataFrame) -> DataFrame:
    """Observed order dates with their calendar parts; a null date gives one all-null row."""
    dates = order_lines.select("order_date").distinct()
    return dates.select("order_date", *[c.alias(n) for n, c in calendar_parts(F.col("order_date")).items()])


def build_time_dim(order_lines: DataFrame) -> DataFrame:
    """The date dimension of a first load: keys 1, 2, ... in date order, the null date last."""
    return assign_keys(time_rows(order_lines), "time_key", ascending(["order_date"]))


def build_customers_dim(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customer rows behind all lines, keyed in order of all 8 columns."""
    rows = _distinct_parent_rows(order_lines, customers, "customer_id", CUSTOMER_COLUMNS)
    return assign_keys(rows, "customer_key", ascending(CUSTOMER_COLUMNS))


def build_products_dim(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct product rows behind all lines, keyed in order of all 4 columns."""
    rows = _distinct_parent_rows(order_lines, products, "product_id", PRODUCT_COLUMNS)
    return assign_keys(rows, "product_key", ascending(PRODUCT_COLUMNS))


def natural_sales_facts(order_lines: DataFrame, customers: DataFrame, products: DataFrame, float32: bool = False) -> DataFrame:
    """Lines joined to the dimensions on natural keys, as the original load writes them.

    A line needs a date and ids present in the dimensions; an id with two
    dimension rows gives the line twice. ``float32`` narrows sales to single
    precision, as a warehouse ``FLOAT`` column of four bytes would.
    """
    cust_ids = _distinct_parent_rows(order_lines, customers, "customer_id", CUSTOMER_COLUMNS).select("customer_id")
    prod_ids = _distinct_parent_rows(order_lines, products, "product_id", PRODUCT_COLUMNS).select("product_id")
    lines = order_lines.where(F.col("order_date").isNotNull())
    joined = lines.join(cust_ids, "customer_id", "inner").join(prod_ids, "product_id", "inner")
    sales = F.col("sales").cast("float").cast("double") if float32 else F.col("sales")
    return joined.select("order_id", "order_date", "customer_id", "product_id", sales.alias("sales"))


def _keys_by_id(dim: DataFrame, id_column: str, key_name: str) -> DataFrame:
    """Each row of a dimension as its id and the smallest key of that id."""
    smallest = F.min(key_name).over(Window.partitionBy(id_column))
    return dim.where(F.col(id_column).isNotNull()).select(id_column, smallest.alias(key_name))


def keyed_facts(order_lines: DataFrame, time_dim: DataFrame, customers_dim: DataFrame, products_dim: DataFrame, start: int | Column = 1) -> DataFrame:
    """Order lines with surrogate date, customer and product keys and a new ``sales_key``.

    The lines and repeats are those of ``natural_sales_facts``, found with one
    join per dimension. Each dimension key is the smallest key carrying the
    line's date or id; ``sales_key`` follows (order_id, product_id,
    customer_id) from ``start``.
    """
    # The date dimension has one row per loaded day (bounded by the calendar).
    joined = (
        order_lines.join(F.broadcast(_min_key(time_dim, "order_date", "time_key")), "order_date")
        .join(_keys_by_id(customers_dim, "customer_id", "customer_key"), "customer_id")
        .join(_keys_by_id(products_dim, "product_id", "product_key"), "product_id")
    )
    facts = joined.select("order_id", "product_id", "customer_id", "time_key", "customer_key", "product_key", "sales")
    # Key columns after the line key only order a line that an id with two
    # dimension rows doubled.
    keyed = assign_keys(facts, "sales_key", ascending([*LINE_KEY, "time_key", "customer_key", "product_key"]), start)
    return keyed.select("sales_key", "order_id", "time_key", "customer_key", "product_key", "sales")


def loaded_lines(order_lines: DataFrame, customers: DataFrame, products: DataFrame, days) -> DataFrame:
    """Lines dated in ``days`` whose customer and product exist upstream (loadable lines)."""
    dated = order_lines.where(F.col("order_date").isin(list(days)))
    known_c = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known_p = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return dated.join(known_c, "customer_id", "left_semi").join(known_p, "product_id", "left_semi").select(*ORDER_COLUMNS)


def _next_key(dim: DataFrame, key_name: str) -> Column:
    return dim.agg(F.coalesce(F.max(key_name), F.lit(0)) + 1).scalar()


def added_time_rows(time_dim: DataFrame, order_lines: DataFrame, days) -> DataFrame:
    """Date rows a load of ``days`` adds: each day with lines and no row yet, keyed in date order."""
    seen = order_lines.where(F.col("order_date").isin(list(days))).select("order_date").distinct()
    new = seen.join(time_dim.select("order_date"), "order_date", "left_anti")
    rows = new.select("order_date", *[c.alias(n) for n, c in calendar_parts(F.col("order_date")).items()])
    return assign_keys(rows, "time_key", ascending(["order_date"]), _next_key(time_dim, "time_key"))


def _added_parent_rows(dim, key_name, id_column, columns, lines, parent) -> DataFrame:
    # An id is added on the first loaded day it appears; keys follow that day,
    # then the id, exactly as loading the days one after another would.
    first_day = lines.groupBy(id_column).agg(F.min("order_date").alias("_first_day"))
    unseen = first_day.join(dim.select(id_column).distinct(), id_column, "left_anti")
    rows = unseen.join(parent.select(*columns).distinct(), id_column, "inner")
    # Further columns only break ties between two rows of one id.
    order = [F.col("_first_day").asc(), *ascending(columns)]
    keyed = assign_keys(rows, key_name, order, _next_key(dim, key_name))
    return keyed.select(key_name, *columns)


def added_customer_rows(customers_dim, order_lines, customers, products, days) -> DataFrame:
    """Customer rows a load of ``days`` adds: ids of loaded lines the dimension lacks."""
    lines = loaded_lines(order_lines, customers, products, days)
    return _added_parent_rows(customers_dim, "customer_key", "customer_id", CUSTOMER_COLUMNS, lines, customers)


def added_product_rows(products_dim, order_lines, customers, products, days) -> DataFrame:
    """Product rows a load of ``days`` adds: ids of loaded lines the dimension lacks."""
    lines = loaded_lines(order_lines, customers, products, days)
    return _added_parent_rows(products_dim, "product_key", "product_id", PRODUCT_COLUMNS, lines, products)


def increment_time_dim(time_dim: DataFrame, order_lines: DataFrame, as_of) -> DataFrame:
    """The whole date dimension after a daily load of ``as_of``."""
    return time_dim.select("time_key", *TIME_COLUMNS).unionByName(added_time_rows(time_dim, order_lines, [as_of]))


def increment_customers_dim(customers_dim, order_lines, customers, products, as_of) -> DataFrame:
    """The whole customer dimension after a daily load of ``as_of``."""
    added = added_customer_rows(customers_dim, order_lines, customers, products, [as_of])
    return customers_dim.select("customer_key", *CUSTOMER_COLUMNS).unionByName(added)


def increment_products_dim(products_dim, order_lines, customers, products, as_of) -> DataFrame:
    """The whole product dimension after a daily load of ``as_of``."""
    added = added_product_rows(products_dim, order_lines, customers, products, [as_of])
    return products_dim.select("product_key", *PRODUCT_COLUMNS).unionByName(added)


FACT_OUT = ["sales_key", "order_id", "time_key", "customer_key", "product_key", "sales"]


def _min_key(dim: DataFrame, id_column: str, key_name: str) -> DataFrame:
    return dim.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(key_name).alias(key_name))


def load_days_facts(
    old_facts, time_dim, customers_dim, products_dim, order_lines, customers, products, days, largest_outside: int
) -> DataFrame:
    """The facts of ``days`` after loading them in ascending order, one day at a time.

    ``old_facts`` are the facts these days have so far, with their
    ``load_date``, and ``largest_outside`` is the largest key of all others.
    Dimensions must already hold the rows the load adds. Returns the new
    facts of those days with their ``load_date``. Per day: one fact per
    loadable line; each dimension key is the smallest carrying the line's
    date or id; a line keeps the smallest ``sales_key`` among the day's old
    facts with its ids; other lines get keys after the largest key existing
    at that point of the sequence, in (order_id, product_id, customer_id)
    order. Old facts of the day without a line are dropped.

    All days are computed in one pass. Only a per-day summary (one row per
    day) reaches the driver, to replay how the largest key moves from day
    to day.
    """
    days = sorted(set(days))
    spark = old_facts.sparkSession
    lines = loaded_lines(order_lines, customers, products, days)
    keyed = (
        lines.join(F.broadcast(_min_key(time_dim, "order_date", "time_key")), "order_date")
        .join(_min_key(customers_dim, "customer_id", "customer_key"), "customer_id")
        .join(_min_key(products_dim, "product_id", "product_key"), "product_id")
        .select(F.col("order_date").alias("load_date"), *LINE_KEY, "time_key", "customer_key", "product_key", "sales")
    )
    old = (
        old_facts.join(customers_dim.select("customer_key", "customer_id"), "customer_key")
        .join(products_dim.select("product_key", "product_id"), "product_key")
        .select("load_date", *LINE_KEY, "sales_key")
    )
    old_min = old.groupBy("load_date", *LINE_KEY).agg(F.min("sales_key").alias("sales_key"))
    # Stored once: the summary, the numbering and the result all read it.
    checkpoint_root(spark)
    matched = keyed.join(old_min, ["load_date", *LINE_KEY], "left").checkpoint(eager=True)
    reused = matched.where(F.col("sales_key").isNotNull())
    fresh = matched.where(F.col("sales_key").isNull()).drop("sales_key")

    # Largest key existing before each day: keys of other days, keys kept by
    # loaded days, and old keys of days not yet reloaded.
    removed = old_facts.select("load_date", "sales_key").join(reused.select("sales_key"), "sales_key", "left_anti")
    # One small summary job: per loaded day its new lines and its largest
    # removed key, plus the largest key that stays.
    none_date = F.lit(None).cast("date").alias("load_date")
    summary = (
        fresh.groupBy("load_date").agg(F.lit("fresh").alias("kind"), F.count(F.lit(1)).alias("value"))
        .unionByName(removed.groupBy("load_date").agg(F.lit("removed").alias("kind"), F.max("sales_key").alias("value")))
        .unionByName(
            reused.agg(none_date, F.lit("kept").alias("kind"), F.max("sales_key").alias("value"))
        )
        .collect()
    )
    kept_max = max(next((r.value for r in summary if r.kind == "kept"), None) or 0, largest_outside)
    removed_max = {r.load_date: r.value for r in summary if r.kind == "removed"}
    fresh_count = {r.load_date: r.value for r in summary if r.kind == "fresh"}
    bases, assigned, before = [], None, 0
    for i, day in enumerate(days):
        later_removed = max([removed_max.get(d, 0) for d in days[i:]] + [0])
        largest = max(kept_max, later_removed, assigned or 0)
        n = fresh_count.get(day, 0)
        bases.append((day, largest + 1 - before))
        if n:
            assigned = largest + n
            before += n
    base = spark.createDataFrame(bases, "load_date date, _base long")
    numbered = assign_keys(fresh, "_g", [F.col("load_date").asc(), *ascending([*LINE_KEY, "customer_key", "product_key"])], 0)
    numbered = numbered.join(F.broadcast(base), "load_date").withColumn("sales_key", F.col("_g") + F.col("_base"))
    return reused.select(*FACT_OUT, "load_date").unionByName(numbered.select(*FACT_OUT, "load_date"))
