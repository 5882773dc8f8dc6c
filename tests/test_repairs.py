from collections import Counter

from conftest import assert_same_rows, data_dir, duck
from tillroll.operators.categories import preferred_spellings, with_spellings
from tillroll.operators.quality import lost_amounts
from tillroll.plans import repairs


def test_lost_amounts(spark):
    nan, inf = float("nan"), float("inf")
    amounts = [1.5, 0.0, -3.0, None, nan, inf, -inf, 1e14, -1e14, 99_999_999_999_999.0]
    lines = spark.createDataFrame([(f"o{i}", "p", None if i == 3 else "c", a) for i, a in enumerate(amounts)], "order_id string, product_id string, customer_id string, sales double")
    facts = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "sales_key long, sales double")
    reasons = {3: "null", 4: "nan", 5: "infinite", 6: "infinite", 7: "too_large", 8: "too_large"}
    want = [("order_lines", [f"o{i}", "p", None if i == 3 else "c"], r) for i, r in reasons.items()] + [("sales_facts", [str(i)], r) for i, r in reasons.items()]
    assert sorted(map(tuple, lost_amounts(lines, facts).collect()), key=str) == sorted(want, key=str)
    for scale in ("sf0.001", "odd"):
        assert_same_rows(repairs.lost_amounts(spark, data_dir(scale)), duck(data_dir(scale)), repairs.LOST_AMOUNTS_SQL)


def test_each_category_gets_its_most_common_spelling(spark):
    names = ["Office", "office", "office", " OFFICE ", "A\u00a0\u2003b", "a b", "Caf\u00e9", "Cafe", None, "", " ", "X\ty", "x y", "x y"]
    products = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "product_id int, category string")

    def folded(name):
        return " ".join(name.lower().split())

    counts = Counter(n for n in names if n is not None)
    best = {f: min((n for n in counts if folded(n) == f), key=lambda n: (-counts[n], n)) for f in map(folded, counts)}
    replaced = preferred_spellings(products, "category")
    fixed = with_spellings(products, {"category": replaced})
    assert {r["product_id"]: r["category"] for r in fixed.collect()} == {i: n if n is None else best[folded(n)] for i, n in enumerate(names)}
    assert {r["spelling"]: r["products"] for r in replaced.collect()} == {n: c for n, c in counts.items() if best[folded(n)] != n}
    assert preferred_spellings(fixed, "category").collect() == []


def test_merged_products_have_one_spelling(spark):
    found = repairs.unify_categories(spark, data_dir("sf0.001"))
    assert found.columns == ["product_id", "product_name", "category", "sub_category"]
    assert all(preferred_spellings(found, c).isEmpty() for c in ("category", "sub_category"))
