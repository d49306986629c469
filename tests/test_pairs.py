import os

import pytest

from featureworks.operators import baskets as B
from featureworks.plans import baskets
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pairs_match_sql(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    assert_same_rows(baskets.products_bought_together(spark, root), baskets.PRODUCTS_BOUGHT_TOGETHER_SQL, root,
                     ["basket_orders", "basket_lines"])


def test_pairs_of_four_orders(spark):
    orders = spark.createDataFrame([(i,) for i in range(1, 5)], "order_id long")
    lines = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (3, 2), (3, 3), (4, 1), (4, 2), (9, 1), (9, 3)],
                                  "order_id long, product_id int")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in B.products_bought_together(orders, lines).collect()}
    assert set(rows) == {(1, 2), (2, 3)} and rows[1, 2] == pytest.approx((2, 0.5, 2 / 3, 2 / 3, 8 / 9))
