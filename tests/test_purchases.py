"""Purchase groups against a plain-Python grouping of made-up orders."""

import os

from linkgraph.plans.purchases import purchase_groups


def test_groups_of_linked_customers_and_parts(spark, tmp_dir):
    orders = [(1, 7), (2, 8), (3, 5), (4, None), (5, 9)]
    lines = [(1, 7, 50), (2, 7, 50), (3, 1, 60), (3, 1, 60), (4, 7, 50), (5, 2, 49), (6, 7, 50), (5, None, 50)]
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long").write.parquet(os.path.join(tmp_dir, "orders.parquet"))
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long, l_quantity int").write.parquet(
        os.path.join(tmp_dir, "lineitem.parquet"))
    got = sorted(map(tuple, purchase_groups(spark, tmp_dir).collect()))
    assert got == [("customer", 5, 5), ("customer", 7, 7), ("customer", 8, 7), ("part", 1, 5), ("part", 7, 7)]
