"""Inputs of unusual size or form: wide baskets, wide fields, damaged carts, few distinct points."""

from __future__ import annotations
from shelfwise.operators.mining import frequent_itemsets
from shelfwise.operators.segments import lloyd_fixed_point
from shelfwise.sources.files import parse_transactions


def test_single_basket_threshold_gives_every_subset(spark):
    baskets = [(0, list(range(12)))] + [(i, [i % 12]) for i in range(1, 100)]
    df = spark.createDataFrame(baskets, "order_id bigint, items array<bigint>")
    assert frequent_itemsets(df, min_support=0.01).count() == 2**12 - 1


def test_quoted_field_of_any_width(spark):
    wide = "a\tb" * 40_000
    df = spark.createDataFrame([(f'x\t"{wide}"\t"say ""hi"""\t',)], "line string")
    assert parse_transactions(df).first()["items"] == ["x", wide, 'say "hi"', ""]


def test_fewer_distinct_points_than_clusters_ends(spark):
    points = spark.createDataFrame([(0.0,), (0.0,), (4.0,)], "x double")
    centres = lloyd_fixed_point(points, [[1.0], [1.0], [1.0]], ["x"])
    assert {0.0, 4.0} <= {c[0] for c in centres}
