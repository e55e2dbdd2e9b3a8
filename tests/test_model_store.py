"""Stored models: reuse with the same parameters, a new version otherwise."""

from __future__ import annotations

from shelfwise.plans import recommend as PR
from shelfwise.sources import model_store as Store


def test_store_reuses_and_versions(spark, tmp_path):
    store = str(tmp_path / "rules")
    calls = []

    def compute(value):
        def run():
            calls.append(value)
            return spark.createDataFrame([(value,)], "x int")
        return run

    first, reused = Store.load_or_compute(spark, store, {"min_support": 0.1}, compute(1))
    assert not reused and [r.x for r in first.collect()] == [1]
    again, reused = Store.load_or_compute(spark, store, {"min_support": 0.1}, compute(2))
    assert reused and [r.x for r in again.collect()] == [1] and calls == [1]
    other, reused = Store.load_or_compute(spark, store, {"min_support": 0.2}, compute(3))
    assert not reused and [r.x for r in other.collect()] == [3]
    assert [r.x for r in Store.current_version(spark, store).collect()] == [3]
    assert [r.x for r in Store.load_version(spark, store, {"min_support": 0.1}).collect()] == [1]
    Store.load_or_compute(spark, store, {"min_support": 0.1}, compute(4))
    assert [r.x for r in Store.current_version(spark, store).collect()] == [1]


def test_completion_rules_are_reused(spark, sf_dir, tmp_path):
    store = str(tmp_path / "completion")
    rules, reused = PR.basket_completion_rules(spark, sf_dir, store)
    n = rules.count()
    again, reused_again = PR.basket_completion_rules(spark, sf_dir, store)
    assert not reused and reused_again and again.count() == n


def test_carts_are_served_from_the_stored_edges(spark, sf_dir, monkeypatch):
    edges = PR.item_to_item_job(spark, sf_dir)
    store, params = PR._edge_version(spark, sf_dir)
    assert Store.current_version(spark, store).count() == edges.count()
    expected = sorted(PR.cart_recommendations(spark, sf_dir).collect())

    def no_mining(tables):
        raise AssertionError("mined although a table is stored")

    monkeypatch.setattr(PR, "item_to_item_edges", no_mining)
    assert expected and sorted(PR.cart_recommendations(spark, sf_dir).collect()) == expected


def test_empty_edges_are_stored_and_served(spark, sf_dir, tmp_path, monkeypatch):
    empty = spark.createDataFrame([], "item bigint, related_item bigint, confidence double")
    monkeypatch.setattr(PR, "output_root", lambda spark: str(tmp_path))
    monkeypatch.setattr(PR, "item_to_item_edges", lambda tables: empty)
    assert PR.item_to_item_job(spark, sf_dir).columns == empty.columns
    assert PR.cart_recommendations(spark, sf_dir).count() == 0


def test_segment_model_is_found_again(spark, sf_dir):
    best = PR.segment_model_bundle(spark, sf_dir)
    store = f"{PR.output_root(spark)}/segment_model"
    assert Store.current_version(spark, store, "segment_products").count() == best.count() > 0
    assert Store.current_version(spark, store, "user_segments").columns == ["user_id", "cluster"]
