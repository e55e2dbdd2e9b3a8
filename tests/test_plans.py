"""Physical plan properties that keep the jobs fast at scale."""

from __future__ import annotations

import pytest

from shelfwise.plans import carts as PC
from shelfwise.plans import files as PF
from shelfwise.plans import mining as PM
from shelfwise.plans import recommend as PR
from shelfwise.plans import segments as PS
from shelfwise.plans import shop as PSh


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "association_rules": PM.association_rules,
    "mine_relations": PM.mine_relations,
    "item_affinity": PM.item_affinity,
    "complete_baskets": PR.complete_baskets,
    "cart_recommendations": PR.cart_recommendations,
    "user_recommendations": PR.user_recommendations,
    "visitor_recommendations": PR.visitor_recommendations,
    "itemset_support": PR.itemset_support,
    "order_history": PSh.order_history,
    "product_listing": PSh.product_listing,
    "segment_bestsellers": PS.segment_bestsellers,
    "sample_per_key": PS.sample_per_key,
    "user_features": PS.user_features,
    "cart_state": PC.cart_state,
    "orders_from_cart_events": PC.orders_from_cart_events,
    "constraint_check": PF.constraint_check,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_nested_loops(spark, small_dir, name):
    plan = executed_plan(JOBS[name](spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_pair_sweep_reads_its_pairs_from_a_checkpoint(spark, small_dir):
    # The bounded item pairs are enumerated once, in the checkpoint job; the
    # completion plan itself pairs nothing.
    plan = executed_plan(PR.completion_sweep(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["cart_state", "orders_from_cart_events", "user_features", "segment_bestsellers"])
def test_aggregates_hash_rather_than_sort(spark, small_dir, name):
    assert "SortAggregate" not in executed_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize("name", ["sample_per_key", "segment_bestsellers", "order_history", "product_listing"])
def test_top_n_per_key_is_limited_before_the_shuffle(spark, small_dir, name):
    assert "WindowGroupLimit" in executed_plan(JOBS[name](spark, small_dir))


def test_filters_reach_the_scan(spark, small_dir):
    plan = executed_plan(PSh.order_line_details(spark, small_dir))
    assert "EqualTo(eval_set,train)" in plan
    plan = executed_plan(PSh.filter_products(spark, small_dir))
    assert "EqualTo(aisle_id,54)" in plan


def test_pair_rules_are_read_back_from_the_written_file(spark, small_dir):
    plan = executed_plan(PF.write_pair_rules_tsv(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "FileScan csv" in plan
