"""Catalog, order, segment and recommendation jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from shelfwise.plans import recommend as PR
from shelfwise.plans import segments as PS
from shelfwise.plans import shop as PSh
from tests.conftest import assert_same_rows, run_duckdb

CASES = [
    ("union_order_lines", PSh.union_order_lines, PSh.UNION_ORDER_LINES_SQL),
    ("enrich_lines", PSh.enrich_lines, PSh.ENRICH_LINES_SQL),
    ("named_baskets", PSh.named_baskets, PSh.NAMED_BASKETS_SQL),
    ("order_facts", PSh.order_facts, PSh.ORDER_FACTS_SQL),
    ("filter_products", PSh.filter_products, PSh.FILTER_PRODUCTS_SQL),
    ("product_listing", PSh.product_listing, PSh.PRODUCT_LISTING_SQL),
    ("list_aisles", PSh.list_aisles, PSh.LIST_AISLES_SQL),
    ("list_departments", PSh.list_departments, PSh.LIST_DEPARTMENTS_SQL),
    ("paginate", PSh.paginate, PSh.PAGINATE_SQL),
    ("page_info", PSh.page_info, PSh.PAGE_INFO_SQL),
    ("order_line_details", PSh.order_line_details, PSh.ORDER_LINE_DETAILS_SQL),
    ("order_history", PSh.order_history, PSh.ORDER_HISTORY_SQL),
    ("product_cards", PSh.product_cards, PSh.PRODUCT_CARDS_SQL),
    ("user_purchase_features", PS.user_purchase_features, PS.USER_PURCHASE_FEATURES_SQL),
    ("user_cadence_features", PS.user_cadence_features, PS.USER_CADENCE_FEATURES_SQL),
    ("user_features", PS.user_features, PS.USER_FEATURES_SQL),
    ("standardize_features", PS.standardize_features, PS.STANDARDIZE_FEATURES_SQL),
    ("read_user_segments", PS.read_user_segments, PS.READ_USER_SEGMENTS_SQL),
    ("lookup_segment", PS.lookup_segment, PS.LOOKUP_SEGMENT_SQL),
    ("user_profile", PS.user_profile, PS.USER_PROFILE_SQL),
    ("segment_facts", PS.segment_facts, PS.SEGMENT_FACTS_SQL),
    ("segment_product_counts", PS.segment_product_counts, PS.SEGMENT_PRODUCT_COUNTS_SQL),
    ("segment_bestsellers", PS.segment_bestsellers, PS.SEGMENT_BESTSELLERS_SQL),
    ("product_frequency", PS.product_frequency, PS.PRODUCT_FREQUENCY_SQL),
    ("top_products", PS.top_products, PS.TOP_PRODUCTS_SQL),
    ("sample_per_key", PS.sample_per_key, PS.SAMPLE_PER_KEY_SQL),
    ("reorder_rates", PS.reorder_rates, PS.REORDER_RATES_SQL),
    ("basket_completion_job", PR.basket_completion_job, PR.BASKET_COMPLETION_JOB_SQL),
    ("aisle_basket_rules", PR.aisle_basket_rules, PR.AISLE_BASKET_RULES_SQL),
    ("item_to_item_job", PR.item_to_item_job, PR.ITEM_TO_ITEM_EDGES_SQL),
    ("cart_recommendations", PR.cart_recommendations, PR.CART_RECOMMENDATIONS_SQL),
    ("itemset_support", PR.itemset_support, PR.ITEMSET_SUPPORT_SQL),
    ("complete_baskets", PR.complete_baskets, PR.COMPLETE_BASKETS_SQL),
    ("completion_sweep", PR.completion_sweep, PR.COMPLETION_SWEEP_SQL),
    ("user_recommendations", PR.user_recommendations, PR.USER_RECOMMENDATIONS_SQL),
    ("visitor_recommendations", PR.visitor_recommendations, PR.VISITOR_RECOMMENDATIONS_SQL),
    ("segment_model_bundle", PR.segment_model_bundle, PR.SEGMENT_MODEL_BUNDLE_SQL),
    ("popularity_list_job", PR.popularity_list_job, PR.POPULARITY_LIST_JOB_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("sql", [PR.BASKET_COMPLETION_JOB_SQL, PR.AISLE_BASKET_RULES_SQL])
def test_level_wise_sql_is_complete(sf_dir, sql):
    """The SQL stops at a fixed itemset size; no itemset may reach it, or it would be incomplete."""
    from shelfwise.plans.mining import SQL_LEVELS

    _, rows = run_duckdb(sf_dir, f"SELECT max(len(items)) FROM ({sql})")
    assert rows[0][0] is None or rows[0][0] < SQL_LEVELS
