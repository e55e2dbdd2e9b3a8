"""Market-basket jobs against brute-force DuckDB SQL on the same tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import mining as PM
from tests.conftest import assert_same_rows

CASES = [
    ("baskets", PM.baskets, PM.BASKETS_SQL),
    ("item_supports", PM.item_supports, PM.ITEM_SUPPORTS_SQL),
    ("encode_baskets", PM.encode_baskets, PM.ENCODE_BASKETS_SQL),
    ("frequent_itemsets", PM.frequent_itemsets, PM.FREQUENT_ITEMSETS_SQL),
    ("association_rules", PM.association_rules, PM.ASSOCIATION_RULES_SQL),
    ("filter_rules", PM.filter_rules, PM.FILTER_RULES_SQL),
    ("rule_metrics", PM.rule_metrics, PM.RULE_METRICS_SQL),
    ("positive_rules", PM.positive_rules, PM.POSITIVE_RULES_SQL),
    ("item_affinity", PM.item_affinity, PM.ITEM_AFFINITY_SQL),
    ("mine_relations", PM.mine_relations, PM.MINE_RELATIONS_SQL),
    ("multi_item_relations", PM.multi_item_relations, PM.MULTI_ITEM_RELATIONS_SQL),
    ("rule_coverage", PM.rule_coverage, PM.RULE_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)
