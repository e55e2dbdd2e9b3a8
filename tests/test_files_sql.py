"""File and integrity jobs against DuckDB SQL and plain-Python readers."""

from __future__ import annotations

import csv
import io
import json
import math

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import files as PF
from shelfwise.plans import mining as PM
from shelfwise.sources import files as Files
from shelfwise.tables import read_table
from tests.conftest import assert_same_rows

CASES = [
    ("write_pair_rules_tsv", PF.write_pair_rules_tsv, PF.WRITE_PAIR_RULES_TSV_SQL),
    ("write_relations_json", PF.write_relations_json, PF.WRITE_RELATIONS_JSON_SQL),
    ("constraint_check", PF.constraint_check, PF.CONSTRAINT_CHECK_SQL),
    ("cascade_delete", PF.cascade_delete, PF.CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


def test_constraint_check_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(PF.constraint_check(spark, odd), odd, PF.CONSTRAINT_CHECK_SQL)


def _csv_fields(line: str) -> list[str]:
    if line == "":
        return [""]
    return next(csv.reader(io.StringIO(line), delimiter="\t", quotechar='"', doublequote=True))


def test_transactions_match_csv_module(spark, sf_dir):
    got = {r.line_no: list(r.items) for r in PF.read_transactions(spark, sf_dir).collect()}
    lines = read_table(spark, sf_dir, "basket_file").collect()
    assert got == {r.line_no: _csv_fields(r.line) for r in lines}


def test_transaction_golden_lines(spark):
    # Made-up lines: plain, blank, trailing tab, quoted tab and doubled quotes.
    rows = [(1, "a\tb"), (2, ""), (3, "c\td\te"), (4, "x\t"), (5, '"p\tq"\t"say ""hi"""'), (6, "\t\t")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    got = {r.line_no: list(r.items) for r in Files.parse_transactions(df).collect()}
    assert got == {1: ["a", "b"], 2: [""], 3: ["c", "d", "e"], 4: ["x", ""], 5: ["p\tq", 'say "hi"'], 6: ["", "", ""]}


def test_export_records_leave_out_missing(spark, sf_dir):
    got = {r.order_id: json.loads(r.record) for r in PF.export_records_json(spark, sf_dir).collect()}
    rows = read_table(spark, sf_dir, "shop_orders").collect()
    assert len(got) == len(rows)
    for r in rows:
        want = {k: v for k, v in r.asDict().items() if v is not None and not (isinstance(v, float) and math.isnan(v))}
        rec = got[r.order_id]
        assert set(rec) == set(want)
        assert all(rec[k] == want[k] for k in want)
        assert None not in rec.values()


def test_relations_json_is_one_object_per_line(spark, tmp_path):
    df = spark.createDataFrame(
        [([1, 2], 0.5, [([1], [2], 0.8, 1.2)])],
        "items array<bigint>, support double, "
        "ordered_statistics array<struct<items_base:array<bigint>,items_add:array<bigint>,confidence:double,lift:double>>",
    )
    Files.write_relations_json(df, str(tmp_path / "rel"))
    text = "".join(p.read_text() for p in (tmp_path / "rel").glob("part-*"))
    obj = json.loads(text.strip())
    assert obj == {"items": [1, 2], "support": 0.5,
                   "ordered_statistics": [{"items_base": [1], "items_add": [2], "confidence": 0.8, "lift": 1.2}]}


def test_pair_rule_numbers_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame(
        [([1], [2], 1 / 512, 0.123456785, 2.0)],
        "antecedent array<bigint>, consequent array<bigint>, support double, confidence double, lift double",
    )
    row = Files.pair_rules(df).first()
    assert (row.support, row.confidence, row.lift) == ("0.00195312", format(0.123456785, ".8f"), "2.00000000")


def test_mine_relations_rejects_non_positive_support(spark, sf_dir):
    from shelfwise.operators import mining as M

    with pytest.raises(ValueError):
        M.mine_relations(PM.product_basket_items(spark, sf_dir), 0.0)


def test_nested_json_export(spark):
    # Made-up rows: a nested list with a null field and a non-object, a
    # nested object, a date and a missing number.
    rows = [(1, '[{"a":1,"b":null},3]', "2026-03-01", 2.5), (2, '{"a":null}', None, float("nan"))]
    df = spark.createDataFrame(rows, "id long, payload string, day string, x double").withColumn(
        "day", F.to_date("day")
    )
    got = {r.id: json.loads(r.record) for r in Files.json_records(df, "id", nested=("payload",)).collect()}
    assert got == {1: {"id": 1, "payload": [{"a": 1}], "day": "2026-03-01", "x": 2.5}, 2: {"id": 2, "payload": {"a": None}}}
    kept = {r.id: json.loads(r.record) for r in Files.json_records(df, "id", drop_nulls=False).collect()}
    assert kept[2] == {"id": 2, "payload": '{"a":null}', "day": None, "x": None}
