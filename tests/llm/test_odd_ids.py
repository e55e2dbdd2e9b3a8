"""Null and repeated ids, ranges of documents, texts without letters: every row gets its own result."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import fingerprints, language, mixing, near_duplicates, passages, suffixes


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up rows: two texts under one id, full repeats, null ids, and a passage that most texts share."""
    rng = random.Random(12)
    shared = words(rng, 40)
    texts = [words(rng, 30) + " " + shared, shared + " " + words(rng, 300), "short", None]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[0]), (None, texts[2]), (None, None), (7, texts[3]), (2, words(rng, 90))]
    return [(i, text, ["b", None][k % 2], 1) for k, (i, text) in enumerate(rows)]


@pytest.fixture(scope="module")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, "doc_id bigint, text string, source string, number int")


def test_repeats_with_null_and_repeated_ids(odd_documents, odd_rows):
    """The results are those of the same texts with ids of their own."""
    order = sorted(odd_rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or ""))
    plain = odd_documents.sparkSession.createDataFrame([(k, r[1]) for k, r in enumerate(order)], "doc_id bigint, text string")
    for operator in (suffixes.remove_repeated_strings, passages.remove_repeated_passages):
        want = sorted((str(order[r["doc_id"]][0]), *tuple(r)[1:]) for r in operator(plain).collect())
        got = sorted((str(r["doc_id"]), *tuple(r)[1:]) for r in operator(odd_documents).collect())
        assert got == want and sum(r[2] for r in got) > 0


def test_mix_with_null_and_repeated_ids(odd_documents, odd_rows):
    got = mixing.words_taken(odd_documents, block_words=8).collect()
    assert sorted(r["size"] for r in got) == sorted(len((text or "").split()) for _, text, *_ in odd_rows)
    assert all((0 < r["taken"] <= 2 * r["size"]) or r["size"] == 0 for r in got if r["size"] > 16)
    for source in {r["target"]: 0 for r in got}:
        assert abs(sum(r["taken"] for r in got if r["target"] == source) - source) <= 16


def test_stages_with_null_and_repeated_ids(spark, odd_documents, small_dir):
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, odd_documents, small_dir)
        assert out.count() > 0 and (name == "packing" or out.columns == odd_documents.columns)


def test_near_duplicates_without_ids(odd_documents):
    got = sorted(map(str, near_duplicates.group_near_duplicates(odd_documents).where("doc_id IS NULL").select("group_id", "kept").collect()))
    assert got == ["Row(group_id=5, kept=False)", "Row(group_id=7, kept=False)", "Row(group_id=None, kept=True)"]


@pytest.mark.parametrize("range_bytes", [100, 1000, 1 << 25])
def test_edited_copies_take_the_next_text(spark, odd_rows, range_bytes):
    rng = random.Random(13)
    rows = [(i, words(rng, rng.randint(0, 60)) + "é🎉" * (i % 3)) for i in rng.sample(range(-500, 10**12), 60)]
    rows += [(rows[0][0], "zz again"), (None, "no id"), (10**13, None), (10**14, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    order = sorted(((i, text or "") for i, text in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1].encode()))
    want = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        want.append((str(i), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprints.compare_with_edited(table, range_bytes).collect()
    assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"]) for r in got) == sorted(want)


def test_likeness_of_edited_copies_equals_that_of_their_signatures(spark):
    rng = random.Random(14)
    texts = {i: "the " + words(rng, 20 + i) for i in range(8)} | {8: "", 9: "the same", 10: "the same"}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    edit = {i: t[: len(t) - len(t) // 4] + texts[(i + 1) % len(texts)][: len(t) // 4] for i, t in texts.items()}
    both = spark.createDataFrame([(i, t, edit[i]) for i, t in texts.items()], "id bigint, text string, edited string")
    sets = {r[0]: (set(r[1]), set(r[2])) for r in both.select("id", fingerprints.signatures(F.col("text")), fingerprints.signatures(F.col("edited"))).collect()}
    like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for r in fingerprints.compare_with_edited(table).collect():
        own, edited = sets[r["doc_id"]]
        assert r["near_edited"] == pytest.approx(like(own, edited))
        assert r["near_next"] == pytest.approx(like(own, sets[(r["doc_id"] + 1) % len(texts)][0]))
        assert {r["fingerprint"][k : k + 16] for k in range(0, len(r["fingerprint"]), 16)} == {f"{h % 2**64:016X}" for h in own}


def test_language_of_texts_without_letters(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat", "en"), ("der Hund", "de"), *[(t, None) for t in (None, "", " \n", "½ ² ① Ⅷ", "123 _")]])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(table, F.lit(True)).collect()}
    assert {i: got[i] for i in range(2, 7)} == dict.fromkeys(range(2, 7), "und") and {got[0], got[1]} <= {"en", "de"}
