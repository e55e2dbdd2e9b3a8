"""Token ids, vector codes and the filter audit against libraries, brute force and SQL."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from shelfwise.llm import filter_audit, sentence_pieces, vector_codes
from shelfwise.llm.tables import read_table


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_model()


def made_up_texts() -> list[str | None]:
    """Null, empty, blank, and texts of letters, signs, blanks and characters without a piece."""
    rng = random.Random(7)
    signs = "abeé▁  \n\t🎉中文12.,²the in\x00ﬁ①Aß﷐"
    return [None, "", " ", "   ", "a" * 3000, "▁▁a", "<s> a</s>", "².", *["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(700)]]


def test_ids_and_texts_equal_those_of_the_library(spark, model):
    texts = made_up_texts()
    rows = [(None if i == 3 else i // 2, text, "clash") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").coalesce(1)
    tokens = sentence_pieces.encode_texts(documents, model)
    got = sentence_pieces.decode_texts(tokens, model).collect()
    library = sentence_pieces.PieceVocabulary(model).library
    assert [r["doc_id"] for r in got] == [doc_id for doc_id, _, _ in rows]
    for text, row in zip(texts, got):
        ids = library.encode(text or "")
        assert (row["ids"], row["text"], row["as_library"]) == (ids, library.decode(ids), True)


def test_any_ids_decode_as_in_the_library(model):
    vocabulary, rng = sentence_pieces.PieceVocabulary(model), random.Random(8)
    for _ in range(3000):
        ids = [rng.randrange(rng.choice([3, 260, 32000])) for _ in range(rng.randint(0, 9))]
        assert vocabulary.decode(np.array(ids, dtype=int)) == vocabulary.library.decode(ids)


def test_encoded_documents_digests(spark, small_dir):
    table = sentence_pieces.encoded_documents(spark, small_dir).toPandas().set_index("doc_id")
    library = sentence_pieces.PieceVocabulary(sentence_pieces.read_model()).library
    documents = read_table(spark, small_dir, "documents").collect()
    assert len(table) == len(documents) > 0
    for row in documents:
        ids, got = library.encode(row["text"] or ""), table.loc[row["doc_id"]]
        assert got["n_tokens"] == len(ids)
        assert got["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry, in Python integers."""
    whole = [(i, label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows]
    size = len(whole[0][2]) // parts
    cut = lambda v: [tuple(v[p * size : (p + 1) * size]) for p in range(parts)]
    first = sorted(whole, key=lambda r: (r[0] is None, r[0] or 0, r[2]))[:entries]
    books = [list(b) for b in zip(*[cut(v) for _, _, v in first])]
    near = lambda book, x: min((sum((a - b) ** 2 for a, b in zip(e, x)), j) for j, e in enumerate(book))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, _, v in whole:
            for p, x in enumerate(cut(v)):
                groups[p, near(books[p], x)[1]].append(x)
        for (p, j), members in groups.items():
            books[p][j] = tuple(sum(c) // len(members) for c in zip(*members))
    out = {}
    for i, label, v in whole:
        found = [near(books[p], x) for p, x in enumerate(cut(v))]
        out[i] = ("".join(f"{j:02x}" for _, j in found), sum(d for d, _ in found), label)
    return out, hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()


@pytest.mark.parametrize("n, entries", [(300, 64), (9, 64), (200, 5)])
def test_vector_codes_equal_brute_force(spark, n, entries):
    rng = np.random.default_rng(n)
    rows = [(int(i), [None, 1, 2][i % 3], np.round(rng.normal(0, 0.02, 8), 3).tolist()) for i in rng.permutation(n) * 3 - 7]
    odd = [(1000, 1, None), (1001, 1, []), (-99, 1, [float("nan")] * 8), (-98, 1, [float("inf")] * 8), (-97, None, [None] * 8), (-96, 1, [0.1])]
    schema = "vec_id bigint, label int, embedding array<double>"
    got = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, schema), parts=4, entries=entries).collect()
    want, digest = plain_codes(rows, 4, entries, 2)
    by_label = defaultdict(int)
    for _, error, label in want.values():
        by_label[label] += error
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == {i: (code, e, by_label[label], digest) for i, (code, e, label) in want.items()}


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id bigint, label int, embedding array<float>, code string"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, [0.5] * 5, "x"), (1, None, [0.5] * 5, "x"), (1, None, [1e30] * 5, "x")]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=2).collect()
    assert sorted((r["vec_id"] is None, r["error"]) for r in got) == [(False, 0), (False, 0), (True, 0)]


def test_filter_audit_equals_sql(spark, data_root):
    for folder in ("sf0.001", "sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        if not os.path.isdir(base):
            continue
        con = duckdb.connect()
        for table in ("documents", "labels"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
        want = con.sql(filter_audit.AUDITED_FILTERS_SQL).fetchall()
        got = filter_audit.audited_filters(spark, base)
        assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 0


def test_filter_audit_of_odd_rows(spark):
    """Null and repeated ids and texts, null sources, several labels for a document."""
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good, "a", 0), (None, good, None, 0), (2, good, "", 0), (3, None, "a", 0), (4, "", "a", 0), (4, "", "a", 0), (5, "A $", "b", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mask int")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    masks = {(r["part"], r["mask"]): (r["n"], r["good"], r["toxic"]) for r in filter_audit.count_masks(documents, labels).where("n > 0").collect()}
    assert masks == {("a", 0): (1, 1, 1), ("", 16): (2, 0, 0), ("a", 1): (1, 0, 0), ("a", 17): (2, 0, 0), ("b", 13): (1, 0, 0)}
    steps = filter_audit.audit_orders(filter_audit.count_masks(documents, labels))
    assert steps.count() == 3 * 120 * 5
    assert filter_audit.audit_orders(filter_audit.count_masks(documents.limit(0), labels)).count() == 0
