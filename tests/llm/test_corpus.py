"""Corpus operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import archives, embedding_links, fingerprints, language, mixing, near_duplicates, packing, passages, quality, suffixes
from shelfwise.llm.components import components
from shelfwise.llm.tables import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, runs string, pass int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "und", "é"]) if rng.random() < 0.3 else "".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(n))


def made_up_texts() -> list[str | None]:
    """Null, empty, blank, tiny, repetitive, long, copied, edited and overlapping texts."""
    rng = random.Random(4)
    base, shared, long = prose(rng, 120), prose(rng, 50), prose(rng, 6000)
    words = base.split()
    edited = " ".join(words[:60] + ["changed"] + words[61:])
    mixed = [prose(rng, 40) + " " + shared + "\n" + prose(rng, 30) for _ in range(4)]
    return [None, "", " \n\t", "a", "a" * 500, "ab " * 300, long, base, base, edited, *mixed, shared + " " + shared, *[prose(rng, 90) for _ in range(12)]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i - 5, t, "en" if i % 2 else None, [None, "b", "a"][i % 3], 0, i, "x", i) for i, t in enumerate(made_up_texts())]
    return stored(spark.createDataFrame(rows, SCHEMA), "made-up-documents")


@pytest.fixture(scope="module")
def by_id(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.orderBy("doc_id").collect()}


def rows_of(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_strings(documents, by_id):
    got, seen = rows_of(suffixes.remove_repeated_strings(documents)), set()
    for i, text in by_id.items():
        raw = text.encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        assert tuple(got[i])[1:] == (len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())


def test_repeated_passages(documents, by_id):
    got = rows_of(passages.remove_repeated_passages(documents))
    words = {i: t.encode().split() for i, t in by_id.items()}
    count = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for i, w in words.items():
        gone = [any(count[tuple(w[k : k + 35])] > 1 for k in range(max(0, j - 34), min(j, len(w) - 35) + 1)) for j in range(len(w))]
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        assert tuple(got[i])[1:] == (len(w), sum(gone), hashlib.sha256(kept).hexdigest())


def test_near_duplicate_groups(documents, by_id):
    got = rows_of(near_duplicates.group_near_duplicates(documents))
    ids, plain = list(by_id), near_duplicates.Weights({})
    group = {i: i for i in ids}
    for k, b in enumerate(ids):
        for a in ids[:k]:
            same = by_id[a] == by_id[b] or by_id[b].split() and near_duplicates.weighted_jaccard(plain.of(by_id[a]), plain.of(by_id[b])) >= 0.8
            if same and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert {i: r["group_id"] for i, r in got.items()} == group


def test_near_duplicates_among_many_pages_of_one_template(spark):
    rng = random.Random(8)
    template, pages = prose(rng, 160), []
    for _ in range(300):
        own = prose(rng, 40).split()
        pages += [" ".join([template, *own]), " ".join([template, *own[:24], *prose(rng, 16).split()])]
    of = [near_duplicates.Weights({}).of(t) for t in pages]
    assert near_duplicates.weighted_jaccard(of[0], of[2]) < 0.7 < 0.8 < near_duplicates.weighted_jaccard(of[0], of[1]) < 0.86
    table = spark.createDataFrame(list(enumerate(pages)), "doc_id bigint, text string")
    got = rows_of(near_duplicates.group_near_duplicates(table))
    assert [got[i]["group_id"] for i in range(len(pages))] == [i - i % 2 for i in range(len(pages))]


def test_shingle_weights_do_not_depend_on_how_documents_are_split(spark):
    rng = random.Random(9)
    shared = prose(rng, 20)
    pages = [prose(rng, 30) + (" " + shared if i % 4 == 0 else "") for i in range(24)]
    weights = near_duplicates.common_shingles(spark.createDataFrame([(t,) for t in pages], "text string").repartition(24))
    counts = Counter(int(h) for t in pages for h in near_duplicates.shingles(t)[0])
    exact = near_duplicates.Weights({h: n / len(pages) for h, n in counts.items() if n >= 2})
    assert len(exact.hashes) >= 16 and weights.hashes.tolist() == exact.hashes.tolist() and weights.idf.tolist() == exact.idf.tolist()


def test_mix_keeps_targets_and_passes(documents, by_id):
    taken, sized = mixing.mix(documents, block_words=8, shard_slots=100)
    words = {r["doc_id"]: r["n"] for r in taken.groupBy("doc_id").agg({"words": "sum"}).toDF("doc_id", "n").collect()}
    totals: dict = {}
    for r in sized.collect():
        assert r["size"] == len(by_id[r["doc_id"]].encode().split()) and words.get(r["doc_id"], 0) <= 2 * r["size"]
        totals.setdefault(r["source_no"], [r["target"], 0])[1] += words.get(r["doc_id"], 0)
    assert all(abs(t - n) <= 16 for t, n in totals.values())
    assert mixing.mixed_documents(documents).columns == documents.columns


def test_source_targets_share_what_small_sources_cannot_give():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2]) == pytest.approx([200, 250 / 3, 500 / 3])
    n = np.full(1000, 1000)
    assert sorted(mixing.permuted(np.arange(1000), n, n)) == list(range(1000))


def test_packing_is_a_round_trip(documents, by_id):
    encoder = packing.WordEncoder(packing.read_vocabulary())
    rows = packing.pack(packing.token_pieces(documents, packing.read_vocabulary(), 256), 256).collect()
    for i, text in by_id.items():
        ids, at = encoder.encode(text) + b"\0" * 4, 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[4 * at : 4 * (at + r["length"])])
            at += r["length"]
        assert 4 * at == len(ids)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= 1.05 * sum(ends.values()) / 256 + 1


def test_token_ids_equal_those_of_the_tokenizer():
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, rng = packing.WordEncoder(packing.read_vocabulary(), max_words=50), random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "B", " ", "  ", "\n", "é", "'s", "12", "!!", " ", "漢", " x", "<|endoftext|>"], k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    near = base[:20] + 0.05 * rng.standard_normal((20, 16))
    vectors = [v.tolist() for v in [*base, *near, base[0], 2 * base[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    got = {r["vec_id"]: r for r in embedding_links.link_vectors(spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    assert [got[i]["n_links"] for i in range(len(x))] == links.sum(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(x), len(got)))
    assert got[40]["component_id"] == 0 and not got[40]["kept"]


def test_vectors_without_an_id_stay(spark):
    rows = [(None, None), (None, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, None)]
    got = embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 1, 1, True)", "(2, 1, 1, False)", "(3, 0, 3, True)", "(None, 0, None, True)", "(None, 0, None, True)"]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(99, i) for i in range(50, 90)] + [(200, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(31)} | {i: 50 for i in [*range(50, 90), 99]}


def test_fingerprints_follow_the_text(spark, documents):
    sets = documents.select("doc_id", fingerprints.signatures(documents["text"]).alias("h"))
    hashes = {r["doc_id"]: set(r["h"] or []) for r in sets.collect()}
    base, copy, edited, other = (hashes[3 * i - 5] for i in (7, 8, 9, 20))
    assert base == copy and len(base & edited) / len(base | edited) > 0.9 and len(base & other) / len(base | other) < 0.2


def test_short_texts_without_common_words_keep_most_of_their_fingerprint(spark):
    rng = random.Random(10)
    words = [["".join(rng.choices("bcdfgh", k=6)) for _ in range(5)] for _ in range(40)]
    table = spark.createDataFrame([(" ".join(w[:4]), " ".join(w)) for w in words], "a string, b string")
    likeness = fingerprints.likeness(fingerprints.signatures(table["a"]), fingerprints.signatures(table["b"]))
    assert {r[0] for r in table.select(likeness).collect()} == {0.8}


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_alike_documents_equal_brute_force(spark, least):
    rng = random.Random(11)
    pages = [None, "", "a"]
    for n in (5, 30, 80):
        words = prose(rng, n).split()
        pages += [" ".join(words[k:] + prose(rng, k // 2).split()) for k in range(0, n // 2, max(1, n // 16))]
    pages += pages[3:6]
    table = spark.createDataFrame(list(enumerate(pages)), "doc_id bigint, text string")
    classes: dict = {}
    for r in table.select("doc_id", fingerprints.signatures(F.coalesce("text", F.lit(""))).alias("h")).orderBy("doc_id").collect():
        classes.setdefault(frozenset(r["h"]), r["doc_id"])
    sets = [(i, h) for h, i in classes.items() if h]
    alike = {(a, b): len(x & y) / len(x | y) for a, x in sets for b, y in sets if a < b}
    got = [tuple(r) for r in fingerprints.alike_documents(table, least).collect()]
    assert len(got) > 5 and sorted(got) == sorted((*ids, j) for ids, j in alike.items() if j >= least)


def test_arc_to_warc_round_trip(spark, tmp_path):
    payloads = [b"", b"\xff\x00\r\n\r\nWARC/1.0", b"same", b"same", b""]
    about = b"1 0 crawl\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = b"filedesc://a.arc 0.0.0.0 20260301000000 text/plain %d\n%s" % (len(about), about)
    for i, p in enumerate(payloads):
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(p), p)
        arc += b"http://a/%d 192.0.2.1 20260301120000 text/html %d\n%s\n" % (i, len(block), block)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(arc)
    records = archives.read_arc(spark, str(tmp_path / "arc"))
    archives.write_warc(archives.convert(records, order_by=records["url"], min_revisit_bytes=1), str(tmp_path / "warc"))
    got = sorted(archives.read_warc(spark, str(tmp_path / "warc")).collect(), key=lambda r: r["url"])
    assert [r["record_type"] for r in got] == ["response", "response", "response", "revisit", "response"]
    assert [r["payload_digest"] for r in got] == [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
    assert got[3]["refers_to"] == got[2]["record_id"] and got[3]["payload_bytes"] == 4 and bytes(got[1]["payload"]) == payloads[1]


def test_held_out_accuracy(spark, sf_dir):
    scores = quality.quality_scores(spark, sf_dir).where("held_out").join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
    assert scores.selectExpr("avg(cast(predicted = quality as int))").first()[0] >= 0.95
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf_dir).where("held_out").join(truth, "doc_id")
    assert found.selectExpr("avg(cast(lang_pred = lang as int))").first()[0] >= 0.95


def test_stages_keep_the_columns_and_take_empty_tables(spark, documents, sf_dir):
    for name, stage in corpus_pipeline.STAGES:
        for docs in (documents, documents.limit(0)):
            out = stage(spark, docs, sf_dir)
            assert out.columns == docs.columns or name == "packing"
            assert (out.count() == 0) == (docs is not documents)


@pytest.mark.parametrize("window", [1, 2, 5, 12])
def test_passages_of_any_length_that_share_only_a_part(spark, window):
    rng = random.Random(window)
    shared = [rng.choices("abcdefgh", k=window + 3) for _ in range(6)]
    pages = []
    for i in range(40):
        part = rng.choice(shared)[rng.randint(0, 3) :][: rng.randint(window // 2, window + 3)]
        pages.append(rng.choices("ijklmnop" if i % 2 else [f"w{k}" for k in range(900)], k=rng.randint(0, 2 * window)) + part + [f"x{rng.random()}"] * rng.randint(0, 3))
    table = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id bigint, text string")
    got = rows_of(passages.remove_repeated_passages(table, window, keep_text=True))
    count = Counter(tuple(p[k : k + window]) for p in pages for k in range(len(p) - window + 1))
    for i, p in enumerate(pages):
        gone = {j for k in range(len(p) - window + 1) if count[tuple(p[k : k + window])] > 1 for j in range(k, k + window)}
        assert got[i]["text"] == " ".join(w for j, w in enumerate(p) if j not in gone) and got[i]["n_removed"] == len(gone)
