"""Identify the language of documents from their character n-grams.

Sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams, trained with follow-the-regularised-leader (elastic-net penalties
keep most weights at zero), then calibrated with one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored, texts, tree_sum

#: Hashed n-grams of one to three characters fall into 2^15 buckets.
BITS = 15
BUCKETS = 1 << BITS
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
UNDETERMINED = "und"


def ngrams(text: str) -> np.ndarray:
    """Buckets of all n-grams of a text in lower case, in order, repeats included."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32) + np.uint32(1)
    one = c * FACTORS[0]
    two = (one[:-1] ^ (one[:-1] >> 15)) * FACTORS[1] + c[1:] * FACTORS[2]
    three = (two[:-1] ^ (two[:-1] >> 13)) * FACTORS[0] + c[2:] * FACTORS[1]
    return (np.concatenate([one, two, three]) >> np.uint32(32 - BITS)).astype(np.int32)


class Leader:
    """Follow-the-regularised-leader state for one weight per bucket and language."""

    def __init__(self, n_classes: int, rate: float, l1: float, l2: float):
        self.z = np.zeros((BUCKETS, n_classes))
        self.n = np.zeros((BUCKETS, n_classes))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, rows=slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, rows: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(rows)
        error = softmax(values @ w)
        error[label] -= 1
        g = values[:, None] * error
        n = self.n[rows]
        self.z[rows] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.rate * w
        self.n[rows] = n + g * g


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def identify_language(
    documents: DataFrame,
    learn: Column | None = None,
    fit_per_language: int = 1000,
    shards: int = 4,
    rounds: int = 3,
    rate: float = 1.0,
    l1: float = 0.01,
    l2: float = 0.01,
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    Learns from documents with a ``lang`` that meet ``learn``. Document
    frequencies come from all of these; the regression itself from a random
    sample of about ``fit_per_language`` documents of each language, a fifth
    of which sets the temperature. Shards of the sample are learnt side by
    side and their states averaged after each round. A null text, or one
    without a letter, is ``und`` with score 1; so is every text, with score
    0, if there is nothing to learn from.
    """
    known = documents.where(F.col("lang").isNotNull() & (F.lit(True) if learn is None else learn))
    known = known.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where("text is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS + 1)
        for batch in batches:
            total[-1] += len(batch)
            for text in batch["text"]:
                total[:-1] += np.bincount(ngrams(text), minlength=BUCKETS) > 0
        if total[-1]:
            yield pd.DataFrame({"n": [total.astype(np.float32).tobytes()]})

    counted = tree_sum(known.select("text").mapInPandas(count, "n binary"), "float32")
    per_language = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(per_language)
    if not names:
        return texts(documents).select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    idf = np.log((1 + counted[-1]) / (1 + counted[:-1])) + 1

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, lang in batch[["doc_id", "text", "lang"]].itertuples(index=False):
                grams = ngrams(text)
                if len(grams):
                    at, n = np.unique(grams, return_counts=True)
                    rows.append((doc_id, names.index(lang), at, (n * idf[at] * (10 / len(grams))).astype(np.float32)))
            yield pd.DataFrame(rows, columns=["doc_id", "label", "rows", "values"])

    draw = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for k, v in per_language.items() for x in (k, fit_per_language / v)])
    sample = stored(
        known.where(draw < share[F.col("lang")]).mapInPandas(weigh, "doc_id bigint, label int, rows array<int>, values array<float>").repartition(shards, F.xxhash64("doc_id", F.lit("shard"))),
        "language-sample",
    )
    for_temperature = F.pmod(F.xxhash64("doc_id", F.lit("temperature")), F.lit(5)) == 0
    leader = Leader(len(names), rate, l1, l2)
    for _ in range(rounds):

        def train(batches: Iterator[pd.DataFrame], start: Leader = leader) -> Iterator[pd.DataFrame]:
            seen = 0
            for batch in batches:
                for label, at, values in batch[["label", "rows", "values"]].itertuples(index=False):
                    start.learn(at, values, label)
                    seen += 1
            if seen:
                state = np.stack([start.z, start.n]) * seen
                yield pd.DataFrame({"state": [np.append(state.ravel(), seen).tobytes()]})

        state = tree_sum(sample.where(~for_temperature).mapInPandas(train, "state binary"))
        if state is None:
            break
        leader = Leader(len(names), rate, l1, l2)
        leader.z, leader.n = (state[:-1] / state[-1]).reshape(2, BUCKETS, len(names))
    weights = leader.weights()
    held = [(r["label"], np.array(r["values"]) @ weights[r["rows"]]) for r in sample.where(for_temperature).toLocalIterator()]
    temperature = 1.0
    if held:
        truth, logits = np.array([h[0] for h in held]), np.stack([h[1] for h in held])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        temperature = min(np.geomspace(0.05, 20, 61), key=loss)
    table = (weights * idf[:, None] * 10 / temperature).astype(np.float32)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, score = [], []
            for text in batch["text"]:
                if not any(map(str.isalpha, text)):
                    best.append(UNDETERMINED)
                    score.append(1.0)
                    continue
                p = softmax(table.take(ngrams(text), axis=0).mean(axis=0, dtype=np.float64))
                best.append(names[p.argmax()])
                score.append(float(p.max()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": best, "score": score})

    return texts(documents).mapInPandas(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter, by a checksum of the id, is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = identify_language(read_table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
