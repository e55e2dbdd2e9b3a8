"""Audit how document filters interact: what each removes, in every order.

Each text is judged once by every filter, which gives a mask of the filters it
fails. Documents are then counted by mask, and a recursive query enumerates the
orders: it extends each prefix of filters by those not used yet, carries the bits
applied so far, and every level gives the fate of each mask at that step. So the
orders cost the same however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: The filters in the order of their bits.
FILTERS = "ABCDE"
COPY_BIT = 1 << FILTERS.index("E")

#: What happens to each mask of failed filters at the last step of every prefix
#: of an order. ``applied`` holds the bits of the steps before.
FATES_SQL = f"""
WITH RECURSIVE prefixes (mask, prefix, applied, bit, step) AS (
  SELECT CAST(id AS INT), '', 0, 0, 0 FROM range({1 << len(FILTERS)})
  UNION ALL
  SELECT mask, concat(prefix, substr('{FILTERS}', place + 1, 1)), applied | bit, shiftleft(1, place), step + 1
  FROM (SELECT *, explode(sequence(0, {len(FILTERS) - 1})) AS place FROM prefixes WHERE step < {len(FILTERS)})
  WHERE (applied | bit) & shiftleft(1, place) = 0
)
SELECT mask, prefix, step, bit,
       CAST((mask & (applied | bit)) = 0 AS INT) AS kept,
       CAST((mask & applied) = 0 AND (mask & bit) != 0 AS INT) AS removed,
       CAST((mask & applied) != 0 AND (mask & bit) != 0 AS INT) AS redundant,
       CAST(mask = bit AS INT) AS alone
FROM prefixes WHERE step > 0
"""


def failed_filters(text: Column, words: Column) -> Column:
    """Bits of the filters that a text fails by itself (A to D)."""
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    fails = [
        n < 50,
        100 * distinct < 65 * n,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))


def count_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents of each source by the filters they fail.

    A null text counts as an empty one, a null source as an empty name, a null
    doc_id as the largest. Filter E fails every copy of a text but the one with
    the smallest doc_id; of rows that share that doc_id too, one passes. A
    document is good or toxic if any of its labels says so.

    Copies are counted together before they meet, so a text with many costs
    no more than others.
    """
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
    ).select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed_filters(F.col("text"), F.col("words")).alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = judged.join(marks, judged["doc_id"] == marks["labelled"], "left").fillna(0, ["good", "toxic"])
    same = judged.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("first")
    )
    by_first = Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")
    original = (F.row_number().over(by_first) == 1).cast("bigint")
    copies = F.struct((F.col("mask") + COPY_BIT).alias("mask"), (F.col("n") - F.col("original")).alias("n"))
    return (
        same.select("*", original.alias("original"))
        .select(
            "part",
            "good",
            "toxic",
            F.inline(F.array(F.struct("mask", F.col("original").alias("n")), copies)),
        )
        .groupBy("part", "mask")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def audit_orders(masks: DataFrame) -> DataFrame:
    """Per part, order of filters and step: what the step's filter keeps, removes and repeats.

    ``shapley`` is the number of documents that the filter removes, summed over
    all orders. The table of fates and that of orders have a fixed size.
    """
    fates = masks.sparkSession.sql(FATES_SQL)
    steps = (
        masks.join(F.broadcast(fates), "mask")
        .groupBy("part", "prefix", "step", "bit")
        .agg(
            *[F.sum(F.col("n") * F.col(fate)).alias(fate) for fate in ("kept", "removed", "redundant")],
            F.sum(F.col("n") * F.col("alone")).alias("unique_fails"),
            F.sum(F.col("good") * F.col("removed")).alias("good_lost"),
            F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
        )
    )
    orders = fates.where(f"mask = 0 AND step = {len(FILTERS)}").select(
        F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("at")
    )
    orders = orders.withColumn("begin", F.col("filter_order").substr(F.lit(1), F.col("at")))
    every_order = Window.partitionBy("part", "bit")
    return steps.join(F.broadcast(orders), F.col("prefix") == F.col("begin")).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(every_order).alias("shapley"),
    )


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, source by source."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return audit_orders(count_masks(documents, labels))


#: The same audit in DuckDB: every document goes through every order.
AUDITED_FILTERS_SQL = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
failed AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         {'A': len(words) < 50,
          'B': 100 * len(list_distinct(words)) < 65 * len(words),
          'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * len(text),
          'D': regexp_matches(text, '[#$%&*|]'),
          'E': row_number() OVER (PARTITION BY text ORDER BY doc_id) > 1} AS f
  FROM words LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
  SELECT '' AS filter_order
  UNION ALL
  SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
flags AS (
  SELECT part, good, toxic, concat(CASE WHEN f.A THEN 'A' END, CASE WHEN f.B THEN 'B' END, CASE WHEN f.C THEN 'C' END,
                                   CASE WHEN f.D THEN 'D' END, CASE WHEN f.E THEN 'E' END) AS fails
  FROM failed
),
steps AS (
  SELECT part, filter_order, step, filter_order[step] AS letter, good, toxic, fails,
         contains(fails, filter_order[step]) AS here,
         length(translate(fails, filter_order[1:step - 1], '')) < length(fails) AS before
  FROM flags, (SELECT * FROM orders WHERE length(filter_order) = 5), (SELECT unnest([1, 2, 3, 4, 5])::INT AS step)
),
counted AS (
  SELECT part, filter_order, step, letter,
         count(*) FILTER (NOT here AND NOT before) AS kept,
         count(*) FILTER (here AND NOT before) AS removed,
         count(*) FILTER (here AND before) AS redundant,
         count(*) FILTER (fails = letter) AS unique_fails,
         count(*) FILTER (here AND NOT before AND good) AS good_lost,
         count(*) FILTER (here AND NOT before AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""
