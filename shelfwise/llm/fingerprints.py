"""Fingerprint documents by the content words that follow common words.

Each occurrence of a common word ("the", "der", "les", "que") is an anchor.
The words after it, up to two and up to the next common word, form a chain,
and the set of a document's chains and words, hashed, is its fingerprint: running
text has many anchors, menus and boilerplate few. Fingerprints are compared by
Jaccard similarity. Everything is a SQL expression, so texts never leave the JVM.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored, texts

#: Common words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to a in is that for was on with as by it from at are this be or an
der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
de la le et les en un du une que est pour qui dans par sur au plus ne se
el y los del las con no su al lo como más pero sus una o
""".split()
ANCHOR = "\x01"
#: More than any text has; slice() overflows beyond 2^30.
MAX_CHAINS = 2**30
#: Text that one task pairs with the texts after it.
RANGE_BYTES = 1 << 25


def signatures(text: Column) -> Column:
    """Sorted hashes of a text's distinct chains and of its words that are not common.

    The words count as well since menus and word lists have hardly any common
    words to start a chain. A text without
    any signature has the hash of itself, the empty text the empty set.
    """
    words = F.split(F.lower(text), r"\P{L}+")
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(COMMON_WORDS), ANCHOR).otherwise(w)), " ")
    followers = F.slice(F.split(marked, ANCHOR), 2, MAX_CHAINS)
    chains = F.transform(followers, lambda c: F.xxhash64(F.substring_index(c, " ", 3)))
    lone = F.transform(F.array_except(words, F.array(*map(F.lit, COMMON_WORDS))), lambda w: F.xxhash64(w))
    found = F.array_except(F.concat(chains, lone), F.array(F.xxhash64(F.lit("")), F.xxhash64(F.lit(" "))))
    # The lambda gives the signatures a name, so that they are computed once.
    or_itself = lambda s: F.when((F.size(s) > 0) | (text == ""), s).otherwise(F.array(F.xxhash64(text)))
    return F.sort_array(F.transform(F.array(found), or_itself)[0])


def fingerprint(hashes: Column) -> Column:
    """A signature set as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike.

    The sizes alone bound it from above. Where that bound is under ``least``
    the sets are not intersected and the result is 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(small < least * large, 0.0).otherwise(common / (small + large - common))


def alike_documents(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of documents (``doc_id < other_id``) whose fingerprints are alike, with their likeness.

    Documents with equal fingerprints count once, under their smallest id;
    ``n_equal`` of ``fingerprint_classes`` tells how many there are. Sets are
    partitioned by length so that a set meets only lengths that can reach
    ``least``, and only through its rarest signatures: two sets that are
    alike share one among the first (1 - least) of each in a common order.
    """
    sets = fingerprint_classes(documents).where(F.size("hashes") > 0)
    frequency = sets.select(F.explode("hashes").alias("hash")).groupBy("hash").agg(F.count("*").alias("n"))
    ranked = (
        sets.select("doc_id", F.size("hashes").alias("size"), F.explode("hashes").alias("hash"))
        .join(frequency, "hash")
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("ranked"))
    )
    reach = F.col("size") - F.ceil(F.col("size") * least) + 1
    band = lambda size: F.floor(F.log(size.cast("double")) / F.log(F.lit(1 / least)))
    keys = ranked.select("doc_id", "size", band(F.col("size")).alias("band"), F.explode(F.slice("ranked", 1, reach.cast("int"))["hash"]).alias("hash"))
    keys = stored(keys, "rare-signatures")
    longer = keys.select(F.col("doc_id").alias("other"), F.col("size").alias("other_size"), "hash", F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"))
    pairs = (
        keys.join(longer, ["hash", "band"])
        .where((F.struct("size", "doc_id") < F.struct("other_size", "other")) & (F.col("size") >= least * F.col("other_size")))
        .select("doc_id", "other")
        .distinct()
    )
    other = sets.select(F.col("doc_id").alias("other"), F.col("hashes").alias("other_hashes"))
    scored = pairs.join(sets, "doc_id").join(other, "other").withColumn("likeness", likeness(F.col("hashes"), F.col("other_hashes"), least))
    return scored.where(F.col("likeness") >= least).select(
        F.least("doc_id", "other").alias("doc_id"), F.greatest("doc_id", "other").alias("other_id"), "likeness"
    )


def fingerprint_classes(documents: DataFrame) -> DataFrame:
    """Distinct fingerprints: ``hashes``, the smallest ``doc_id`` that has them, and ``n_equal``."""
    own = texts(documents).select("doc_id", signatures(F.col("text")).alias("hashes"))
    return own.groupBy("hashes").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_equal"))


def id_ranges(rows: DataFrame, range_bytes: int = RANGE_BYTES) -> list[int]:
    """Ids at which ranges of about ``range_bytes`` of text begin, for ``place, text``; the first is the least there is."""
    n = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes + 1
    shares = np.arange(1, n) / n
    found = rows.agg(F.percentile_approx("place", F.lit(shares), F.lit(int(10 * n)))).first()[0] if n > 1 else []
    return [-(1 << 63), *sorted(set(found or []))]


def range_of(place: Column, begins: list[int]) -> Column:
    """Number of the range that an id is in, from 0; looks at about two square roots of the number of ranges."""
    width = math.isqrt(len(begins)) + 1
    up_to = lambda ids: F.size(F.filter(ids, lambda begin: begin <= place))
    block = up_to(F.lit(np.array(begins[::width], dtype=np.int64))) - 1
    return block * width + up_to(F.slice(F.lit(np.array(begins, dtype=np.int64)), block * width + 1, width)) - 1


def with_next_text(documents: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``doc_id, text, next_text``: the text of the next document by ascending id, after the last the first.

    Every text is shuffled once, to the range of its id, where the next text is that
    of the following row. The first document of a range is copied to the range
    before it. Null ids come last; rows with equal ids follow each other by text.
    """
    rows = texts(documents).withColumn("place", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    begins = id_ranges(rows, range_bytes)
    rows = rows.withColumn("range", range_of(F.col("place"), begins))
    firsts = {r["range"]: r["first"] for r in rows.groupBy("range").agg(F.min("place").alias("first")).collect()}
    used = sorted(firsts)
    before = dict(zip(used, [*used[-1:], *used[:-1]]))
    table = lambda values: F.lit(np.array([values.get(i, 0) for i in range(len(begins))], dtype=np.int64))
    of_range = lambda values: F.element_at(table(values), F.col("range") + 1)
    own = F.struct(F.col("range").cast("bigint").alias("range"), F.lit(False).alias("copy"))
    copy = F.struct(of_range(before).alias("range"), F.lit(True).alias("copy"))
    places = F.when(F.col("place") == of_range(firsts), F.array(own, copy)).otherwise(F.array(own))
    in_range = Window.partitionBy("range").orderBy("copy", "place", "text")
    return (
        rows.select("doc_id", "place", "text", F.inline(places))
        .withColumn("next_text", F.lead("text").over(in_range))
        .where("not copy")
        .select("doc_id", "text", "next_text")
    )


def edited_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The copy's last quarter is the start of the next document. The result
    tells how far an edit moves a fingerprint, beside the likeness of two
    unrelated documents.
    """
    return compare_with_edited(read_table(spark, tables_dir, "documents"))


def compare_with_edited(documents: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """:func:`edited_likeness` of a documents table; every row keeps a row, whatever its id."""
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = with_next_text(documents, range_bytes).select(
        "doc_id",
        n_chars.cast("bigint").alias("n_chars"),
        signatures(F.col("text")).alias("hashes"),
        signatures(F.col("next_text")).alias("next_hashes"),
        F.concat(F.substring("text", F.lit(1), n_chars - quarter), F.substring("next_text", F.lit(1), quarter)).alias("edited"),
    )
    edited = edited.withColumn("edited_hashes", signatures(F.col("edited")))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("hashes")).alias("fingerprint"),
        fingerprint(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
