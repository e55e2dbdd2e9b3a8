"""Pack token sequences of documents into training sequences of fixed length.

Bounded-space online best-fit: a fixed number of sequences are open at a
time. A piece goes to the open sequence it fills best; if none has room, the
fullest one closes and a new one opens. A bitset keyed by free space finds
the best fit in one step, whatever the number of open sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, stored, texts

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: One token, wherever a text holds it; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED_SCHEMA = f"{PIECES_SCHEMA}, sequence_id bigint, offset bigint"
#: Documents packed together; a group leaves at most its open sequences unfilled.
GROUP_PIECES = 20_000


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers, one word at a time.

    A single blank between two visible characters always starts a new token,
    so a text's ids are those of its blank-separated words, which are kept in
    this dictionary (emptied when it is full). Texts with other white space
    around a blank are encoded as a whole.
    """

    def __init__(self, vocabulary: bytes, max_words: int = 500_000):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.max_words = max_words
        self.end_of_text = self.encoding.n_vocab.to_bytes(4, "little")

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("a blank beside other white space")
        ids = self.encode(" " + word)
        if len(self) >= self.max_words:
            self.clear()
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self.end_of_text.join([self.ids(part) for part in text.split(END_OF_TEXT)])
        first, *words = text.split(" ")
        if not words or not first or first[-1].isspace():
            return self.encode(text)
        try:
            return self.encode(first) + b"".join([self[w] for w in words])
        except ValueError:
            return self.encode(text)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the tokenizer (about 1 MB); the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def token_pieces(documents: DataFrame, vocabulary: bytes, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as token ids, each ended by ``end_id``, cut where longer than ``length``.

    The first piece of a cut document is the shorter one. A null or empty
    text is the end token alone.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.ids(text) + end
                n = len(ids) // 4
                starts = [0, *range(n % length or length, n, length)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(documents).mapInPandas(cut, PIECES_SCHEMA)


def best_fit(lengths: list[int], size: int, open_bins: int) -> tuple[list[int], list[int]]:
    """Bin number and offset of every item, given in turn.

    ``free[s]`` lists the open bins with s free places and bit s of ``spaces``
    tells whether there are any, so the best fit is the lowest set bit at or
    above the item's length. A bin that is full closes at once.
    """
    free: list[list[int]] = [[] for _ in range(size + 1)]
    spaces, n_open, n_bins = 0, 0, 0
    bins, offsets = [], []

    def take(space: int) -> int:
        nonlocal spaces, n_open
        chosen = free[space].pop()
        if not free[space]:
            spaces ^= 1 << space
        n_open -= 1
        return chosen

    for length in lengths:
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = take(space)
        else:
            if n_open == open_bins:
                take((spaces & -spaces).bit_length() - 1)
            space, chosen = size, n_bins
            n_bins += 1
        bins.append(chosen)
        offsets.append(size - space)
        if space > length:
            free[space - length].append(chosen)
            spaces |= 1 << (space - length)
            n_open += 1
    return bins, offsets


def pack(pieces: DataFrame, length: int = 2048, open_bins: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and its offset there.

    Pieces are dealt at random into groups of about ``group_pieces``, which
    are packed side by side, long pieces first. Within a sequence the pieces
    follow each other without gaps.
    """
    pieces = stored(pieces, "pieces")
    groups = -(-pieces.count() // group_pieces) or 1

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "start"], ascending=[False, True, True, True])
        bins, offsets = best_fit(group["length"].tolist(), length, open_bins)
        return group.drop(columns="part").assign(sequence_id=np.array(bins, dtype=np.int64) + (int(key[0]) << 32), offset=offsets)

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(place, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens."""
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), read_vocabulary()))
