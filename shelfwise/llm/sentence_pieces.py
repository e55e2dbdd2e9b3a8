"""Encode texts as SentencePiece token ids and decode the ids again.

For vocabularies of the merge type. All pairs of adjacent symbols that form a
piece wait in an agenda ordered by score; the best pair merges, its new
neighbours join the agenda, until no pair is left. Characters that are no piece
become the pieces of their UTF-8 bytes. Within each Arrow batch, the words that
were merged for the first time are encoded by the sentencepiece library as well,
and each row tells whether both agree on all of its words.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, texts

MODEL = "piece_bpe_32k.model"
#: Stands for a blank within pieces.
BLANK = "▁"
#: Latin, Greek and Cyrillic letters.
LETTERS = "A-Za-zÀ-ɏͰ-ӿ"
#: Blanks, then letters alone or other characters alone: what one piece may hold.
WORD = f"{BLANK}*(?:[{LETTERS}]+|[^{LETTERS}{BLANK}]+)|{BLANK}+"
UNKNOWN_SURFACE = " ⁇ "
NO_PIECE = 1 << 40
#: Longer runs without a blank are merged each time they occur.
LONGEST_KEPT = 64
#: Texts encoded or decoded together.
BATCH_ROWS = 500

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class PieceVocabulary(dict):
    """Encodes and decodes texts; holds the ids of the words met so far.

    No piece holds both letters and other characters, but for blanks before them,
    so a text's ids are those of its words and of what stands between. A vocabulary
    with other pieces takes each text as one word. Ids are little-endian 32-bit
    integers. The words are forgotten when there are ``max_words``.
    """

    def __init__(self, model: bytes, max_words: int = 500_000):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_proto=model)
        for_words = ModelProto.FromString(model)
        for_words.normalizer_spec.add_dummy_prefix = False
        self.word_library = SentencePieceProcessor(model_proto=for_words.SerializeToString())
        self.unchecked: dict[str, bytes] = {}
        self.wrong: set[str] = set()
        self.max_words = max_words
        scores: dict[str, float] = {}
        self.ids: dict[str, bytes] = {}
        self.surfaces: list[bytes] = []
        self.controls: set[int] = set()
        byte_ids = []
        for i in range(self.library.get_piece_size()):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                byte_ids.append(i)
                self.surfaces.append(bytes([int(piece[3:5], 16)]))
            elif self.library.is_control(i):
                self.controls.add(i)
                self.surfaces.append(b"")
            elif self.library.is_unknown(i):
                self.surfaces.append(UNKNOWN_SURFACE.encode())
            else:
                self.surfaces.append(piece.replace(BLANK, " ").encode())
                scores[piece] = self.library.get_score(i)
                self.ids[piece] = i.to_bytes(4, "little")
        self.byte_ids = {self.surfaces[i][0]: i.to_bytes(4, "little") for i in byte_ids}
        self.blank_first = {int.from_bytes(i, "little") for piece, i in self.ids.items() if piece[0] == BLANK}
        if len(self.byte_ids) < 256 or self.library.normalize(" a  b ") != f"{BLANK * 2}a{BLANK * 2}b{BLANK}":
            raise ValueError("the vocabulary must have a piece for every byte, and keep texts as they are")
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        self.words = re.compile(WORD if all(re.fullmatch(WORD, piece) for piece in scores) else "(?s).+")

    def merge(self, word: str) -> list[str]:
        """The pieces (or single unknown characters) that a word's characters merge into.

        The agenda has the rank of every pair in turn; the leftmost of the best merges.
        """
        if len(word) > LONGEST_KEPT:
            return self.merge_long(word)
        rank, symbols = self.ranks.get, [*word]
        agenda = [rank(pair, NO_PIECE) for pair in map(add, word, word[1:])]
        while agenda and (best := min(agenda)) != NO_PIECE:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], NO_PIECE)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], NO_PIECE)
        return symbols

    def merge_long(self, word: str) -> list[str]:
        """:func:`merge` with the agenda as a heap, for words of any length.

        An entry of the agenda is one number, ``rank << 32 | left``: the pair's place in
        the order of scores, then that of its left symbol. Symbols that were merged into
        the one before them are empty, and entries of pairs that are gone no longer match.
        """
        ranks, symbols = self.ranks, [*word, ""]
        end = len(word)
        after = list(range(1, end + 2))
        before = list(range(-1, end))
        agenda = [ranks[pair] << 32 | left for left, pair in enumerate(map(add, word, word[1:])) if pair in ranks]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            pair = symbols[left] + symbols[right]
            if not symbols[left] or not symbols[right] or ranks.get(pair) != entry >> 32:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            before[right] = left
            if right < end and (joined := pair + symbols[right]) in ranks:
                heappush(agenda, ranks[joined] << 32 | left)
            left = before[left]
            if left >= 0 and (joined := symbols[left] + pair) in ranks:
                heappush(agenda, ranks[joined] << 32 | left)
        return [s for s in symbols if s]

    def __missing__(self, word: str) -> bytes:
        ids = b"".join(
            [self.ids[s] if s in self.ids else b"".join([self.byte_ids[b] for b in s.encode()]) for s in self.merge(word)]
        )
        self.unchecked[word] = ids
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, which counts as if a blank stood before it."""
        words = self.words.findall(BLANK + text.replace(" ", BLANK)) if text else []
        return np.frombuffer(b"".join([self[w] for w in words]), dtype="<i4")

    def agrees(self, texts: list[str]) -> list[bool]:
        """Whether the library gives the same ids, for texts just encoded.

        It encodes the words that were merged since the last call. Those on which
        it differs are remembered, with the texts that hold them.
        """
        found = self.word_library.encode(list(self.unchecked), num_threads=1)
        own = self.unchecked.values()
        self.wrong.update(w for w, a, b in zip(self.unchecked, own, found) if a != np.array(b, dtype="<i4").tobytes())
        self.unchecked.clear()
        if not self.wrong:
            return [True] * len(texts)
        return [self.wrong.isdisjoint(self.words.findall(BLANK + text.replace(" ", BLANK))) for text in texts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the blank put before it."""
        ids = ids.tolist()
        if self.controls.isdisjoint(ids):
            runs = [ids]
        else:  # bytes on both sides of a control piece make no character together
            runs = [list(run) for control, run in groupby(ids, self.controls.__contains__) if not control]
        text = "".join([b"".join([self.surfaces[i] for i in run]).decode("utf-8", "each_byte") for run in runs])
        return text[1:] if runs and runs[0] and runs[0][0] in self.blank_first else text


@lru_cache(maxsize=1)
def vocabulary_of(model: bytes) -> PieceVocabulary:
    """The vocabulary of a model file, kept by a Python worker from task to task."""
    return PieceVocabulary(model)


def read_model(folder: str | None = None) -> bytes:
    """The vocabulary's model file (about 0.5 MB); the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that few texts are held as Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, as_library``: every text's token ids, without begin and end.

    A null text counts as an empty one, which has no ids. Rows are encoded one
    by one, so null and repeated doc_ids stay as they are. ``as_library`` is
    true where the sentencepiece library gives the same ids for every word.
    """
    model = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model.value)
        for batch in small_batches(batches):
            rows = batch.column("text").to_pylist()
            own = [vocabulary.encode(text) for text in rows]
            agree = vocabulary.agrees(rows)
            ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "<i4"), *own])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(agree, pa.bool_())], ["doc_id", "ids", "as_library"])

    return texts(documents).mapInArrow(encode, "doc_id bigint, ids array<int>, as_library boolean")


def decode_texts(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with the column ``text`` that its ``ids`` stand for; null ids count as none."""
    model = tokens.sparkSession.sparkContext.broadcast(model)
    schema = tokens.drop("text").schema.add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model.value)
        for batch in small_batches(batches):
            ids = batch.column("ids").fill_null([])
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            found = [vocabulary.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], schema.fieldNames())

    return tokens.drop("text").mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    model = read_model()
    tokens = encode_texts(read_table(spark, tables_dir, "documents"), model)
    return decode_texts(tokens, model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "as_library",
    )
