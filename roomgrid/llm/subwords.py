"""Encode and decode whole texts with a SentencePiece model of merge type.

The encoder finds the one sequence of pieces in which every two neighbours
would come out again if their joined text were merged anew. It tries the
longest piece at each position first, as an Aho-Corasick automaton found them,
and steps back where no piece fits, marking the position as failed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.llm.text import slices, text_column

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Encoded words and pairs of pieces that a task keeps, and the longest word that it keeps.
KEPT_WORDS = 500_000
KEPT_LENGTH = 48


def model_bytes(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The model file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class MergeEncoder(dict):
    """Token ids of a text; as a mapping, the ids of a word and the space before it."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {sp.unk_id(), *self.bytes}
        self.ids = {sp.id_to_piece(i): i for i in range(sp.get_piece_size())
                    if i not in special and not sp.is_control(i) and not sp.is_unused(i)}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.unknown = sp.unk_id()
        self.falls_back = sp.is_byte(self.bytes[0])
        self.found = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.found.add_word(piece, len(piece))
        self.found.make_automaton()
        self.fitting = {}
        #: No piece goes on from a word into the next space, so words can be encoded one by one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by best score, leftmost first, until no two make a piece; for short texts."""
        parts = list(text)
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text anew gives these two pieces again; the answer is kept."""
        if len(self.fitting) >= KEPT_WORDS:
            self.fitting.clear()
        self.fitting[left, right] = same = self.merged(left + right) == ([left, right] if left else [right])
        return same

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; a character that the vocabulary lacks is a piece of its own."""
        lengths = [2] * len(text)  # bit n: a piece of n characters starts here; one character always may
        for end, length in self.found.iter(text):
            lengths[end - length + 1] |= 1 << length
        lengths.append(0)
        failed, none_failed = bytearray(len(text) // 8 + 1), True
        found, rest = [], []  # the pieces so far, and what else could start where each does
        at, left, options, fitting = 0, "", lengths[0], self.fitting
        while at < len(text):
            while options:
                length = options.bit_length() - 1
                options ^= 1 << length
                end = at + length
                piece = text[at:end]
                fits = fitting.get((left, piece))
                if fits is None:
                    fits = self.fits(left, piece)
                if fits and (none_failed or not failed[end >> 3] >> (end & 7) & 1):
                    found.append(piece)
                    rest.append(options)
                    at, left, options = end, piece, lengths[end]
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                none_failed = False
                at, options = at - len(found.pop()), rest.pop()
                left = found[-1] if found else ""
        return found

    def chunk(self, text: str) -> list[int]:
        known, ids = self.ids, []
        for piece in self.pieces(text):
            if piece in known:
                ids.append(known[piece])
            elif self.falls_back:
                ids += [self.bytes[b] for b in piece.encode()]
            else:
                ids.append(self.unknown)
        return ids

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.chunk(SPACE + word))
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        text = self.library.normalize(text)
        if not self.by_word:
            return self.chunk(text)
        if text[:1] == SPACE and SPACE * 2 not in text:
            return list(chain.from_iterable(map(self.__getitem__, text[1:].split(SPACE))))
        return list(chain.from_iterable(map(self.chunk, re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text))))


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` columns doc_id and the token ids and decoded text of each row: doc_id, tokens, decoded.

    Ids are those of the library without begin, end or sampling; a null text
    counts as empty and has none. Every row is encoded in whole, repeated ones
    each. An empty table gives an empty result; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeEncoder(model)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(text) for text in text_column(part.column("text")).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(encoder.library.decode(ids) if ids else [], pa.string())],
                    names=["doc_id", "tokens", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, tokens array<int>, decoded string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, with hashes of its ids and of what they decode to."""
    return encoded(spark.read.parquet(f"{root}/documents.parquet"), model_bytes()).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
