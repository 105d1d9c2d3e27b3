"""SentencePiece encoding and decoding of whole texts by a finite-state transducer.

The transducer has a state for each piece and reads characters.  Its arcs are
the pieces of the vocabulary, and single bytes for characters that have none.
In a byte-pair vocabulary two pieces may only follow each other if merging
their joint text gives just these two; any other pair costs infinity in the
tropical semiring and all permitted arcs cost nothing.  Exactly one path
through a text then has a finite cost, and it is the segmentation that the
merges would give.

White space is the first character of a word, and no piece reaches from one
word into the next, so the transducer is composed with each word once and the
result remembered.  So are the results for beginnings of words, as new words
mostly begin like known ones.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLANK = "▁"  # stands for a blank in pieces
WORDS = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
TEXTS_AT_ONCE = 64
LONG_WORD = 64  # beginnings of longer words are not remembered


class PieceTransducer:
    """Encoder and decoder compiled from the pieces of a byte-pair model file."""

    def __init__(self, model_file: str, remembered: int = 600_000):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.normalise = model.normalize
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.ids = {self.pieces[i]: i for i in range(size) if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.codes = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        # Pieces that end like a word are few, so only their lengths are tried, the longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        # What each piece stands for in a text, one after the other.
        control = special - set(self.bytes.values())
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        spelled = [
            b"" if i in control else byte_of.get(i) or piece.replace(BLANK, " ").encode()
            for i, piece in enumerate(self.pieces)
        ]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.size = np.array([len(x) for x in spelled])
        self.start = np.cumsum(self.size) - self.size
        self.joins: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {"": b""}
        self.remembered = remembered

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair first; this defines the transducer's arcs."""
        parts = list(text)
        while len(parts) > 1:
            best = max(
                (score, -i) for i in range(len(parts) - 1)
                if (score := self.scores.get(parts[i] + parts[i + 1], -np.inf)) is not None
            )
            if best[0] == -np.inf:
                break
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: str, piece: str) -> bool:
        pair = before, piece
        known = self.joins.get(pair)
        if known is None:
            if len(self.joins) > self.remembered:
                self.joins.clear()
            known = self.joins[pair] = self._merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def _path(self, word: str) -> bytes:
        """The ids of the one path with a finite cost through a word."""
        last: list[str | None] = [""]  # the piece that ends at each place on the path there
        for end in range(1, len(word) + 1):
            reached = None
            for start in range(max(0, end - self.longest), end):
                before, piece = last[start], word[start:end]
                if before is not None and piece in self.ids and self._may_follow(before, piece):
                    reached = piece
                    break
            if reached is None and word[end - 1] not in self.ids:
                reached = word[end - 1]  # spelled in bytes, which merge with nothing
            last.append(reached)
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return array("i", reversed(ids)).tobytes()

    def _compose(self, word: str) -> bytes:
        """The ids of a word: those of its beginning, and the one piece that may follow them."""
        if len(word) > LONG_WORD:
            return self._path(word)
        for length in self.lengths.get(word[-2:], (1,)):
            piece = word[-length:]
            if length <= len(word) and piece in self.codes:
                rest = word[:-length]
                if (ids := self.words.get(rest)) is None:
                    ids = self.words[rest] = self._compose(rest)
                # A character spelled in bytes merges with nothing, like the start of a word.
                before = self.pieces[int.from_bytes(ids[-4:], sys.byteorder)] if ids and rest[-1] in self.ids else ""
                if self._may_follow(before, piece):
                    return ids + self.codes[piece]
        rest = word[:-1]
        if (ids := self.words.get(rest)) is None:
            ids = self.words[rest] = self._compose(rest)
        return ids + array("i", [self.bytes[b] for b in word[-1].encode()]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit numbers."""
        words = WORDS.findall(self.normalise(text)) if text else []
        known = self.words
        if len(known) > self.remembered:
            known.clear()
            known[""] = b""
        for word in set(words).difference(known):
            known[word] = self._compose(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids; control pieces are left out, broken byte runs show as U+FFFD."""
        ids = lists.flatten().to_numpy()
        ends = np.r_[0, np.cumsum(self.size[ids])]
        data = self.spelled[np.arange(ends[-1]) + np.repeat(self.start[ids] - ends[:-1], self.size[ids])]
        text = ends[np.r_[0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())]]
        # The blank that starts every encoded text is none of its own.
        first = text[:-1][text[:-1] < text[1:]]
        blank = first[data[first] == ord(" ")]
        data, text = np.delete(data, blank), text - np.searchsorted(blank, text)
        raw = data.tobytes()
        return pa.array([raw[a:b].decode(errors="replace") for a, b in pairwise(text.tolist())], pa.string())


@cache
def _transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``piece_ids`` of every row of ``docs`` (``doc_id``, ``text``).

    The ids are those of the model's own encoder.  Null and empty texts have
    none; equal texts have equal ids; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = [transducer.encode(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], names=["doc_id", "piece_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, piece_ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``piece_ids``) with the decoded ``text``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                yield pa.record_batch([*part.columns, transducer.decode(part.column(1))], names=["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id bigint, piece_ids array<int>, text string")
