"""Packing tokenized documents into training sequences of several lengths.

Every document becomes its token ids and an end id.  Documents longer than the
longest context are cut into full windows and a rest.  Each piece goes to the
smallest tier that holds it (512, 1,024, 2,048 or 4,096 tokens).  A window starts with
the longest piece waiting; its gap is filled with the longest pieces of shorter tiers
that fit, and at last with the beginning of one piece, whose rest waits on.  Windows
are therefore full, and need no padding.  What is left when a task ends is joined and
cut at powers of two, which need none either.

Sequences of one length form step groups of equal numbers of tokens, so that all
training steps cost the same.

Each task packs the documents it reads; nothing is shuffled, and memory holds a few
thousand documents.  Null text is an end id alone; repeated ids are separate documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from laborlens.llm.arrow import id_texts, to_batch
from laborlens.llm.tokens import TEXTS_AT_ONCE, WordEncoder

TIERS = (512, 1024, 2048, 4096)
END_ID = 2
STEP_TOKENS = 1 << 16
WAITING_PIECES = 4000
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
          " sequence_id bigint, offset bigint, context bigint, step_group bigint")


@dataclass(order=True)
class Piece:
    length: int
    number: int
    doc_id: int | None = field(compare=False)
    start: int = field(compare=False)
    ids: memoryview = field(compare=False)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens, and the rest."""
        return (Piece(length, self.number, self.doc_id, self.start, self.ids),
                Piece(self.length - length, self.number, self.doc_id, self.start + length, self.ids))


class Packer:
    """Packs the documents of one task."""

    def __init__(self, task: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.first_id = task << 32
        self.tiers, self.step_tokens = tiers, step_tokens
        self.waiting: list[Piece] = []
        self.done: list[tuple] = []
        self.documents = self.sequences = 0
        self.by_context: dict[int, int] = {}

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents += 1
        rest = Piece(len(ids) // 4, self.documents, doc_id, 0, memoryview(ids))
        while rest.length > self.tiers[-1]:
            full, rest = rest.cut(self.tiers[-1])
            self._emit([full], self.tiers[-1])
        insort(self.waiting, rest)

    def pack(self, leave: int) -> None:
        """Fill windows until ``leave`` pieces wait."""
        while len(self.waiting) > leave:
            window = [self.waiting.pop()]
            context = next(t for t in self.tiers if t >= window[0].length)
            gap = context - window[0].length
            while gap and self.waiting:
                at = bisect_right(self.waiting, gap, key=lambda p: p.length) - 1
                piece = self.waiting.pop(max(at, 0))
                if piece.length > gap:
                    piece, rest = piece.cut(gap)
                    insort(self.waiting, rest)
                window.append(piece)
                gap -= piece.length
            if gap:
                self._close(window)
            else:
                self._emit(window, context)

    def _close(self, pieces: list[Piece]) -> None:
        """The last pieces, in sequences whose lengths are powers of two."""
        left = sum(p.length for p in pieces)
        while left:
            context = min(1 << (left.bit_length() - 1), self.tiers[-1])
            window, gap = [], context
            while gap:
                piece = pieces.pop(0)
                if piece.length > gap:
                    piece, rest = piece.cut(gap)
                    pieces.insert(0, rest)
                window.append(piece)
                gap -= piece.length
            self._emit(window, context)
            left -= context

    def _emit(self, window: list[Piece], context: int) -> None:
        number = self.by_context.get(context, 0)
        self.by_context[context] = number + 1
        step = number // max(1, self.step_tokens // context)
        group = self.first_id | context << 16 | step
        offset = 0
        for p in window:
            ids = p.ids[4 * p.start:4 * (p.start + p.length)]
            self.done.append((p.doc_id, p.start, p.length, zlib.crc32(ids), len(p.ids) // 4,
                              self.first_id | self.sequences, offset, context, group))
            offset += p.length
        self.sequences += 1

    def take(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        rows, self.done = self.done, []
        return to_batch(rows, SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per piece: where it lies in its document (``start``, ``length``,
    ``doc_tokens``), the CRC-32 of its ids, and its place (``sequence_id``, ``offset``) in
    a sequence of ``context`` tokens that belongs to ``step_group``."""
    end = END_ID.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer), Packer(TaskContext.get().partitionId())
        for doc_ids, texts in id_texts(batches, TEXTS_AT_ONCE):
            for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                packer.add(doc_id, ids + end)
            if len(packer.waiting) > 2 * WAITING_PIECES:
                packer.pack(WAITING_PIECES)
            yield packer.take()
        packer.pack(0)
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
