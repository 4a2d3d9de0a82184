"""Best-fit packing of tokenized documents into training sequences.

Each task packs the documents of its partition as they come. A document goes to the
open sequence that it fills best; the free spaces of the open sequences are the set bits
of one integer, so the best one is found by a shift. Only a fixed number stay open: when
a new one would exceed it, the fullest is closed. A task thus holds one batch of
documents and a few counters, whatever the size of its partition.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

#: How byte-level tokenizers of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "piece int, start long, length long, ids binary, sequence_id long, offset long"


#: Runs of white space too long for a pattern that may go back over them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class ByteTokenizer:
    """A byte-level tokenizer. ``ranks``: the content of its rank file, one base64-coded token and
    its id a line. ``added``: ids of tokens that are found in a text before anything else."""

    def __init__(self, ranks: bytes, added: dict[str, int]):
        table = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.coding = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=added)
        self.added = tuple(added)

    def encode(self, text: str) -> list[int]:
        """The ids of a text. A long run of white space is one piece for the merges, but its last
        character goes with what follows, unless that is an added token."""
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text):
            alone = run.end() == len(text) or text.startswith(self.added, run.end())
            stop = run.end() if alone else run.end() - 1
            ids += self.coding.encode(text[at : run.start()], allowed_special="all")
            ids += self.coding._encode_single_piece(text[run.start() : stop])
            at = stop
        return ids + self.coding.encode(text[at:], allowed_special="all")


@lru_cache(maxsize=1)
def _tokenizer(ranks: bytes, added: tuple[tuple[str, int], ...]) -> ByteTokenizer:
    return ByteTokenizer(ranks, dict(added))


class BestFit:
    """Sequences of ``size`` tokens, at most ``limit`` of them open."""

    def __init__(self, size: int, limit: int, first_id: int = 0):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.free = 0  # bit f is set while an open sequence has f free places
        self.open: dict[int, list[int]] = defaultdict(list)
        self.count = 0

    def _take(self, free: int) -> int:
        found = self.open[free]
        sequence = found.pop()
        self.count -= 1
        if not found:
            self.free ^= 1 << free
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for the next ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
        rest = free - length
        if rest:
            if self.count == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.open[rest].append(sequence)
            self.free |= 1 << rest
            self.count += 1
        return sequence, self.size - free


def pack_documents(
    docs: DataFrame, ranks: bytes, end_id: int, size: int = 1024, open_sequences: int = 1024, doc_id: str = "doc_id", text: str = "text",
    added: dict[str, int] | None = None,
) -> DataFrame:
    """Pack the tokens of every whole document, each closed by ``end_id``.

    ``ranks`` and ``added`` make a :class:`ByteTokenizer`. Returns a row per
    piece: the document's id, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian 32-bit integers), and its place:
    ``sequence_id`` and ``offset``, without gaps from 0. Documents of more than ``size``
    tokens are cut into full pieces, the first of which takes the remainder; others stay
    whole. Null and empty texts are the end id alone. Repeated rows are packed each, and
    null ids are kept. Batches are packed longest document first, which leaves the short
    ones to fill gaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(size, open_sequences, TaskContext.get().partitionId() << 40)
        encode = _tokenizer(ranks, tuple((added or {}).items())).encode
        for batch in batches:
            coded = [array("I", [*encode(t.as_py() or ""), end_id]) for t in batch.column(1)]
            lengths = np.array([len(c) for c in coded])
            rows = []
            for k in np.argsort(-lengths, kind="stable").tolist():
                total, start, piece = int(lengths[k]), 0, 0
                while start < total:
                    length = (total - start) % size or size
                    rows.append((k, piece, start, length, coded[k][start : start + length].tobytes(), *bins.place(length)))
                    start, piece = start + length, piece + 1
            of, *columns = zip(*rows, strict=True) if rows else [()] * 7
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of, pa.int64())), *arrays], names=names)

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {PIECES}"
    names = ["doc_id", *(column.split()[0] for column in PIECES.split(", "))]
    return source.mapInArrow(run, schema)


def piece_digests(docs: DataFrame, ranks: bytes, end_id: int, added: dict[str, int] | None = None) -> DataFrame:
    """The packed pieces of the documents, with a checksum in place of their ids."""
    packed = pack_documents(docs, ranks, end_id, added=added)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
