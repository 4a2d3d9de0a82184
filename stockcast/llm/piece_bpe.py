"""SentencePiece encoding and decoding of whole texts by a table of last tokens.

For every prefix of a text, byte-pair merging ends in one certain last token. It is the
one vocabulary piece that ends there and fits the last token of the prefix before it;
two tokens fit if merging their joined text gives back just the two. One pass of an
automaton over the text lists the pieces that end at each character, the fitting one
goes into the table, and walking the table backwards from the end gives the ids.

No piece continues over the start of a word or line, so texts are encoded word by word,
and each task remembers the ids of the words it has met.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from .memory import Memory

SPACE = "▁"  # what the vocabulary writes for a blank
WORD = re.compile(f"[{SPACE}\n]+[^{SPACE}\n]*")

#: Words and pairs of tokens that a task remembers, and the longest such word in characters.
MEMORY_WORDS, MEMORY_PAIRS, MEMORY_CHARS = 150_000, 500_000, 40

#: Texts worked on at once.
ROWS = 1000


class PieceTable:
    """The vocabulary of one merge-type model, with its automaton and known pairs."""

    def __init__(self, model: bytes):
        spm = SentencePieceProcessor(model_proto=model)
        size = spm.get_piece_size()
        special = {i for i in range(size) if spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i)}
        self.byte_ids = [spm.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = [spm.id_to_piece(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special and not spm.is_byte(i)}
        self.scores = {p: spm.get_score(i) for p, i in self.ids.items()}
        if any(WORD.search(p.lstrip(SPACE)) for p in self.ids):
            raise ValueError("the vocabulary has pieces that continue over the start of a word or line")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.words = Memory(self.encode_word, MEMORY_WORDS)
        spelled = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for b, i in enumerate(self.byte_ids):
            spelled[i] = bytes([b])
        self.spelled = pa.array(spelled, pa.large_binary())

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging by its definition, for texts of a piece or two: join the
        neighbours that make the best-scored piece, the leftmost first, until none do."""
        parts = list(text)
        while True:
            best = max(
                ((self.scores[p], -k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.scores), default=None
            )
            if best is None:
                return parts
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def fit(self, left: int, right: int) -> bool:
        if len(self.fits) >= MEMORY_PAIRS:
            self.fits.clear()
        a, b = self.pieces[left], self.pieces[right]
        fits = self.fits[left << 32 | right] = self.merge(a + b) == [a, b]
        return fits

    def encode_word(self, word: str) -> bytes:
        """Ids as 32-bit integers. A character outside the vocabulary is
        spelled by its bytes and fits any neighbour."""
        last = [-1] * len(word)  # the last token of the prefix that ends here; -1: a spelled character
        length = [1] * len(word)
        fits = self.fits
        for end, (piece, size) in self.automaton.iter(word):
            if last[end] < 0:
                left = last[end - size] if size <= end else -1
                if left < 0 or (known := fits.get(left << 32 | piece)) or known is None and self.fit(left, piece):
                    last[end], length[end] = piece, size
        ids: list[int] = []
        k = len(word) - 1
        while k >= 0:
            if last[k] < 0:
                ids.extend(self.byte_ids[b] for b in reversed(word[k].encode()))
            else:
                ids.append(last[k])
            k -= length[k]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        words = WORD.findall(SPACE + text.replace(" ", SPACE))
        if max(map(len, words)) > MEMORY_CHARS:
            return b"".join(self.words[w] if len(w) <= MEMORY_CHARS else self.encode_word(w) for w in words)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids: each id's spelling in turn, less the blank that
        encoding puts before a text. Bytes that make no character become U+FFFD."""
        spelled = self.spelled.take(ids.flatten())
        ends = np.frombuffer(spelled.buffers()[1], "<i8", len(spelled) + 1, spelled.offset * 8)
        data = memoryview(spelled.buffers()[2] or b"")
        bounds = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        texts = []
        for a, b in zip(ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist(), strict=True):
            text = str(data[a:b], "utf-8", "replace")
            texts.append(text[1:] if text.startswith(" ") else text)
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the model's ids of each whole text, without begin and end.

    ``model`` is the content of a merge-type SentencePiece model file. Null and empty
    texts have no ids. Rows are encoded one by one; repeated rows get equal ids, and an
    existing column named like the new one is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in _parts(batches):
            coded = [table.encode(t.as_py() or "") for t in batch.column(text)]
            bounds = np.concatenate(([0], np.cumsum([len(c) // 4 for c in coded])))
            values = pa.array(np.frombuffer(b"".join(coded), np.int32), pa.int32())
            yield _with(batch, ids, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values))

    return docs.mapInArrow(run, _schema(docs, StructField(ids, ArrayType(IntegerType()))))


def decode_ids(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: what each list of ids spells. Null and empty lists spell
    the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield _with(batch, text, _table(model).decode(batch.column(ids)))

    return encoded.mapInArrow(run, _schema(encoded, StructField(text, StringType())))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, ROWS) for batch in batches for k in range(0, len(batch), ROWS))


def _schema(df: DataFrame, added: StructField) -> StructType:
    return StructType([f for f in df.schema if f.name != added.name] + [added])


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = {f.name: c for f, c in zip(batch.schema, batch.columns, strict=True) if f.name != name}
    return pa.RecordBatch.from_pydict(columns | {name: values})


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode each document; per row its number of ids and the digests of the
    ids, written in decimal and joined by commas, and of the decoded text."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), model).drop("text"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
