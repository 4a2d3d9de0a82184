"""Line deduplication: passages that an earlier document has too are deleted.

Documents are aligned in pairs. A single line says little about where a text comes from, as
menus and greetings show, so lines are hashed together with those after or before them until
there are enough words: such hashes are rare, and two documents that share one overlap. For
each shared hash, a document is paired with the first one that holds it. Each pair is aligned by
patience diff with the shared runs as anchors, and the common blocks are deleted from the later
document. Runs that do not fit the alignment, as passages stand in another order or repeat, are
aligned again by themselves until none is left.

Only hashes of lines and runs are shuffled; texts move once, to be cut.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .native import unused

BLANKS = b" \t\n\x0b\x0c\r"

Span = tuple[int, int]
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


class Lines(NamedTuple):
    """A text's lines by digest, and the number of words in each."""

    digests: list[bytes]
    words: list[int]


def content_lines(text: str) -> list[bytes]:
    """The stripped lines that hold something, in order; their places number the lines."""
    return [line for raw in text.encode("utf-8", "replace").split(b"\n") if (line := raw.strip(BLANKS))]


def cut(text: str, spans: list[Span]) -> str:
    """``text`` without the lines numbered in ``spans`` (start, stop) and blank lines in them."""
    kept, place, drop = [], 0, {k for a, b in spans for k in range(a, b)}
    for raw in text.split("\n"):
        full = bool(raw.strip(BLANKS.decode()))
        inside = place in drop and (full or place - 1 in drop)
        if not inside:
            kept.append(raw)
        place += full
    return "\n".join(kept)


def windows(words: list[int], min_words: int) -> set[Span]:
    """The shortest runs of lines with at least ``min_words`` words from each line on and up
    to each line. ``words``: the number of words of each line."""
    found, start, size = set(), 0, 0
    for stop, n in enumerate(words, 1):
        size += n
        while size >= min_words and start < stop:
            found.add((start, stop))
            size -= words[start]
            start += 1
        if start:
            found.add((start - 1, stop))
    return found


def merged(spans: Iterable[Span]) -> list[Span]:
    """``spans`` in order, those that touch or overlap as one."""
    out: list[Span] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def longest_chain(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most anchors whose places rise in both texts. ``anchors`` are sorted by the first."""
    ends: list[int] = []  # least second place that ends a chain of each length
    last: list[int] = []
    before: list[int | None] = []
    for k, (_, place) in enumerate(anchors):
        length = bisect_left(ends, place)
        before.append(last[length - 1] if length else None)
        if length == len(ends) or place < ends[length]:
            ends[length : length + 1], last[length : length + 1] = [place], [k]
    chain, k = [], last[-1] if last else None
    while k is not None:
        chain.append(anchors[k])
        k = before[k]
    return chain[::-1]


def common_blocks(later: Lines, earlier: Lines, min_words: int) -> list[Span]:
    """The blocks of lines in ``later`` that patience diff finds in ``earlier`` too, each with at
    least ``min_words`` words. Runs that occur once in both texts are anchors before others."""
    places: dict[bytes, list[int]] = {}
    for a, b in sorted(windows(earlier.words, min_words)):
        places.setdefault(b"".join(earlier.digests[a:b]), []).append(a)
    runs = {(a, b): b"".join(later.digests[a:b]) for a, b in windows(later.words, min_words)}
    left = {span: run for span, run in sorted(runs.items()) if run in places}
    blocks: list[Span] = []
    while left:
        times = Counter(left.values())
        unique = [(a, places[run][0]) for (a, _), run in left.items() if times[run] == len(places[run]) == 1]
        size = len(blocks)
        for a, place in longest_chain(unique or [(a, places[run][0]) for (a, _), run in left.items()]):
            if len(blocks) > size and a < blocks[-1][1]:
                continue  # inside the block before
            start, stop, shift = a, a, place - a
            while start and start + shift and later.digests[start - 1] == earlier.digests[start - 1 + shift]:
                start -= 1
            while stop < len(later.digests) and stop + shift < len(earlier.digests) and later.digests[stop] == earlier.digests[stop + shift]:
                stop += 1
            blocks.append((start, stop))
        new = merged(blocks[size:])
        covered = lambda a, b: (k := bisect_right(new, (a, len(later.digests)))) and new[k - 1][1] >= b
        left = {span: run for span, run in left.items() if not covered(*span)}
    return merged(blocks)


def line_dedup(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text", removed: str = "removed") -> DataFrame:
    """``docs`` with blocks of at least ``min_words`` words that an earlier document has too
    deleted from ``text``, and ``removed``, their spans (``start``, ``stop``) as numbers of
    non-blank lines.

    Lines are compared without white space around them. The document with the smaller id
    is the earlier; of different texts under one id, that with the smaller hash. Rows
    that repeat id and text are one document and are cut alike. A null id comes before
    all others. Null and empty texts stay as they are. A document found whole in earlier
    ones keeps its row, with an empty text. Columns pass through, but one named
    like ``removed`` is replaced."""
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"))
    document = docs.select(key.alias("doc")).schema["doc"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, counts, runs = [], [], []
            for value in batch.column(1):
                lines = content_lines(value.as_py())
                digests.append([xxhash.xxh3_128_digest(line) for line in lines])
                counts.append([len(line.split()) for line in lines])
                runs.append([xxhash.xxh3_128_digest(b"".join(digests[-1][a:b])) for a, b in windows(counts[-1], min_words)])
            columns = [pa.array([b"".join(d) for d in digests], pa.binary()), pa.array(counts, pa.list_(pa.int32())), pa.array(runs, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "digests", "words", "runs"])

    texts = docs.where(F.col(text) != "").select(key.alias("doc"), F.col(text).alias("text"))
    held = stage(texts.mapInArrow(hashed, f"doc {document}, digests binary, words array<int>, runs array<binary>").where(F.size("runs") > 0), "lines")
    runs = held.select("doc", F.explode("runs").alias("run"))
    holders = stage(runs.groupBy("run").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "run-holders")
    pairs = stage(runs.join(holders, "run").where(~F.col("doc").eqNullSafe(F.col("first"))).select("doc", "first").distinct(), "overlapping")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = lambda raw, words: Lines([raw[k : k + 16] for k in range(0, len(raw), 16)], words)
        for batch in batches:
            both = zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)
            found = [[{"start": a, "stop": b} for a, b in common_blocks(split(*x[:2]), split(*x[2:]), min_words)] for x in both]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, SPANS)], names=["doc", "spans"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"start": a, "stop": b} for a, b in merged((s["start"], s["stop"]) for s in x)] for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], names=["doc", "removed"])

    lines = held.dropDuplicates(["doc"]).select("doc", "digests", "words")  # repeated rows are one document
    earlier = lines.select(F.col("doc").alias("first"), F.col("digests").alias("first_digests"), F.col("words").alias("first_words"))
    paired = pairs.join(earlier, "first").join(lines, "doc").select("doc", "digests", "words", "first_digests", "first_words")
    aligned = paired.mapInArrow(align, f"doc {document}, spans array<struct<start: int, stop: int>>")
    repeated = aligned.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = stage(repeated.mapInArrow(merge, f"doc {document}, removed array<struct<start: int, stop: int>>"), "line-spans")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text)
            found = batch.column(removed).to_pylist()
            values = [cut(t.as_py(), [(s["start"], s["stop"]) for s in x]) if x else t.as_py() for t, x in zip(batch.column(place), found, strict=True)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(values, batch.schema.field(place).type))

    own = unused(docs, "_doc")
    found = spans.select(F.col("doc").alias(own), F.col("removed").alias(removed)).hint("merge")
    joined = docs.drop(removed).withColumn(own, key).join(found, own, "left").drop(own)
    return joined.mapInArrow(clean, joined.schema)
