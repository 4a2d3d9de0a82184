"""SimHash near-duplicates: groups of texts whose fingerprints differ in a few bits.

A 64-bit fingerprint is cut into ``max_bits + 3`` blocks. Two fingerprints that differ in
at most ``max_bits`` bits agree in three blocks or more, so they meet under the key of
those blocks; the keys of all triples are joined and the Hamming distance of what meets
is verified. Equal fingerprints are one before any comparison. A key that very many
different fingerprints share is worked through in parts of bounded size, each pair of
parts on its own, and a pair of parts gives back a spanning set of its links instead of
all of them: the groups are the same, and no step writes a group's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .components import components

#: Fingerprints in one part of a key that many share.
PART = 1024


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text: bit k is set if it is set in over half of the 64-bit hashes
    of the text's shingles, ``words`` words long, repeats included. Words are split at
    ASCII white space, A-Z lower-cased. Fewer words are one shingle; none give 0."""
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(parts) - words + 1)].tolist()
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    stops = (ends[min(words, len(parts)) - 1 :] - 1).tolist()
    hashes = np.fromiter((digest(view[a:b], 42) for a, b in zip(starts, stops, strict=True)), np.uint64, len(starts))
    set_bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[k : k + 65_536].astype("<u8").view(np.uint8), bitorder="little")
        set_bits += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, bits long")


def _spanning(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join what the close pairs of ``left`` and ``right`` join."""
    group = np.arange(len(left) + len(right))

    def top(k: int) -> int:
        while group[k] != k:
            group[k] = group[group[k]]
            k = group[k]
        return k

    for k in range(len(left)):
        for m in np.flatnonzero(np.bitwise_count(right ^ left[k]) <= max_bits).tolist():
            a, b = top(k), top(len(left) + m)
            if a != b:
                group[b] = a
                yield left[k], right[m]


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``a`` and ``b``: links between the fingerprints ``bits`` at most ``max_bits`` apart.

    Fingerprints that a chain of such links joins are joined by the result too."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    keys = [sum(chosen) for chosen in combinations(masks, 3)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    key = F.explode(F.array(*(F.struct(F.lit(n).alias("n"), F.col("bits").bitwiseAND(F.lit(signed(m))).alias("v")) for n, m in enumerate(keys))))
    placed = stage(distinct.select("bits", key.alias("key")).select("bits", F.xxhash64("key.n", "key.v").alias("key")), "simhash-blocks")
    shared = placed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    met = placed.join(shared, "key").select("key", "bits", parts.alias("parts"), F.pmod(F.xxhash64("bits"), parts).cast("int").alias("part"))
    full = stage(met.groupBy("key", "parts", "part").agg(F.collect_list("bits").alias("own")), "simhash-parts")
    own = full.select("key", F.col("part"), F.explode(F.sequence(F.lit(0), F.col("part"))).alias("with"), "own")
    pairs = own.join(full.select("key", F.col("part").alias("with"), F.col("own").alias("other")), ["key", "with"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for mine, theirs in zip(batch.column(0), batch.column(1), strict=True):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (mine, theirs))
                links.extend(_spanning(a, b, max_bits))
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return pairs.select("own", "other").mapInArrow(run, "a long, b long").where("a <> b")


def simhash_groups(docs: DataFrame, words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each row.

    Rows belong together if a chain of fingerprints, each at most ``max_bits`` bits from
    the next, leads from one to the other; ``component_id`` is the smallest id among
    them. Null texts count as empty; texts without words have fingerprint 0 and are
    linked like any other. Repeated rows share a group, as do equal texts under
    different ids. Rows with a null id are grouped, but name a group only if no row of
    it has an id. Other columns are not returned."""
    marked = stage(fingerprints(docs, words, doc_id, text), "simhash")
    smallest = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    linked = stage(components(close_links(smallest.select("bits"), max_bits)), "simhash-roots")
    rooted = smallest.join(linked, smallest["bits"] == linked["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stage(rooted.join(groups, "root").select("bits", "component_id"), "simhash-groups")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
