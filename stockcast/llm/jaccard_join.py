"""Joining texts whose sets of word n-grams overlap by a given share (Jaccard similarity).

Sets are banded by size: a pair can only be similar within a band or across neighbouring
ones. A band's smaller sets also limit how many elements a similar pair may differ in, say d.
So each set is dealt by hash into d + 1 buckets, one of which must then be equal in both.
Sets that share a bucket lie in one tile, and only within tiles are pairs compared: first by
bitmaps of hashed elements, whose bit counts bound the overlap from above, then by exact
intersection of the sorted sets.

A bucket that very many sets share never gives all its pairs. Each member is compared with
one leader of the bucket first, in tiles of bounded size. Most groups of near copies are one
component after that, and only buckets that still hold several components are compared in full.
Tiles carry bitmaps; whole sets follow only for those that these find close.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .components import components
from .memory import Memory

#: Most sets, and about the most elements, in half a tile.
TILE_SETS, TILE_ELEMENTS = 1024, 2_000_000

#: Sets whose buckets a task remembers to have written.
SEEN = 500_000


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, one for each of ``values``."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str, words: int, codes: Memory) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct runs of ``words`` words in ``text``, split at
    ASCII white space with A-Z lower-cased. Fewer words are one run, none give an empty set."""
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    own = np.fromiter(map(codes.__getitem__, parts), np.uint64, len(parts))
    length = min(words, len(parts))
    runs = np.full(len(parts) - length + 1, length, np.uint64)
    for k in range(length):
        runs = _mixed(runs * np.uint64(0x9E3779B97F4A7C15) + own[k : k + len(runs)])
    return np.unique(runs)


def word_codes() -> Memory:
    return Memory(xxhash.xxh3_64_intdigest)


@lru_cache(maxsize=8)
def band_edges(percent: int) -> list[int]:
    """The smallest size in each band. Sets that are similar by ``percent`` of 100 lie in one
    band or in two that follow each other. Bands are wider than that takes, as sets at the
    lower edge of one count in two."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(100 * edges[-1] // percent + 1, 7 * edges[-1] // 5))
    return edges


def bucket_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """What a sorted set shares at least one of with each set that is similar to it.

    It is dealt into the buckets of its own band, and of the band below if a smaller partner
    may lie there. Elements of one bucket are neighbours, as buckets are ranges of hashes."""
    edges = band_edges(percent)
    band = bisect_right(edges, len(elements)) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(elements), dtype=np.uint64)])
    keys = []
    below = 100 * (edges[band] - 1) >= percent * len(elements)
    for b in range(band - below, band + 1):
        buckets = (edges[b + 1] - 1) * (100 - percent) // percent + 1
        numbers = np.arange(buckets, dtype=np.uint64)
        ends = np.searchsorted(elements, numbers[1:] * np.uint64(((1 << 64) - 1) // buckets))
        places = np.concatenate([[0], ends, [len(elements)]])
        keys.append(_mixed(_mixed(np.diff(sums[places]) + np.uint64(b)) + numbers))
    return np.concatenate(keys)


def bitmap(elements: np.ndarray) -> np.ndarray:
    """Bits that the set's elements are hashed to, four or more for each element."""
    flags = np.zeros(1 << max(7, (4 * len(elements)).bit_length()), bool)
    flags[(elements & np.uint64(len(flags) - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same elements have in fewer words."""
    return np.bitwise_or.reduce(bits.reshape(-1, words))


def close_groups(sizes: np.ndarray, maps: list[np.ndarray], roots: np.ndarray, percent: int) -> list[np.ndarray]:
    """Groups of sets that may hold similar ones with different roots, judged by their bitmaps.
    A bit that only one of two sets has stands for at least one element that the other lacks."""
    words = min(map(len, maps))
    maps = np.stack([folded(m, words) for m in maps])
    group = np.arange(len(sizes))
    for k in range(len(sizes)):
        others = k + 1 + np.flatnonzero(roots[k + 1 :] != roots[k])
        lost = np.bitwise_count(maps[k] & ~maps[others]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(maps[others] & ~maps[k]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[k] - lost, sizes[others] - extra)
        near = others[100 * most >= percent * (sizes[k] + sizes[others] - most)]
        group[np.isin(group, group[near])] = group[k]
    names, counts = np.unique(group, return_counts=True)
    return [np.flatnonzero(group == n) for n in names[counts > 1]]


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether the intersection of two sorted sets is ``percent`` of 100 of their union or more."""
    small, large = sorted((left, right), key=len)
    places = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int((large[places] == small).sum())
    return 100 * common >= percent * (len(small) + len(large) - common)


def spanning(sets: list[np.ndarray], roots: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Similar pairs that join what all similar pairs join. Sets of one root are joined already."""
    group = roots.copy()
    for k in range(len(sets)):
        for m in (k + 1 + np.flatnonzero(group[k + 1 :] != group[k])).tolist():
            if group[m] != group[k] and similar(sets[k], sets[m], percent):
                group[group == group[m]] = group[k]
                yield k, m


def _tile_links(tiles: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the similar sets of each tile. ``tiles``: ``tile``, ``set`` and
    ``root``; ``elements``: ``set``, ``n``, ``elements`` and ``bits``."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.column(0):
                ids, roots, sizes, raw = (tile.values.field(k) for k in range(4))
                bits = [np.frombuffer(x.as_buffer(), np.uint64) for x in raw]
                names, roots = ids.to_numpy(), roots.to_numpy()
                found = [g[np.argsort(names[g])] for g in close_groups(sizes.to_numpy(), bits, roots, percent)]
                yield pa.RecordBatch.from_pydict({c: pa.array([v[g] for g in found], pa.list_(pa.int64())) for c, v in (("sets", names), ("roots", roots))})

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.column(0):
                ids, roots, raw = (tile.values.field(k) for k in range(3))
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in raw]
                found = np.array(list(spanning(sets, roots.to_numpy(), percent)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(found[:, k])) for k in range(2)], names=["a", "b"])

    mapped = tiles.join(elements.select("set", "n", "bits"), "set").groupBy("tile").agg(F.collect_list(F.struct("set", "root", "n", "bits")).alias("sets"))
    groups = stage(mapped.select("sets").mapInArrow(close, "sets array<long>, roots array<long>").distinct(), "close-sets")
    members = groups.select(F.xxhash64("sets").alias("tile"), F.explode(F.arrays_zip("sets", "roots")).alias("one")).select("tile", "one.*")
    whole = members.join(elements.select(F.col("set").alias("sets"), "elements"), "sets").groupBy("tile").agg(F.collect_list(F.struct("sets", "roots", "elements")).alias("sets"))
    return stage(whole.select("sets").mapInArrow(exact, "a long, b long"), "jaccard-links")


def _halves(sized: str, largest: str) -> F.Column:
    """How many parts a group needs so that two of them fit a tile."""
    by_elements = F.ceil(F.col(sized) * F.col(largest) / TILE_ELEMENTS)
    return F.least(F.greatest(F.ceil(F.col(sized) / TILE_SETS), by_elements), F.col(sized)).cast("int")


def _may_hold(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``row`` is not in ``wanted``, so that few texts are
    shuffled to find the others. Every wanted row sets one of 2^26 bits, which take 8 MB."""
    word, bit = F.col("row").bitwiseAND(F.lit((1 << 20) - 1)), F.shiftrightunsigned("row", 58).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    flags = wanted.groupBy(word.alias("word")).agg(F.bit_or(flag).alias("flags"))
    return rows.join(F.broadcast(flags), word == F.col("word")).where(F.col("flags").bitwiseAND(flag) != 0).select(rows.columns)


def jaccard_groups(docs: DataFrame, words: int = 3, percent: int = 90, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Rows are linked if their sets of ``words``-word runs have an intersection of at least
    ``percent`` of 100 of their union. ``component_id`` is the smallest id that a chain of links
    reaches, the row's own included. Null texts and texts without words have an empty set and
    are linked with nothing. Repeated rows and equal texts share a component. Rows with a null
    id are linked, but name a component only if no row of it has an id. Runs and sets are told
    apart by 64-bit hashes. Other columns are not returned."""
    row = F.xxhash64(F.col(doc_id), F.col(text))
    source = docs.select(F.col(doc_id).alias("doc_id"), row.alias("row"), F.col(text).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen = word_codes(), set()
        for batch in batches:
            sizes, names, keys = [], [], []
            for value in batch.column(2):
                own = shingles(value.as_py() or "", words, codes)
                name = xxhash.xxh3_64_intdigest(own) - (1 << 63) if len(own) else None
                new = name is not None and name not in seen
                if len(seen) >= SEEN:
                    seen.clear()
                seen.add(name)
                sizes.append(len(own))
                names.append(name)
                keys.append(bucket_keys(own, percent).view(np.int64) if new else None)
            lengths = np.array([0 if k is None else len(k) for k in keys])
            flat = np.concatenate([k for k in keys if k is not None] or [np.zeros(0, np.int64)])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], lengths.cumsum()]).astype(np.int32)), pa.array(flat))
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "n", "set", "keys"])

    kind = source.schema["doc_id"].dataType.simpleString()
    marked = stage(source.mapInArrow(described, f"doc_id {kind}, row long, n long, set long, keys array<long>"), "shingle-sets")
    sets = stage(marked.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"), F.min("row").alias("row")), "distinct-sets")
    placed = marked.select("set", "n", F.explode("keys").alias("key"))
    bucket = Window.partitionBy("key")
    ends = placed.select("key", "set", "n", F.min("set").over(bucket).alias("leader"), F.max("set").over(bucket).alias("last"))
    met = stage(ends.where("leader < last"), "shared-buckets")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch in batches:
            own = [shingles(value.as_py() or "", words, codes) for value in batch.column(1)]
            columns = [pa.array([len(x) for x in own], pa.int64()), *(pa.array([f(x).tobytes() for x in own], pa.binary()) for f in (np.asarray, bitmap))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["set", "n", "elements", "bits"])

    wanted = stage(sets.join(met.select("set").distinct(), "set").select("set", "row"), "compared-sets")
    texts = _may_hold(source, wanted).join(wanted, "row").dropDuplicates(["row"]).select("set", "text")
    elements = stage(texts.mapInArrow(listed, "set long, n long, elements binary, bits binary"), "set-elements")

    stars = stage(met.where("set <> leader").groupBy("leader", "set").agg(F.max("n").alias("n")), "leaders")
    parts = stars.groupBy("leader").agg(F.count("*").alias("size"), F.max("n").alias("largest")).select("leader", _halves("size", "largest").alias("parts"))
    dealt = stars.join(parts, "leader").select("leader", "set", F.xxhash64("leader", F.pmod(F.xxhash64("set"), "parts")).alias("tile"))
    tiles = dealt.select("tile", "set").union(dealt.select("tile", "leader").distinct())
    links = _tile_links(tiles.withColumn("root", F.col("set")), elements, percent)

    third = ~F.col("set").isin(F.col("leader"), F.col("last"))
    rooted = met.join(components(links), met["set"] == F.col("node"), "left").select("key", "set", "n", F.coalesce("root", "set").alias("root"), third.alias("third"))
    members = stage(rooted.distinct(), "rooted-sets")
    mixed = members.groupBy("key").agg(
        F.count("*").alias("size"), F.max("n").alias("largest"), F.bit_xor(F.xxhash64("set")).alias("members"),
        (F.max("third") & (F.min("root") < F.max("root"))).alias("open"))
    mixed = stage(mixed.where("open").dropDuplicates(["members", "size"]).select("key", _halves("size", "largest").alias("parts")), "open-buckets")
    if not mixed.isEmpty():
        own = members.join(mixed, "key").withColumn("part", F.pmod(F.xxhash64("set"), "parts"))
        paired = own.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
        tile = F.xxhash64("key", F.least("part", "with"), F.greatest("part", "with"))
        links = links.union(_tile_links(paired.select(tile.alias("tile"), "set", "root").distinct(), elements, percent))

    linked = stage(components(links), "jaccard-roots")
    named = sets.join(linked, sets["set"] == linked["node"], "left").select("set", "first", F.coalesce("root", "set").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stage(named.join(smallest, "root").select("set", "component_id"), "jaccard-groups")
    empty = marked.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return marked.where("n > 0").join(named, "set").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(empty)
