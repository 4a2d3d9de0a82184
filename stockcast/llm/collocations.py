"""Mining of collocations: word runs that occur together more often than their parts suggest.

Each task counts the runs of its texts in an automaton (:mod:`.phrase_counts`) and cuts it by
ranges of first words. The automata of one range, from all tasks, are united and their weights
summed. Frequent runs are then split in two, and the parts are looked up in the automata of
their own ranges. Only automata and frequent runs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .phrase_counts import PhraseCounts, prefix_ranges, word_hashes

#: Words counted before a task writes its automata, and states united at once.
SHARD_WORDS, UNITED = 1_500_000, 2_000_000

#: Bytes of text behind one range, and the most ranges.
RANGE_BYTES, MOST_RANGES = 12 << 20, 1 << 14

#: Tasks that look up the parts of one range. A very common word is part of many runs.
SALTS = 16

#: Characters that end a run, made one that no word holds.
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


class Numbers(dict):
    """Numbers new keys in order."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


def _counted(batches: Iterator[pa.RecordBatch], longest: int, ranges: int) -> Iterator[pa.RecordBatch]:
    numbers, waiting, size = Numbers({b".": 0}), {}, 0

    def automata() -> Iterator[pa.RecordBatch]:
        words = list(numbers)[1:]
        for lang, texts in waiting.items():
            tokens = np.concatenate(texts) - 1
            used, tokens = np.unique(tokens, return_inverse=True)
            own = [words[k] for k in used.tolist() if k >= 0]
            counts = PhraseCounts.of(tokens - (used[0] < 0), own, longest)
            for k, part in counts.by_prefix(ranges):
                yield pa.RecordBatch.from_pydict({"lang": [lang], "range": pa.array([k], pa.int32()), "automaton": [part.pack()]})

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            raw = (text.as_py() or "").encode("utf-8", "replace").lower().translate(BREAKS)
            tokens = raw.replace(b".", b" . ").split()
            waiting.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, [*tokens, b"."]), np.int64, len(tokens) + 1))
            size += len(tokens)
            if size >= SHARD_WORDS:
                yield from automata()
                numbers, waiting, size = Numbers({b".": 0}), {}, 0
    yield from automata()


def _united(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """One automaton of frequent runs for each language and range, and the words counted in it.
    Rows come sorted by both."""
    key, parts = None, []

    def done() -> Iterator[pa.RecordBatch]:
        if parts:
            whole = PhraseCounts.union(parts)
            columns = {"lang": [key[0]], "range": pa.array([key[1]], pa.int32()), "words": [int(whole.levels[0].weight.sum())]}
            yield pa.RecordBatch.from_pydict({**columns, "automaton": [whole.frequent(least).pack()]})

    for batch in batches:
        for lang, place, automaton in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (lang, place):
                yield from done()
                key, parts = (lang, place), []
            parts.append(PhraseCounts.unpack(automaton))
            if sum(p.size() for p in parts) >= UNITED and len(parts) > 8:
                parts = [PhraseCounts.union(parts)]
    yield from done()


ASKED = "lang string, range int, part binary, phrase string, a long, cut int, is_rest boolean"


def _asked(batches: Iterator[pa.RecordBatch], least: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Both parts of each frequent run for each way to cut it, with the range they lie in."""
    for batch in batches:
        for lang, automaton in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows = [(run[a:b], run, count, cut, a > 0) for run, count in PhraseCounts.unpack(automaton).runs(least)
                    for cut in range(1, len(run)) for a, b in ((0, cut), (cut, len(run)))]
            if not rows:
                continue
            parts, runs, counts, cuts, rest = zip(*rows, strict=True)
            first = word_hashes(p[0] for p in parts)
            second = np.where([len(p) > 1 for p in parts], word_hashes(p[min(1, len(p) - 1)] for p in parts), np.uint64(0))
            columns = [pa.array([lang] * len(rows), pa.string()), pa.array(prefix_ranges(first, second, ranges).astype(np.int32)),
                       pa.array([b" ".join(p) for p in parts], pa.binary()), pa.array([b" ".join(r).decode("utf-8", "replace") for r in runs]),
                       pa.array(counts, pa.int64()), pa.array(cuts, pa.int32()), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in ASKED.split(", ")])


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The count of each part. The automaton of a range comes before what is asked of it."""
    automaton, known = None, {}
    for batch in batches:
        counts = []
        for packed, part in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            if packed.is_valid:
                automaton, known = PhraseCounts.unpack(packed.as_py()), {}
                counts.append(None)
                continue
            if part not in known:
                known[part] = automaton.count(part.split(b" "))
            counts.append(known[part])
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(counts, pa.int64())], names=[*batch.schema.names[2:], "count"])


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, share: int = 50, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``best`` collocations of 2 to ``longest`` words in each language.

    Texts are lower-cased (A-Z), split into pieces at punctuation and line ends, and these into
    words at blanks and tabs. A run of words that occurs ``a`` >= ``least`` times is scored by
    floor(10^6 * a * a / (l * r)), where ``l`` and ``r`` count its first and last part, for the cut
    with the lowest score (the first of equals). A run inside a longer one that occurs at least
    ``share`` of 100 times as often is left out. Returns ``lang``, ``rank`` (by score, then ``a``, both
    falling, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    A null language is ``und``. Null and empty texts hold no words. Repeated rows count each.
    Scores are exact while ``a`` is under 10^15."""
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = source.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = min(MOST_RANGES, 1 + size // RANGE_BYTES)
    counted = stage(source.mapInArrow(lambda rows: _counted(rows, longest, ranges), "lang string, range int, automaton binary"), "phrase-shards")
    sorted_parts = counted.repartition("lang", "range").sortWithinPartitions("lang", "range")
    united = stage(sorted_parts.mapInArrow(lambda rows: _united(rows, least), "lang string, range int, words long, automaton binary"), "phrase-counts")

    asked = united.select("lang", "automaton").mapInArrow(lambda rows: _asked(rows, least, ranges), ASKED)
    asked = asked.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int")).withColumn("automaton", F.lit(None).cast("binary"))
    copies = united.select("lang", "range", "automaton", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    place = ["lang", "range", "salt"]
    together = copies.unionByName(asked, allowMissingColumns=True).repartition(*place).sortWithinPartitions(*place, F.col("automaton").isNull())
    columns = ["lang", "phrase", "a", "cut", "is_rest"]
    found = together.select("automaton", "part", *columns).mapInArrow(_answered, "lang string, phrase string, a long, cut int, is_rest boolean, count long")

    cuts = found.where("phrase IS NOT NULL").groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(~F.col("is_rest"), F.col("count"))).alias("l"), F.max(F.when(F.col("is_rest"), F.col("count"))).alias("r"))
    exact = "(1000000BD * CAST(a AS decimal(15,0)) * CAST(a AS decimal(15,0))) div (CAST(l AS decimal(19,0)) * CAST(r AS decimal(19,0)))"
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("lowest"))
    scored = stage(scored.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"), "phrase-scores")

    words = F.split("phrase", " ", -1)
    starts = lambda size: F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), starts))
    longer = scored.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).withColumn("rank", F.col("rank").cast("long"))
    totals = united.groupBy("lang").agg(F.sum("words").alias("n"))
    return ranked.join(F.broadcast(totals.where("n > 0")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
