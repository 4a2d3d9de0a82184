"""Groups of similar texts against brute force over all pairs. All rows are made up."""

import random

import numpy as np

from stockcast.llm import jaccard_join as JJ


def runs(text):
    words = (text or "").split()
    return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def brute_force(texts):
    sets, group = [runs(t) for t in texts], list(range(len(texts)))
    close = [[j for j, b in enumerate(sets) if i == j or (a and b and 100 * len(a & b) >= 90 * len(a | b))] for i, a in enumerate(sets)]
    for _ in texts:
        group = [min(group[j] for j in near) for near in close]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        at = draw.randrange(len(words))
        words[at : at + draw.randrange(2)] = [f"new{draw.randrange(10**6)}"] * draw.randrange(1, 3)
    return words


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(JJ, "TILE_SETS", 4)
    draw = random.Random(2)
    texts = [None, "", "a b", "a  b", "a b c", "b a", "x", " \n", "the same text " * 40]
    for size in (1, 4, 9, 30, 90, 400):
        base = [f"w{draw.randrange(900)}" for _ in range(size)]
        texts += [" ".join(edited(draw, base, draw.randrange(1 + size // 20))) for _ in range(14)]
        texts += [" ".join(base[: size - draw.randrange(1 + size // 8)]) for _ in range(6)]
    passage = " ".join(f"p{k}" for k in range(60))
    texts += [f"{passage} own{k} " + " ".join(f"o{k}-{j}" for j in range(k % 9)) for k in range(40)]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, JJ.jaccard_groups(docs).collect()))
    assert got == brute_force(texts)


def test_similar_sets_share_a_bucket():
    draw = np.random.default_rng(7)
    for size in [*range(1, 40), 200, 3000]:
        base = np.unique(draw.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
        for _ in range(20):
            drop = draw.integers(0, len(base) // 10 + 1)
            other = np.unique(np.concatenate([draw.permutation(base)[drop:], draw.integers(0, 1 << 63, draw.integers(0, size // 9 + 2), np.uint64)]))
            common = len(np.intersect1d(base, other))
            if 100 * common >= 90 * (len(base) + len(other) - common):
                assert set(JJ.bucket_keys(base, 90).tolist()) & set(JJ.bucket_keys(other, 90).tolist())


def test_odd_rows_have_a_defined_result(spark):
    rows = [(1, "One two three", "s"), (1, "One two three", "s"), (None, "one TWO three", "s"), (None, None, "s"), (4, "long " * 60_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set string")
    got = sorted(map(str, map(tuple, JJ.jaccard_groups(docs).collect())))
    assert got == ["(1, 1, 1)", "(1, 1, 1)", "(4, 1, 4)", "(None, 0, None)", "(None, 1, 1)"]
    assert JJ.jaccard_groups(docs.where("doc_id > 9")).count() == 0


def test_bucket_keys_are_shuffled_once(spark, monkeypatch, capsys):
    """They are far more rows than there are texts."""
    plans, write = {}, JJ.stage

    def explained(rows, label):
        capsys.readouterr()
        rows.explain()
        plans[label] = capsys.readouterr().out
        return write(rows, label)

    monkeypatch.setattr(JJ, "stage", explained)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        JJ.jaccard_groups(spark.createDataFrame([(1, "a b c d"), (2, "a b c d e")], "doc_id long, text string"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans["shared-buckets"].count("Exchange hashpartitioning(key") == 1
