"""Collocations and the automata that count them, against plain counting. All rows are made up."""

import random
import re
from collections import Counter

import numpy as np

from stockcast.llm import collocations as CO
from stockcast.llm.phrase_counts import PhraseCounts


def counted(text, longest=3):
    runs = Counter()
    for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
        words = re.findall(r"[^ \t]+", piece)
        runs.update(tuple(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    return runs


def brute_force(docs, best):
    by_lang = {}
    for lang, text in docs:
        by_lang.setdefault(lang or "und", Counter()).update(counted(text))
    out = []
    for lang, f in by_lang.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in [q[k : k + len(p)] for k in range(len(q))] for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, k + 1, p.decode(), -a, left, right, n, -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


def made_up(draw):
    words = ["the", "The", "cat", "dog", "é", "日本", "a\x01b", "x", "new", "york", "city"]
    text = ""
    for _ in range(draw.randrange(120)):
        text += draw.choice([*words, "new york city", "New  York"]) + draw.choice([" ", " ", " ", "\t", ". ", ",", "\n", "\x0b"])
    return text


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(CO, "RANGE_BYTES", 4000)
    draw = random.Random(8)
    rows = [(draw.choice(["en", "de", None, "und"]), made_up(draw)) for _ in range(500)] + [("en", None), ("fr", ""), (None, " . ")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "lang string, text string, phrase string")
    got = sorted(map(tuple, CO.collocations(docs, best=40).collect()))
    assert got == brute_force(rows, 40) and len(got) > 100
    assert CO.collocations(docs.where("lang = 'none'")).count() == 0


def test_automata_of_shards_and_ranges_add_up():
    draw = np.random.default_rng(3)
    words = [f"w{k}".encode() for k in range(30)]
    shards = [draw.integers(-1, 30, 4000) for _ in range(3)]
    want = Counter()
    for tokens in shards:
        want.update(counted(" ".join("." if t < 0 else f"w{t}" for t in tokens)))
    parts = {}
    for tokens in shards:
        for k, part in PhraseCounts.of(tokens, words, 3).by_prefix(7):
            parts.setdefault(k, []).append(PhraseCounts.unpack(part.pack()))
    whole = [PhraseCounts.union(p) for p in parts.values()]
    for run, count in want.items():
        assert sum(a.count([w.encode() for w in run]) for a in whole) == count
    frequent = {tuple(w.decode() for w in run): c for a in whole for run, c in a.frequent(12).runs(12)}
    assert frequent == {p: c for p, c in want.items() if len(p) > 1 and c >= 12}
    assert whole[0].count([b"unknown"]) == 0
