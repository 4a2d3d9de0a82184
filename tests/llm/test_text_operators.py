"""Each text operator against brute force or an exact round trip. All rows are made up."""

import os
from pathlib import Path

import numpy as np
import pytest

from stockcast.llm import line_dedup as LD
from stockcast.llm import packing as PK
from stockcast.llm import piece_bpe as PB
from stockcast.llm import simhash as SH
from stockcast.llm import surrogates as SU
from stockcast.llm import vector_search as VS
from stockcast.llm import warc as WA
from stockcast.llm.quality_rules import quality_rules

VOCABULARIES = Path(os.environ.get("TOKENIZER_DIR", "missing"))
TEXTS = [None, "", " ", "a  b", "Straße\n\n日本 😀", "x" * 3000, "the cat " * 400, "the cat"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.skipif(not VOCABULARIES.exists(), reason="needs the vocabulary files")
def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    model = (VOCABULARIES / "piece_bpe_32k.model").read_bytes()
    rows = PB.decode_ids(PB.encode_texts(documents(spark, TEXTS), model), model).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r["ids"] == library.encode(r["text"] or "")
        assert r["decoded"] == library.decode(r["ids"])


@pytest.mark.skipif(not VOCABULARIES.exists(), reason="needs the vocabulary files")
def test_packed_pieces_hold_every_token_once_without_gaps(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(str(VOCABULARIES / "byte_bpe_50k.json"))
    rows = PK.pack_documents(documents(spark, TEXTS), (VOCABULARIES / "byte_bpe_50k.tiktoken").read_bytes(), 2, size=64).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r["length"] == 64 for r in pieces[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


@pytest.mark.skipif(not VOCABULARIES.exists(), reason="needs the vocabulary files")
@pytest.mark.parametrize("blanks", [" " * 1_000_000, " \n\t\u3000" * 5000, "\n" * 20_000])
def test_ids_equal_the_library_on_long_blanks_and_added_tokens(blanks):
    from tokenizers import Tokenizer

    from stockcast.llm.queries import added_tokens

    library = Tokenizer.from_file(str(VOCABULARIES / "byte_bpe_50k.json"))
    own = PK.ByteTokenizer((VOCABULARIES / "byte_bpe_50k.tiktoken").read_bytes(), added_tokens(str(VOCABULARIES)))
    for text in (blanks, f"a{blanks}b", f"a{blanks}<|endoftext|> b<|endoftext|>{blanks}.{blanks}", "a <|endoftext|>b <|endoftext|"):
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_placement_equals_a_plain_best_fit():
    draw, bins, spaces = np.random.default_rng(6), PK.BestFit(64, 5), []
    for length in draw.integers(1, 65, 3000).tolist():
        free = min((s for s in spaces if s >= length), default=64)
        assert bins.place(length)[1] == 64 - free
        if free in spaces:
            spaces.remove(free)
        elif len(spaces) == 5 and length < 64:
            spaces.remove(min(spaces))  # the fullest closes
        if free > length:
            spaces.append(free - length)


def test_common_blocks_go_from_the_later_document_only(spark):
    block = "\n".join(f"line {k} of a passage that two texts share" for k in range(8))
    texts = [f"own start\n{block}\nown end", f"another start\n{block}\nanother end", "line 1 of a passage that two texts share", None, ""]
    found = {r["doc_id"]: r["text"] for r in LD.line_dedup(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "another start\nanother end", 2: texts[2], 3: None, 4: ""}


def lines(name, count, words=20):
    return [f"{name}{k} " + "word " * (words - 1) for k in range(count)]


def test_short_common_lines_do_not_hide_a_passage(spark):
    menu, passage = lines("menu", 6, 2), lines("passage", 3)
    scattered = [x for k, m in enumerate(menu) for x in (m, f"own {k}")]
    texts = [[*scattered, *passage], [*passage, *menu], [menu[0], *passage, *passage]]
    found = {r["doc_id"]: r["text"] for r in LD.line_dedup(documents(spark, ["\n".join(t) for t in texts])).collect()}
    assert found == {0: "\n".join(texts[0]), 1: "\n".join(texts[1][3:]), 2: menu[0]}


def test_a_passage_put_together_from_lines_of_two_documents_stays_once(spark):
    a, b = lines("a", 1, 30)[0], lines("b", 1, 30)[0]
    found = {r["doc_id"]: r["text"] for r in LD.line_dedup(documents(spark, [a, b, f"{a}\n{b}", f"{a}\n{b}"])).collect()}
    assert found == {0: a, 1: b, 2: f"{a}\n{b}", 3: ""}


def test_deleted_lines_are_those_in_blocks_common_with_an_earlier_document(spark):
    draw = np.random.default_rng(3)
    texts = [draw.integers(1, 6, draw.integers(1, 14)).tolist() for _ in range(60)]  # line k has k words
    rows = LD.line_dedup(documents(spark, ["\n".join(" ".join("w" * k) for k in t) for t in texts]), min_words=12).collect()
    for r in rows:
        own, deleted = texts[r["doc_id"]], set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(own[a:b]) >= 12 and any(own[a:b] == t[k : k + b - a] for t in texts[: r["doc_id"]] for k in range(len(t))):
                    deleted |= set(range(a, b))
        assert {k for s in r["removed"] or () for k in range(s["start"], s["stop"])} == deleted


def test_one_line_repeated_very_often_is_aligned_at_once():
    many, few = (LD.Lines([b"x"] * n, [2] * n) for n in (30_000, 20_000))
    assert LD.common_blocks(many, few, 50) == [(0, 30_000)]


def test_simhash_groups_equal_brute_force(spark):
    base = " ".join(f"w{k}" for k in range(300))
    texts = [base, base.replace("w150", "other"), base.upper(), "quite different", None, "", "quite different"]
    rows = sorted(SH.simhash_groups(documents(spark, texts)).collect())
    bits = [SH.fingerprint(t or "", 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 4) for a in bits]
    assert [r["component_id"] for r in rows] == group
    assert [int(r["fingerprint"], 16) for r in rows] == bits


def test_search_equals_a_full_scan(spark):
    values = np.random.default_rng(1).integers(-9, 9, (300, 12)).astype(float)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(values)], "id long, vector array<double>")
    got = sorted(map(tuple, VS.search(rows.where("id % 50 = 0"), rows, 5).collect()))
    want = []
    for q in range(0, 300, 50):
        scores = values @ values[q]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:5]
        want += [(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(best)]
    assert got == want


def test_archives_give_back_the_pages(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b.example/ c", None), (4, "", "é\r\n\r\n" * 50)]
    WA.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    rows = {int(r["record_id"]): r for r in WA.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert (rows[1]["record_type"], rows[1]["refers_to"], rows[1]["payload_bytes"]) == ("revisit", "2", 8)
    assert [bytes(rows[k]["payload"]).decode() for k in (2, 3, 4)] == ["<p>x</p>", "", pages[3][2]]


def test_surrogates_keep_format_and_coreference():
    text = "Anna Petrova, +1 (212) 555-0100. Petrova: a.b@mail.example.com, 10.1.2.3"  # made up
    new, count = SU.rewrite(text, b"key", {})
    assert count == 6 and "Petrova" not in new and "555-0100" not in new
    surname = new.split()[1].rstrip(",")
    assert new.count(surname) == 2 and SU.GROUP[new.split()[0]] == ("latin", "female")


#: One of each kind, all made up.
NEIGHBOURS = ["+1 (826) 555-4081", "(212) 555-0100", "4111 1111 1111 1111", "190.137.223.204", "12@mail.example.com", "ES91 2100 0418 4502 0005 1332",
              "DE89 3704 0044 0532 0130 00", "0123456789abcdef0123456789abcdef", "sk-abcdefghijkl1234", "password: correcthorse1"]


@pytest.mark.parametrize("first", NEIGHBOURS)
def test_neighbouring_entities_get_the_surrogates_they_have_alone(first):
    alone = {x: SU.rewrite(x, b"key", {})[0] for x in NEIGHBOURS}
    for second in NEIGHBOURS:
        assert SU.rewrite(f"{first} {second}", b"key", {}) == (f"{alone[first]} {alone[second]}", 2)


@pytest.mark.parametrize("text", ["password: correcthorse", "sk-abcdefghijklmnop", "*Anna Schmidt*", "<b>Anna Schmidt", "x|Anna Schmidt/y"])
def test_entities_are_found_without_other_hints_in_the_text(text):  # made up
    assert SU.rewrite(text, b"key", {})[1] == 1 + ("Anna" in text)


@pytest.mark.parametrize(("text", "names", "count"), [
    ("Mary Jones", "Mary Jones", 2), ("Daniel Weber", "Daniel Weber", 2), ("John F. Kennedy", "John Kennedy", 2), ("ANNA SCHMIDT", "ANNA SCHMIDT", 2),
    ("Anna Schmidt came. Later Anna left.", "Anna Schmidt", 3), ("Dr. Weber and Mrs Jones", "Weber Jones", 2), ("Dr. Martin", "Martin", 1), ("Anna Maria von Schmidt", "Anna Maria Schmidt", 3),
    ("I saw Anna. The door shut.", "", 0), ("Mary Is Here", "", 0)])
def test_persons_are_found_in_every_spelling(text, names, count):  # made up
    new, n = SU.rewrite(text, b"key", {})
    assert n == count and not any(name in new for name in names.split())


@pytest.mark.parametrize("text", [
    "Published 2024-01-05 12:30", "on 05.01.2024 at noon", "range 1990 1995 2000", "1990 1995 2000 2005", "1998-2004", "ISBN 978-3-16-148410-0", "from 2024-01-05 to 2024-02-07",
    "Virginia Beach. The Beach was sunny", "Victoria Falls", "Austin City", "at 12:30:45", "std::vector a::b"])
def test_what_belongs_to_nobody_stays(text):
    assert SU.rewrite(text, b"key", {}) == (text, 0)


@pytest.mark.parametrize(("text", "hidden"), [
    ("Sean O'Brien", "O'Brien"), ("John O'Neil and Mr O’Hara", "O'Neil"), ("host 2001:db8::ff00:42:8329 up", "2001:db8::ff00:42:8329"),
    ("+1 (826) 555-4081 2024-01-05", "555-4081"), ("10.12.20.31", "10.12.20"), ("2024-01-05 +1 212 555 0100", "555 0100")])
def test_entities_beside_dates_and_marks_are_found(text, hidden):  # made up
    new, count = SU.rewrite(text, b"key", {})
    assert count and hidden not in new and ("2024-01-05" in new) == ("2024-01-05" in text)


def test_surrogates_never_run_out(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    mailboxes = [("email", f"{a}{b}@mail.example.com") for a in letters for b in letters]
    entities = spark.createDataFrame(mailboxes, "kind string, value string").union(spark.range(2_000_000).selectExpr("'surname'", "concat('name', id)")).repartition(8)
    attempts = {(r["kind"], r["value"]): r["attempt"] for r in SU.redraws(entities, b"key").collect()}
    drawn = {SU.draw(k, v, b"key", attempts.get((k, v), 0)) for k, v in mailboxes}
    assert len(drawn) == len(mailboxes) and drawn.isdisjoint(v for _, v in mailboxes)
    names = [f"name{k}" for k in range(0, 2_000_000, 10)]
    assert len({SU.draw("surname", n, b"key", attempts.get(("surname", n), 0)) for n in names}) == len(names)


def test_taken_surrogates_are_drawn_again(spark):
    entities = spark.createDataFrame([("ip", v) for v in "abc"], "kind string, value string")
    again = SU.redraws(entities, b"key", drawn=lambda kind, value, key, attempt: "same" if not attempt else f"{value}{attempt}")
    assert sorted(map(tuple, again.collect())) == [("ip", "b", 1), ("ip", "c", 1)]


def test_repeated_words_are_those_in_repeated_windows(spark):
    texts = ["a b c d a b c", "a a a a a", "a b c", None, "one two three four"]
    rows = sorted(quality_rules(documents(spark, texts)).select("doc_id", "n_repeat_words", "base_failed").collect())
    assert [r["n_repeat_words"] for r in rows] == [6, 5, 0, 0, 0] and all(r["base_failed"] for r in rows)
