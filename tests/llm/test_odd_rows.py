"""Odd inputs to the text operators and pipeline stages: nulls, empty tables, repeated rows,
texts of very many words, and extra columns whose names clash. All rows are made up."""

import os
from pathlib import Path

import pytest

import corpus_pipeline as CP
from stockcast.llm.line_dedup import line_dedup
from stockcast.llm.packing import pack_documents
from stockcast.llm.piece_bpe import decode_ids, encode_texts
from stockcast.llm.quality_classifier import document_quality, fit_classifier, score_texts
from stockcast.llm.quality_rules import quality_rules
from stockcast.llm.simhash import simhash_groups
from stockcast.llm.surrogates import replace_personal_data
from stockcast.llm.url_filter import Rule, url_filter
from stockcast.llm.vector_search import nearest_vectors
from stockcast.llm.warc import archived_pages

VOCABULARIES = Path(os.environ.get("TOKENIZER_DIR", "missing"))
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES.exists(), reason="needs the vocabulary files")

COLUMNS = "doc_id long, text string, n_chars long, removed string, score string, doc string, bits string, _doc string, _rows string, _score string"
PROSE = "\n".join(f"A walk along river {k} takes most of the day if the weather holds." for k in range(6))
ROWS = [(k, t, len(t or ""), "r", "s", "d", "b", "_d", "_r", "_s") for k, t in [
    (1, PROSE), (2, PROSE), (2, PROSE), (3, None), (4, ""), (None, "no id at all"), (None, None), (5, "word " * 60_000), (6, " \n\n ")]]


def odd(spark, rows=ROWS):
    return spark.createDataFrame(rows, COLUMNS)


def byte_ranks():
    return (VOCABULARIES / "byte_bpe_50k.tiktoken").read_bytes()


def piece_model():
    return (VOCABULARIES / "piece_bpe_32k.model").read_bytes()


ONE_ROW_EACH = {
    "line dedup": line_dedup,
    "quality rules": quality_rules,
    "groups": simhash_groups,
    "surrogates": lambda docs: replace_personal_data(docs, b"key"),
    "pieces": lambda docs: decode_ids(encode_texts(docs, piece_model()), piece_model()),
}


@needs_vocabularies
@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_odd_row_gives_one_row(spark, name):
    operator = ONE_ROW_EACH[name]
    assert sorted(str(r["doc_id"]) for r in operator(odd(spark)).collect()) == sorted(str(r[0]) for r in ROWS)
    assert operator(odd(spark, [])).count() == 0


@needs_vocabularies
def test_packing_holds_every_odd_row(spark):
    packed = pack_documents(odd(spark), byte_ranks(), 2)
    first = [r["doc_id"] for r in packed.where("piece = 0").collect()]
    assert sorted(map(str, first)) == sorted(str(r[0]) for r in ROWS)
    assert pack_documents(odd(spark, []), byte_ranks(), 2).count() == 0


def test_copies_of_a_text_lose_it_but_the_first(spark):
    kept = line_dedup(odd(spark)).where("doc_id IN (1, 2)").select("doc_id", "text", "_doc").collect()
    assert sorted(map(tuple, kept)) == [(1, PROSE, "_d"), (2, "", "_d"), (2, "", "_d")]


def test_classifier_tells_held_out_prose_from_noise(spark):
    texts = [(k, f"The {a} sat by the {b} and looked at the {a}." * 5 if k % 2 else f"{a} {a} $$ {b} >> {a} {a} $$" * 9)
             for k in range(400) for a, b in [(f"cat{k % 7}", f"door{k % 5}")]]
    docs = spark.createDataFrame([*texts, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((k, k % 2) for k, _ in texts), (None, 1), (3, None)], "doc_id long, quality int")
    rows = document_quality(docs, labels).collect()
    judged = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in judged) >= 0.95 * len(judged) > 50


def test_classifier_without_labels_scores_one_half(spark):
    docs, labels = odd(spark), spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in score_texts(docs, fit_classifier(docs, labels, "quality")).collect()} == {0.5}
    assert document_quality(odd(spark, []), labels).count() == 0


RULES = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("allow", "com/garden/"), Rule("block", "com/casino/")]


def test_rules_come_before_the_address_models(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.ORG/es/a?b", "https://example.org/ES/", "http://badexample.org#x", "http://borg/", "ftp://a.com"]
    urls += [f"http://site{k}.com/{word}/page{k}" for k in range(60) for word in ("garden", "casino")]
    urls += [f"http://other{k}.net/{word}/page{k}" for k in range(9) for word in ("garden", "casino")]
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter(pages, RULES).collect()}
    assert len(found) == len(urls)
    assert [(found[k]["host"], found[k]["path"], found[k]["rule"]) for k in range(8)] == [
        ("", "", None), ("", "", None), ("", "", None), ("www.example.org", "/es/a", "example.org/es/"), ("example.org", "/ES/", "org/"),
        ("badexample.org", "", None), ("borg", "/", None), ("a.com", "", None)]
    assert all(found[k]["verdict"] == ("allow" if "garden" in u else "block") for k, u in enumerate(urls) if u and ".net/" in u)
    assert url_filter(pages.where("page_id < 0"), RULES).count() == 0


def test_address_models_tell_digits_apart(spark):
    rules = [Rule("allow", "example.org/en/"), Rule("block", "example.org/en/1")]
    urls = [f"http://example.org/en/{k}" for k in range(1000, 10_000, 7)] + [f"http://example.net/en/{k}" for k in (1234, 1432, 4321, 3214)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r["url"]: r["verdict"] for r in url_filter(pages, rules).collect()}
    assert [found[u] for u in urls[-4:]] == ["block", "block", "allow", "allow"]


def test_vectors_with_holes_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (50, [1.0, 1.0]), (7, [1.0, 0.5]), (8, None), (9, [None, 1.0]), (10, [float("nan"), 1.0]), (11, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r[c] for c in ("query_id", "rank", "vec_id", "score")) for r in nearest_vectors(vectors).collect()]
    a, b = 256 * 256 + 128 * 128, 256 * 256 + 256 * 128
    assert sorted(got) == [(0, 1, 50, b), (0, 2, 7, a), (50, 1, 0, b), (50, 2, 7, b)]
    assert nearest_vectors(vectors.where("vec_id < 0")).count() == 0


def test_archives_take_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "", ""), (None, "u", "x"), (3, "a\r\nb", "x" * 3_000_000)], "page_id long, url string, html string")
    rows = archived_pages(pages).collect()
    assert sorted((str(r["page_id"]), r["record_type"], r["payload_bytes"]) for r in rows) == [
        ("1", "revisit", 0), ("2", "response", 0), ("3", "response", 3_000_000), ("None", "response", 1)]
    assert archived_pages(pages.where("page_id < 0")).count() == 0


@needs_vocabularies
@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_pipeline_stages_return_the_columns_they_got(spark, tmp_path, rows):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = odd(spark, rows)
    for _, step in CP.STAGES[:-1]:
        kept = step(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert kept.count() <= len(rows)
    odd(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = {r["doc_id"] for r in CP.run(spark, str(tmp_path)).collect()}
    assert packed == ({1, 5, None} if rows else set())
