"""Classifiers on held-out documents; URL filters and archives on made-up pages."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vigencia.llm import queries
from vigencia.llm.language_id import fit_language_models, identify_languages
from vigencia.llm.quality import fit_quality_model, score_quality
from vigencia.llm.url_filter import judge_pages
from vigencia.llm.warc import archive_pages, read_archive

ODD = [(1, None, "x"), (2, "", "x"), (3, " 12 !?", "x"), (4, "the " * 40_000, "x"), (4, "Привет, как дела, мой дорогой друг", None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


def test_language_of_held_out_documents(spark, odd):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = queries.document_languages(spark, data_dir("sf0.01")).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert found.agg(F.avg(F.col("accepted").cast("int"))).first()[0] > 0.99
    model = fit_language_models(docs, F.lit(True))
    got = [(r.doc_id, r.lang_pred, r.lang_accepted) for r in identify_languages(odd, model).collect()]
    assert got[:4] == [(1, "und", False), (2, "und", False), (3, "und", False), (4, "en", True)]
    assert not got[4][2]  # no language of the corpus
    nothing = fit_language_models(docs.limit(0), F.lit(True))
    assert [r.lang_accepted for r in identify_languages(odd, nothing).collect()] == [False, False, False, True, True]


@pytest.mark.parametrize("seed", ["a", "b", "c", "d"])
def test_copies_of_one_text_leave_a_language_known(spark, seed):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang = 'en'").select("text", "lang").distinct().limit(60)
    copies = spark.range(6000).select(F.lit("The same few words again and again.").alias("text"), F.lit("en").alias("lang"))
    model = fit_language_models(docs.union(copies), F.lit(True), rows=40, seed=seed)
    assert model.languages == ["en"] and model.usual[0] > 0
    found = identify_languages(docs, model)
    assert found.where("lang_accepted").count() == found.count()


def test_every_language_is_calibrated(spark):
    docs = spark.createDataFrame([(f"word {'abcdefghij'[i]} of a made-up text", "en") for i in range(10)], "text string, lang string")
    for seed in "abcdef":  # with so few texts to take, some seeds take none to calibrate on
        model = fit_language_models(docs, F.lit(True), rows=1, seed=seed)
        assert model.languages == ["en"] and model.usual[0] > 0


def test_quality_of_held_out_documents(spark, odd):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    model = fit_quality_model(spark.read.parquet(f"{folder}/documents.parquet"), labels, F.lit(True))
    got = score_quality(odd, model)
    assert got.columns == ["doc_id", "score", "predicted"] and all(0 <= r.score <= 1 for r in got.collect())
    nothing = fit_quality_model(odd, labels.limit(0), F.lit(True))
    assert {r.score for r in score_quality(odd, nothing).collect()} == {0.5}


def test_decisions_reach_aliases(spark):
    pages = [  # made-up pages
        (1, "http://a.com/x", '<link rel="canonical" href="http://b.net/y">', None, "block"),
        (2, "http://c.com/", "<meta http-equiv='refresh' content='0; url=http://a.com/x'>", None, "block"),
        (3, "http://d.com/q", "<LINK href=/z rel=canonical>", None, "allow"),
        (4, None, "x", None, "allow"),
        (5, "no url", None, None, "allow"),
        (6, "HTTP://A.Org/fr/1?x", "", "org/fr/", "allow"),
        (7, "http://e.com", '<link rel=canonical href="https://www.org/fr/1"><meta http-equiv=refresh content="1;URL=//k.net/">', None, "allow"),
        (8, "http://s.example.net/en/", '<link rel=canonical href="http://b.net/y">', "example.net/en/", "allow"),
        (9, "http://s.example.net/de/#top", "", "net/", "block"),
        (10, "http://notexample.com/de/", "", None, "allow"),
        (2, "http://c.com/", "<meta http-equiv='refresh' content='0; url=http://a.com/x'>", None, "block"),
    ]
    # Page 8 is allowed by its own rule, and so are the no-rule aliases of the group it joins.
    expected = {p[0]: (p[3], p[4]) for p in pages} | {1: (None, "allow"), 2: (None, "allow")}
    frame = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string").withColumn("rule", F.lit("kept out"))
    got = judge_pages(frame, queries.URL_RULES).collect()
    assert len(got) == len(pages) and {r.page_id: (r.rule, r.verdict) for r in got} == expected
    alone = judge_pages(frame.where("page_id <> 8"), queries.URL_RULES).where("page_id in (1, 2)")
    assert {r.verdict for r in alone.collect()} == {"block"}
    assert judge_pages(frame.limit(0), queries.URL_RULES).count() == 0


def test_archive_round_trip(spark, scratch):
    pages = [(3, "http://a/é x", "<p>hé"), (1, None, "<p>hé"), (7, "u", None), (9, "v", ""), (5, "w", "z\r\n\r\nWARC/1.1\r\n" * 3), (4, "long", "y" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive_pages(frame, f"file:{scratch}/a")
    got = {r.record_id: r for r in read_archive(spark, f"file:{scratch}/a").collect()}
    for page, _, html in pages:
        r, body = got[f"urn:page:{page}"], (html or "").encode()
        again = {3: "urn:page:1", 9: "urn:page:7"}.get(page)
        assert (r.record_type, r.refers_to, r.payload_bytes) == ("revisit" if again else "response", again, len(body))
        assert again or bytes(r.payload) == body
    revisits = read_archive(spark, f"file:{scratch}/a", "record_id string, record_type string").where("record_type = 'revisit'")
    assert {r.record_id for r in revisits.collect()} == {"urn:page:3", "urn:page:9"}
    archive_pages(frame, f"file:{scratch}/b", least_bytes=1)
    assert read_archive(spark, f"file:{scratch}/b").where("record_type = 'revisit'").count() == 1
    archive_pages(frame.limit(0), f"file:{scratch}/c")
    assert read_archive(spark, f"file:{scratch}/c").count() == 0


def test_archive_keeps_payloads_of_pages_that_share_an_id(spark, scratch):
    pages = [(1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c"), (None, "d"), (3, "d")]
    archive_pages(spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string"), f"file:{scratch}/a")
    got = read_archive(spark, f"file:{scratch}/a").collect()
    responses = [(r.record_id, bytes(r.payload)) for r in got if r.record_type == "response"]
    assert sorted(responses) == [("urn:page:", b"c"), ("urn:page:1", b"a"), ("urn:page:2", b"b"), ("urn:page:3", b"d")]
    revisits = [(r.record_id, r.refers_to) for r in got if r.record_type == "revisit"]
    assert sorted(revisits) == [("urn:page:", "urn:page:1"), ("urn:page:", "urn:page:3"), ("urn:page:2", "urn:page:1")]
