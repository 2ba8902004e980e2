"""Text jobs on tables with clashing column names, missing ids and unusual texts, all made up."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigencia.llm.jaccard_join import drop_near_duplicates
from vigencia.llm.language_id import fit_language_models, identify_languages
from vigencia.llm.mixing import mix_sources
from vigencia.llm.packing import cut_into_pieces
from vigencia.llm.queries import archived_pages, vocabulary
from vigencia.llm.url_filter import judge_pages


def test_pages_without_an_id_and_with_a_column_named_id(spark, scratch):
    rows = [(None, "http://a", "x", 5), (None, None, "y", 5), (1, "http://b", "x", 6), (2, "http://c", "x", 6)]
    spark.createDataFrame(rows, "page_id long, url string, html string, id int").write.parquet(f"{scratch}/pages.parquet")
    got = sorted(((r.page_id, r.record_type, r.refers_to) for r in archived_pages(spark, scratch).collect()), key=str)
    assert got == [(1, "response", None), (2, "revisit", 1), (None, "response", None), (None, "revisit", 1)]


def test_near_copies_beside_columns_named_like_keys(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, 7, "t"), (2, text, 8, "t"), (2, text, 8, "t"), (3, "other words", 9, "t")], "doc_id long, text string, _id int, id_ string")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns and sorted((r.doc_id, r._id) for r in got.collect()) == [(1, 7), (3, 9)]


def test_a_column_named_like_the_copy_number_gives_way(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("old").alias("Copy"))
    got = mix_sources(docs, size=3.0)
    assert got.columns == ["doc_id", "source", "copy"] and got.where("copy = 0").count() == got.select("doc_id").distinct().count()
    assert mix_sources(docs, copy_col=None).columns == docs.columns


@pytest.mark.parametrize("page, link", [("http://b.com", "http://b.com/"), ("http://b.com/", "https://b.com")])
def test_a_site_is_one_page_with_and_without_a_slash(spark, page, link):
    rows = [(1, "http://bad.net/x", f'<link rel="canonical" href="{link}">'), (2, page, None), (3, "http://c.com", None)]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), {"net/": "block"})
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "block", 3: "allow"}


def test_marks_alone_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "́̈", None), (3, "12", None), (4, "ét", None)], "doc_id long, text string, lang string")
    got = identify_languages(docs, fit_language_models(docs, F.lit(True)))
    assert {r.doc_id: r.lang_pred for r in got.collect()} == {1: "en", 2: "und", 3: "und", 4: "en"}


def test_end_marks_in_texts_are_tokens_if_wanted(spark):
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", "<|im_start|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = cut_into_pieces(docs, vocabulary(), with_ids=True, special=(("<|endoftext|>", 50256),))
    assert {r.doc_id: r.ids for r in got.collect()} == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
