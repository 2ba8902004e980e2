"""The text jobs with production settings: functions of (spark, folder of tables)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigencia.llm.divergence import source_divergence
from vigencia.llm.fingerprints import fingerprint_edits
from vigencia.llm.frames import read
from vigencia.llm.jaccard_join import jaccard_groups
from vigencia.llm.language_id import fit_language_models, identify_languages
from vigencia.llm.mixing import mix_sources
from vigencia.llm.packing import pack_documents
from vigencia.llm.quality import fit_quality_model, score_quality
from vigencia.llm.resampling import resample
from vigencia.llm.search import search
from vigencia.llm.sharding import shard_documents
from vigencia.llm.url_filter import judge_pages
from vigencia.llm.warc import archive_pages, read_archive
from vigencia.session import shared_dir

#: Hosts, with their subdomains, and path starts that crawls leave out or always keep.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def held_out(parts: int, rest: int) -> Column:
    """Documents kept from learning: those whose id, as text, has a CRC-32 with this remainder."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == rest


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of the documents."""
    docs = read(spark, folder, "documents")
    model = fit_quality_model(docs, read(spark, folder, "labels"), ~held_out(5, 0))
    return score_quality(docs.select("doc_id", "text", held_out(5, 0).alias("held_out")), model)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness."""
    return fingerprint_edits(read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every fiftieth one's whole text."""
    return search(read(spark, folder, "documents"), F.col("doc_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id of its group of near copies."""
    return jaccard_groups(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(read(spark, folder, "documents"), 8)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents replicated so that large sources weigh less, in random order, with the copy's number."""
    return mix_sources(read(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, the rule that fits it and whether it may be used."""
    return judge_pages(read(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives written to the cluster's shared folder."""
    archive = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    archive_pages(read(spark, folder, "pages"), archive)
    columns = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")  # a page without an id has none here
    return read_archive(spark, archive, columns).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens, the vocabulary's own end mark read as one token."""
    return pack_documents(read(spark, folder, "documents"), vocabulary(), special=(("<|endoftext|>", 50256),))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs = read(spark, folder, "documents")
    model = fit_language_models(docs, ~held_out(4, 2))
    found = identify_languages(docs.select("doc_id", "text", held_out(4, 2).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight as a text like the benchmark's; the best tenth, drawn at random by weight, has ranks."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's use of words is from the others of its language, and the terms that set it apart."""
    return source_divergence(read(spark, folder, "documents"))
