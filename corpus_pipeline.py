"""Makes training sequences from raw documents, stage by stage.

    python -m corpus_pipeline <folder of tables> <output folder>

Each stage takes all that the one before it kept and is written as Parquet before
the next one reads it, so a lost executor costs no more than one stage's work.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from vigencia.llm.frames import read
from vigencia.llm.jaccard_join import drop_near_duplicates
from vigencia.llm.language_id import fit_language_models, keep_identified
from vigencia.llm.mixing import mix_sources
from vigencia.llm.packing import pack_documents
from vigencia.llm.quality import fit_quality_model, keep_good
from vigencia.llm.queries import held_out, vocabulary
from vigencia.session import build_session, shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    return keep_identified(docs, fit_language_models(docs, ~held_out(4, 2)))


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from ``labels``, doesn't reject."""
    return keep_good(docs, fit_quality_model(docs, read(spark, folder, "labels"), ~held_out(5, 0)))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mix_sources(docs, copy_col=None)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document's pieces, with their places in sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary(), with_ids=True).drop("ids_crc32")


STAGES = [
    ("language ID", known_languages),
    ("quality classifier", good_texts),
    ("n-gram Jaccard join", distinct_texts),
    ("mixing sources", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``folder``'s documents; what each keeps is written to the cluster's shared folder."""
    docs, out = read(spark, folder, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
