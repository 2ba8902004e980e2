"""Learned and fuzzy jobs: restatement risk and provider name clusters.

Both run on Spark ML: features are built with DataFrame expressions, the
model or the similarity search is distributed, and per-row Python is limited
to a vectorized text normal form.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
import uuid

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import (
    HashingTF,
    MinHashLSH,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from vigencia.operators.components import connected_components
from vigencia.session import shared_dir
from vigencia.tables import Tables

# --- Restatement risk -------------------------------------------------------------

TRAIN_BEFORE = dt.date(2020, 1, 1)


def fact_features(t: Tables) -> DataFrame:
    """One row per fact key (uftrg_id, desde_dt) with its label and features.

    ``restated`` is 1 when the key carries more than one version. Features use only
    what was known before the day of the fact's first load: days from period end to
    that load, month of year, whether the period starts mid-month, how many of the
    service's keys had been loaded and the share of them that had been restated, and
    the service's collection type and municipality typology.
    """
    pop = t["population"].where(F.col("uftrg_id").isNotNull() & F.col("desde_dt").isNotNull())
    loaded = F.when(F.col("carga_ts").isNotNull(), F.struct("carga_ts", "hasta_dt"))
    versions = pop.groupBy("uftrg_id", "desde_dt", "versi_id").agg(F.min(loaded).alias("first"))
    keys = versions.groupBy("uftrg_id", "desde_dt").agg(
        F.count("versi_id").alias("n_versions"), F.min("first").alias("first"),
        F.sort_array(F.collect_list(F.to_date("first.carga_ts"))).alias("loads"),  # one day a version
    ).select(
        "uftrg_id", "desde_dt", (F.col("n_versions") > 1).cast("double").alias("restated"), "first.hasta_dt",
        F.get("loads", F.lit(0)).alias("first_load"), F.get("loads", F.lit(1)).alias("second_load"),
    )
    # The window sorts one row per service and day of loading.
    events = keys.select("uftrg_id", F.explode(F.array(
        F.struct(F.col("first_load").alias("day"), F.lit(1).alias("new"), F.lit(0).alias("again")),
        F.struct(F.col("second_load").alias("day"), F.lit(0).alias("new"), F.lit(1).alias("again")),
    )).alias("_e")).select("uftrg_id", "_e.*").where("day is not null").groupBy("uftrg_id", "day").agg(
        F.sum("new").alias("new"), F.sum("again").alias("again")
    )
    before = Window.partitionBy("uftrg_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = events.select(
        "uftrg_id", F.col("day").alias("first_load"), F.sum("new").over(before).cast("double").alias("prior_keys"),
        (F.sum("again").over(before) / F.sum("new").over(before)).alias("prior_rate"),
    )
    keys = keys.join(history, ["uftrg_id", "first_load"], "left").fillna(0.0, ["prior_keys", "prior_rate"])
    lag = F.datediff("first_load", "hasta_dt")
    keys = keys.withColumn("load_lag", F.coalesce(lag, F.lit(0)).cast("double"))
    keys = keys.withColumn("month", F.month("desde_dt").cast("double"))
    keys = keys.withColumn("mid_month", (F.dayofmonth("desde_dt") != 1).cast("double"))
    # Largest codes are taken before each join, so that repeated dimension rows don't multiply.
    town = t["municipalities"].groupBy("elmun_id").agg(F.max("tpent_id").alias("tpent_id"))
    codes = [F.max("tprec_id").alias("tprec_id"), F.max("tpent_id").alias("tpent_id")]
    collected = t["municipal_services"].join(town, "elmun_id").groupBy("muntr_id").agg(*codes)
    service = t["contract_services"].select("uftrg_id", "muntr_id").join(collected, "muntr_id").groupBy("uftrg_id").agg(*codes)
    keys = keys.join(service, "uftrg_id", "left")
    return keys.fillna({"tprec_id": "none", "tpent_id": "none"})


def restatement_pipeline() -> Pipeline:
    cats = ["tprec_id", "tpent_id"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats])
    feats = VectorAssembler(
        inputCols=["load_lag", "month", "mid_month", "prior_rate", "prior_keys"] + [f"{c}_oh" for c in cats],
        outputCol="features",
    )
    lr = LogisticRegression(labelCol="restated", featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*idx, enc, feats, lr])


def restatement_risk_model(t: Tables, train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Train on fact keys of periods before ``train_before``, score the later ones.

    Returns the held-out keys with their label and the predicted probability
    of a restatement. Training reads the features several times and scoring once
    more, so they are computed once and kept in the shared folder.
    """
    spark = t["population"].sparkSession
    kept = f"{shared_dir(spark)}/restatement-features-{uuid.uuid4().hex}"
    fact_features(t).write.parquet(kept)
    data = spark.read.parquet(kept)
    train = data.where(F.col("desde_dt") < F.lit(train_before))
    test = data.where(F.col("desde_dt") >= F.lit(train_before))
    model = restatement_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select(
        "uftrg_id", "desde_dt", F.col("restated").cast("int").alias("restated"),
        vector_to_array("probability")[1].alias("risk"),
    )


# --- Provider name clusters -----------------------------------------------------------

# Legal-form suffixes of Spanish company names, written without punctuation.
LEGAL_FORMS = ("sa", "sl", "slu", "sau", "sll", "scoop", "sc", "scl", "cb", "ute")


def canonical_name(name: str | None) -> str | None:
    """Lower case, accents and punctuation removed, legal-form suffix dropped."""
    if name is None:
        return None
    s = unicodedata.normalize("NFKD", name.lower())
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    s = re.sub(r"[^\w\s]", "", s)
    words = s.split()
    for k in (3, 2, 1):
        if len(words) > k and "".join(words[-k:]) in LEGAL_FORMS:
            words = words[:-k]
            break
    return " ".join(words)


@F.pandas_udf(StringType())
def canonical_name_udf(names: pd.Series) -> pd.Series:
    return names.map(canonical_name, na_action="ignore")


@F.pandas_udf(ArrayType(StringType()))
def shingles(names: pd.Series) -> pd.Series:
    """Character 3-grams of a canonical name (spaces removed)."""
    def grams(s):
        s = s.replace(" ", "")
        return [s[i:i + 3] for i in range(max(len(s) - 2, 1))]
    return names.map(grams)


def provider_name_clusters(providers: DataFrame, max_distance: float = 0.2) -> DataFrame:
    """Provider rows grouped by the firm their name designates.

    Names with the same canonical form are one firm; names whose 3-gram sets
    are within Jaccard distance ``max_distance`` are linked too, found by
    MinHash locality-sensitive hashing, which only compares names that share
    hash buckets. Clusters are the connected components of those links.
    Output: every provider row with ``cluster_id`` (the smallest canonical
    name of its cluster) and ``cluster_size`` (distinct canonical names).
    """
    p = providers.where(F.col("prove_nm").isNotNull()).withColumn("canon", canonical_name_udf("prove_nm"))
    names = p.select("canon").where(F.length("canon") > 0).distinct().withColumn("grams", shingles("canon"))
    tf = HashingTF(inputCol="grams", outputCol="vec", numFeatures=1 << 18, binary=True)
    vecs = tf.transform(names).where(F.size("grams") > 0)
    lsh = MinHashLSH(inputCol="vec", outputCol="hashes", numHashTables=8, seed=7).fit(vecs)
    pairs = lsh.approxSimilarityJoin(vecs, vecs, max_distance, distCol="d").select(
        F.col("datasetA.canon").alias("a"), F.col("datasetB.canon").alias("b")
    ).where(F.col("a") < F.col("b"))
    selfs = names.select(F.col("canon").alias("a"), F.col("canon").alias("b"))
    labels = connected_components(pairs.unionByName(selfs))
    clusters = labels.select(F.col("node").alias("canon"), F.col("component").alias("cluster_id"))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = p.join(clusters, "canon", "left").join(sizes, "cluster_id", "left")
    return out.select("prove_id", "prove_nm", "canon", "cluster_id", F.col("cluster_size").cast("bigint"))
