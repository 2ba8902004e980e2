"""Connected components and numbering against plain Python."""

import random

from pyspark.sql import functions as F

from vigencia.operators.components import connected_components
from vigencia.operators.numbering import number_in_group, running_total


def _expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_long_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(150)]
    star = [(1000, i) for i in range(1001, 1100)]
    loose = [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)] + [(5000, 5000)]
    edges = chain + star + loose
    got = connected_components(spark.createDataFrame(edges + [(None, 7)], "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == _expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rounds_take_few_tasks(spark):
    context, adaptive = spark.sparkContext, spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that every shuffle has all its tasks
    context.setJobGroup("components of a chain", "")
    try:
        assert connected_components(spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")).count() == 61
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("components of a chain") for s in tracker.getJobInfo(j).stageIds}
    assert sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s))) < 600


def test_numbers_and_totals_have_no_gaps(spark):
    rows = spark.range(400).select("id", F.xxhash64("id").alias("h"), F.when(F.col("id") < 300, 1).otherwise(F.col("id") % 5).alias("g"))
    total = 0
    for r in running_total(rows, ["h", "id"], "id", "before").orderBy("h").collect():
        assert r.before == total
        total += r.id
    groups = {}
    for r in number_in_group(rows, "g", F.col("id"), "n", salts=7).collect():
        groups.setdefault(r.g, []).append(r.n)
    assert all(sorted(n) == list(range(len(n))) for n in groups.values())
