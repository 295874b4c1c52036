"""Streams read tables of any layout; requests get the features the models were trained on."""

import os
import random
from gridlock.operators.components import connected_components


def source(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_components_of_a_long_chain_are_finished(spark):
    edges = spark.range(1500).selectExpr("id as src", "id + 1 as dst")
    found = connected_components(spark.range(1501).withColumnRenamed("id", "node"), edges)
    assert {r.component for r in found.select("component").distinct().collect()} == {0}


def test_components_equal_union_find(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(230)]
    pairs += [(399, 7), (7, 399), (3, 3)]  # repeated both ways, and a loop
    label = list(range(400))
    for a, b in pairs:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    nodes = spark.range(400).withColumnRenamed("id", "node")
    found = connected_components(nodes, spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert sorted(map(tuple, found)) == list(enumerate(label))
    alone = connected_components(nodes, spark.createDataFrame([], "src long, dst long"))
    assert alone.where("node = component").count() == 400
