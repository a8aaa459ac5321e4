"""Links become classes in few steps, and arrays of many tasks reach the driver merged."""

import random

import numpy as np
import pytest
from pyspark import RDD

from cartwheel.llm import components
from cartwheel.llm.tables import merge_arrays, pack


@pytest.fixture
def steps(monkeypatch):
    names = []
    written = components.written
    monkeypatch.setattr(components, "written", lambda frame, name: names.append(name) or written(frame, name))
    return names


def roots(spark, links):
    return {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}


def test_a_group_around_one_node_takes_one_step(spark, steps):
    assert roots(spark, [(1, b) for b in range(2, 40)] + [(60, 50), (50, 60), (70, 70)]) == {i: 1 for i in range(1, 40)} | {50: 50, 60: 50}
    assert len(steps) == 1


def test_chains_and_rings_get_their_smallest_node(spark):
    nodes = random.Random(5).sample(range(-500, 500), 90)
    chain, ring = nodes[:60], nodes[60:]
    links = list(zip(chain, chain[1:])) + list(zip(ring, ring[1:] + ring[:1]))
    assert roots(spark, links) == {n: min(chain) for n in chain} | {n: min(ring) for n in ring}
    assert roots(spark, []) == {}


def test_the_driver_receives_merged_arrays_once(spark, monkeypatch):
    received = []
    collect = RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: received.append(collect(rdd)) or received[-1])
    arrays = [np.random.default_rng(i).integers(0, 1 << 30, 5003) for i in range(40)]
    parts = spark.createDataFrame(spark.sparkContext.parallelize([(pack(a),) for a in arrays], 40), "part binary")
    assert (merge_arrays(parts, np.add, np.zeros(5003, np.int64)) == sum(arrays)).all()
    assert sum(len(part) for rows in received for _, part in rows) < 1.1 * arrays[0].nbytes
    assert (merge_arrays(parts.limit(0), np.add, np.zeros(7, np.int64)) == np.zeros(7)).all()
