"""Tests for array helpers, skewed joins and connected components."""

import re
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.llm.corpus import reference_components
from tests.weeks import create_dataframe, get_physical_plan
from weekledger.llm import frames
from weekledger.llm.arrays import RaggedArray, intersection_sizes
from weekledger.llm.components import connected_components, local_connected_components
from weekledger.llm.texts import Words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aAbé \t\n\x00 ", max_size=40), max_size=6))
def test_words_split_on_ascii_whitespace_and_map_one_to_one_to_hashes(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    actual = Words(pa.array(["skipped", *texts], pa.string())[1:], fold_case=True)
    assert actual.counts.tolist() == [len(doc_words) for doc_words in expected]
    pairs = set(zip(sum(expected, []), actual.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@hypothesis_settings
@given(*[st.lists(st.sets(st.integers(0, 3) | st.integers(0, 60)), max_size=30)] * 2)
def test_intersection_sizes_match_pairwise_set_intersections(left, right):
    blocks = (
        RaggedArray.from_arrow(pa.array(map(list, sets), pa.list_(pa.int64())))
        for sets in (left * 3, right * 3)
    )
    assert intersection_sizes(*blocks).tolist() == [
        [len(a & b) for b in right * 3] for a in left * 3
    ]


def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 900)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert dict(zip(*local_connected_components(*np.array(edges).T))) == expected
    with frames.stored_steps(spark) as checkpoint:
        roots = connected_components(
            create_dataframe(spark, edges, "a long, b long"), checkpoint
        ).collect()
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(30_000).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    joined_df = frames.salted_join(
        df, df.groupBy("key").agg(count("*").alias("size")), ["key"], "id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.6 * 30_000 / 8


def test_broadcast_if_small_respects_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_items, expected in (
        (frames.MOST_BROADCAST_ITEMS, True),
        (frames.MOST_BROADCAST_ITEMS + 1, False),
    ):
        joined_df = session.range(9).join(
            frames.broadcast_if_small(session.range(5), n_items), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == expected


def test_stored_steps_deletes_files_on_exit(spark):
    with frames.stored_steps(spark) as checkpoint:
        files = [
            Path(urlparse(uri).path) for uri in checkpoint(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
