"""Tests for held-out quality model accuracy, graph search recall and sampling probabilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchspectra.llm.boosting import Boosting
from batchspectra.llm.mixing import Mixture
from batchspectra.llm.proximity_graph import ProximityGraph, GraphSettings, build_edges
from batchspectra.llm.quality import fit_quality_model, score_quality
from batchspectra.llm.queries import read_table
from batchspectra.llm.vector_search import VectorIndex, recall
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import make_df


def test_boosting_learns_interaction_and_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    samples = rng.uniform(-1, 1, (6000, 3))
    labels = (
        np.sin(5 * samples[:, 0]) - samples[:, 1] + samples[:, 1] * samples[:, 2] > 0
    )
    unconstrained, constrained = (
        Boosting().fit(samples[:5000], labels[:5000], np.array(constraints))
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        np.mean((unconstrained.probabilities(samples[5000:]) > 0.5) == labels[5000:])
        > 0.95
    )

    def get_score_deltas(model, feature):
        sweeps = np.repeat(samples[:100], 50, axis=0)
        sweeps[:, feature] = np.tile(np.linspace(-1.2, 1.2, 50), 100)
        return np.diff(model.probabilities(sweeps).reshape(100, 50))

    assert get_score_deltas(unconstrained, 0).min() < -0.1
    assert (
        get_score_deltas(constrained, 0).min() >= 0
        and get_score_deltas(constrained, 0).max() > 0
    )
    assert (
        get_score_deltas(constrained, 1).max() <= 0
        and get_score_deltas(constrained, 1).min() < 0
    )


@pytest.mark.parametrize(
    ("labels", "is_kept"), [([], True), ([1] * 9, True), ([0] * 9, False)]
)
def test_boosting_predicts_constant_class_with_fewer_than_two_classes(labels, is_kept):
    model = Boosting().fit(np.ones((len(labels), 2)), np.array(labels), np.zeros(2))
    assert list(model.probabilities(np.eye(2)) >= 0.5) == [is_kept] * 2


def test_quality_model_is_accurate_on_held_out_labels(spark, data_root):
    docs_df = read_table(spark, f"{data_root}/sf0.1", "documents")
    labels_df = read_table(spark, f"{data_root}/sf0.1", "labels")
    model = fit_quality_model(
        docs_df, labels_df.where("doc_id % 3 > 0"), max_examples=2000
    )
    scored_df = score_quality(docs_df, model).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    accuracy, positive_rate, positive_recall = scored_df.selectExpr(
        "avg(int((score >= 0.5) = (quality = 1)))",
        "avg(quality)",
        "avg(int(kept)) FILTER (WHERE quality = 1 AND NOT base_failed)",
    ).first()
    assert accuracy > max(0.93, positive_rate + 0.05)
    assert positive_recall > 0.99


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.radians([0, 10, 11, 12, -40, -41])
    graph = ProximityGraph(
        np.column_stack([np.cos(angles), np.sin(angles)]), np.full((6, 4), 6, np.int32)
    )
    graph.prune(np.array([0]), np.array([[5, 4, 3, 2, 1, 0, 6]]), limit=4, alpha=1.2)
    assert list(graph.edges[0]) == [1, 4, 6, 6]


@pytest.mark.parametrize("kind", ["even", "tight clusters", "varied lengths"])
def test_beam_search_finds_maximum_inner_products(kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3100, 48))
    if kind == "tight clusters":
        vectors[::2] = vectors[rng.integers(6, size=1550)] + 0.05 * vectors[::2]
    if kind == "varied lengths":
        vectors *= rng.lognormal(0, 0.5, (3100, 1))
    queries, vectors = vectors[:100], vectors[100:]
    edges = build_edges(vectors, GraphSettings())
    approximate = ProximityGraph(vectors, edges).beam_search(queries, 128)
    exact = np.argsort(-queries @ vectors.T)
    assert (
        np.mean(
            [
                np.isin(exact_ids[:20], found_ids)
                for found_ids, exact_ids in zip(approximate, exact)
            ]
        )
        > 0.95
    )
    assert all(
        len(set(neighbours[neighbours < 3000])) == np.sum(neighbours < 3000)
        for neighbours in edges
    )


def test_sharded_index_contains_all_rows_and_measures_recall(spark, corpora, stored):
    vectors_df = read_table(spark, corpora["crawl"], "embeddings")
    index = VectorIndex.build(vectors_df, shard_values=64 * 130)
    assert (index.copies.count(), index.nodes.select("shard").distinct().count()) == (
        500,
        4,
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")
    exact_df = index.exact_search(queries_df, k=20)
    assert collect_sorted_rows(exact_df) == brute_force.nearest(
        stored("crawl", "embeddings")
    )
    assert recall(index.search(queries_df, k=20, beam=24), exact_df) > 0.95
    assert recall(exact_df.where("rank <= 5"), exact_df) == 0.25


def test_fit_beam_increases_width_until_target_recall_is_met(spark, data_root):
    vectors_df = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    index = VectorIndex.build(vectors_df, GraphSettings(degree=8, beam=16))
    queries_df = vectors_df.where("vec_id % 10 = 0")
    beam_width = index.fit_beam(queries_df, k=10, max_probes=40, beams=(11, 600, 1000))
    assert beam_width == 600
    assert (
        recall(
            index.search(queries_df, 10, beam_width), index.exact_search(queries_df, 10)
        )
        > 0.95
    )
    with pytest.warns(UserWarning, match="widest beam, 11"):
        assert index.fit_beam(queries_df, k=10, max_probes=40, beams=(11,)) == 11


def test_sampling_is_proportional_to_priority_regardless_of_partitioning(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "repeat('word ', int(id % 3 + 1)) AS text", "'web' AS source"
    )
    mixture = Mixture([1], share=1.35, priority=lambda size: size)
    plan_df = mixture.plan(docs_df)
    repartitioned_plan_df = mixture.plan(docs_df.repartition(5))
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(repartitioned_plan_df)
    copy_counts_df = mixture.apply(docs_df).groupBy("doc_id").count()
    assert collect_sorted_rows(copy_counts_df) == collect_sorted_rows(
        plan_df, "doc_id", "n_copies"
    )
    inclusion_rates = collect_sorted_rows(
        plan_df.groupBy("size").agg(F.avg("n_copies") - 1)
    )
    np.testing.assert_allclose(
        inclusion_rates, [(1, 0.15), (2, 0.3), (3, 0.45)], atol=0.02
    )
    assert abs(plan_df.agg(F.sum("taken")).first()[0] - 1.35 * 18_000) <= 1.5


def test_mixture_respects_named_weights_and_max_copies(spark):
    rows = [
        (1, "a b", None, "small"),
        (2, "c " * 8, None, None),
        (3, "d " * 10, None, "unnamed"),
    ]
    docs_df = make_df(spark, "documents", rows).withColumnRenamed("lang", "n_copies")
    mixture = Mixture({"small": 9, None: 1}, max_copies=2)
    plan_df = mixture.plan(docs_df)
    assert collect_sorted_rows(plan_df, "doc_id", "target", "n_copies") == [
        (1, 4, 2),
        (2, 16, 2),
        (3, 0, 0),
    ]
    mixed_df = mixture.apply(docs_df)
    assert (mixed_df.columns, collect_sorted_rows(mixed_df, "doc_id")) == (
        docs_df.columns,
        [(1,), (1,), (2,), (2,)],
    )
