"""Segmentation, classifiers and evaluation on planted data built here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import classification, evaluation, insights, segmentation
from tillroll.plans import modelling
from tillroll.schema import Z_FEATURES


@pytest.fixture(scope="module")
def blobs(spark):
    """Three well-separated groups of 100 customers (made up for this test)."""
    rng = random.Random(3)
    centres = {"hi": (-1.5, 1.5, 2.0), "mid": (0.0, 0.0, 0.0), "lo": (1.5, -1.5, -2.0)}
    money = {"hi": 5000.0, "mid": 800.0, "lo": 50.0}
    rows = []
    for group, c in centres.items():
        for i in range(100):
            z = [v + rng.gauss(0, 0.15) for v in c]
            rows.append((f"{group}-{i:03d}", 10, 3, money[group] * (1 + rng.random() * 0.1), *z, group))
    schema = "customer_id string, recency bigint, frequency bigint, monetary double, " \
             "z_recency double, z_frequency double, z_monetary double, truth string"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def labelled(blobs):
    out, centres, cost = segmentation.kmeans_segments(blobs, k=3, n_init=3, seed=42)
    return out.cache(), centres, cost


def test_kmeans_recovers_planted_groups(labelled):
    out, _, _ = labelled
    pairs = Counter((r.truth, r.cluster) for r in out.select("truth", "cluster").collect())
    assert len(pairs) == 3
    # Clusters are numbered by descending mean monetary value.
    assert {t: c for t, c in pairs} == {"hi": 0, "mid": 1, "lo": 2}


def test_kmeans_laws(labelled):
    out, centres, cost = labelled
    rows = out.select("cluster", *Z_FEATURES).collect()
    means = {}
    for k in range(3):
        members = [r for r in rows if r.cluster == k]
        assert members, "every cluster is non-empty"
        means[k] = [sum(getattr(r, z) for r in members) / len(members) for z in Z_FEATURES]
    for k in range(3):
        assert means[k] == pytest.approx(centres[k], abs=1e-9)
    for r in rows:
        d = [sum((getattr(r, z) - means[k][j]) ** 2 for j, z in enumerate(Z_FEATURES)) for k in range(3)]
        assert r.cluster == min(range(3), key=lambda k: (d[k], k))
    brute = sum(
        sum((getattr(r, z) - means[r.cluster][j]) ** 2 for j, z in enumerate(Z_FEATURES)) for r in rows
    )
    assert cost == pytest.approx(brute, rel=1e-9)


def test_k_sweep_costs(blobs):
    rows = blobs.select("truth", *Z_FEATURES).collect()
    planted = 0.0
    for group in {r.truth for r in rows}:
        members = [[getattr(r, z) for z in Z_FEATURES] for r in rows if r.truth == group]
        mean = [sum(col) / len(members) for col in zip(*members)]
        planted += sum(sum((a - b) ** 2 for a, b in zip(x, mean)) for x in members)
    allpts = [[getattr(r, z) for z in Z_FEATURES] for r in rows]
    grand = [sum(col) / len(allpts) for col in zip(*allpts)]
    total = sum(sum((a - b) ** 2 for a, b in zip(x, grand)) for x in allpts)
    cost = {r.k: r.cost for r in segmentation.kmeans_k_sweep(blobs, range(2, 6), n_init=4).collect()}
    assert sorted(cost) == [2, 3, 4, 5]
    # The planted grouping is the optimum for k = 3; more clusters never cost more here.
    assert cost[3] == pytest.approx(planted, rel=1e-9)
    assert all(0 < cost[k] <= total for k in cost)
    assert cost[2] > cost[3] >= cost[4] >= cost[5]


def test_pca_axes_are_uncorrelated_and_ordered(labelled):
    out, _, _ = labelled
    proj = segmentation.pca_projection(out)
    s = proj.agg(
        F.avg("pc1").alias("m1"), F.avg("pc2").alias("m2"),
        F.var_pop("pc1").alias("v1"), F.var_pop("pc2").alias("v2"),
        F.covar_pop("pc1", "pc2").alias("c"),
    ).first()
    assert abs(s.m1) < 1e-9 and abs(s.m2) < 1e-9
    assert s.v1 >= s.v2
    assert abs(s.c) < 1e-9


def test_segment_actions_name_the_extremes(labelled):
    out, _, _ = labelled
    names = {r.cluster: (r.segment, r.action) for r in insights.segment_actions(out).collect()}
    assert names[0] == ("Champions", "Retain & Reward")
    assert names[1] == ("Loyal Customers", "Upsell & Cross-sell")
    assert names[2] == ("At Risk", "Re-activate")


def test_classifiers_learn_planted_segments(spark, labelled):
    out, _, _ = labelled
    split = classification.train_test_split(out, 0.2, 42)
    inputs = classification.model_inputs(out).join(split, "customer_id")
    train = inputs.where("side = 'train'").drop("side").cache()
    test = inputs.where("side = 'test'").drop("side").cache()
    estimators = classification.default_estimators(train.count())
    chosen = {k: estimators[k] for k in ("logistic_regression", "random_forest", "gradient_boosting")}
    chosen["broken"] = classification.logistic_regression(10).setFeaturesCol("missing")
    run = classification.train_and_predict(train, test, chosen)
    assert "broken" in run.failures and "broken" not in run.models
    board = {r.model: r.weighted_f1 for r in evaluation.model_leaderboard(run.predictions).collect()}
    assert set(board) == {"logistic_regression", "random_forest", "gradient_boosting"}
    assert all(v > 0.95 for v in board.values())
    imp = classification.feature_importances(run.models, spark).collect()
    assert {r.model for r in imp} == set(board)
    assert all(r.importance >= 0 for r in imp)


def test_every_model_failing_is_one_error(spark, blobs):
    df = classification.model_inputs(blobs.withColumn("cluster", F.lit(0)))
    bad = {"a": classification.logistic_regression(10).setFeaturesCol("nope"),
           "b": classification.random_forest().setLabelCol("nope")}
    with pytest.raises(RuntimeError, match="a:.*b:"):
        classification.train_and_predict(df, df, bad)


def _brute_report(preds):
    """Per-class precision/recall/F1/support with 0/0 = 0, computed row by row."""
    out = {}
    for model in {p[0] for p in preds}:
        rows = [(lab, pred) for m, lab, pred in preds if m == model]
        classes = sorted({x for r in rows for x in r})
        per = {}
        for c in classes:
            tp = sum(1 for lab, pred in rows if lab == c and pred == c)
            predicted = sum(1 for _, pred in rows if pred == c)
            support = sum(1 for lab, _ in rows if lab == c)
            p = tp / predicted if predicted else 0.0
            r = tp / support if support else 0.0
            f = 2 * p * r / (p + r) if p + r else 0.0
            per[str(c)] = (p, r, f, support)
        n = len(rows)
        acc = sum(1 for lab, pred in rows if lab == pred) / n
        per["accuracy"] = (acc, acc, acc, n)
        per["macro avg"] = tuple(sum(v[i] for k, v in per.items() if k.isdigit()) / len(classes) for i in range(3)) + (n,)
        per["weighted avg"] = tuple(sum(v[i] * v[3] for k, v in per.items() if k.isdigit()) / n for i in range(3)) + (n,)
        out[model] = per
    return out


def test_evaluation_against_brute_force(spark):
    rng = random.Random(11)
    preds = []
    for i in range(400):
        label = rng.choice([0, 1, 2, 2])
        preds.append(("shifted", label, label if rng.random() < 0.8 else rng.choice([0, 1, 2])))
        preds.append(("constant", label, 1))
    df = spark.createDataFrame(
        [(m, f"c{i}", lab, pred) for i, (m, lab, pred) in enumerate(preds)],
        "model string, customer_id string, label int, prediction int",
    )
    want = _brute_report(preds)
    got = {(r.model, r.class_name): (r.precision, r.recall, r.f1, r.support)
           for r in evaluation.classification_report(df).collect()}
    assert len(got) == sum(len(v) for v in want.values())
    for model, per in want.items():
        for cls, vals in per.items():
            assert got[(model, cls)] == pytest.approx(vals, rel=1e-12)
    cm = evaluation.confusion_matrix(df).collect()
    for model in want:
        cells = [r for r in cm if r.model == model]
        assert len(cells) == 9 and sum(r.n for r in cells) == 400
    f1 = {r.model: r.weighted_f1 for r in evaluation.weighted_f1(df).collect()}
    assert f1["constant"] == pytest.approx(want["constant"]["weighted avg"][2])
    best = evaluation.best_model(evaluation.model_leaderboard(df)).collect()
    assert [r.model for r in best] == ["shifted"]


def test_customer_value_report_rows(spark):
    # Four made-up customers in two clusters; recency 0 means unknown, so churn is null.
    segments = spark.createDataFrame(
        [
            ("a", 0, 5, 900.0, 1.0, 1.0, 1.0, 0),
            ("b", 91, 1, 10.0, -1.0, -1.0, -1.0, 1),
            ("c", 90, 2, 20.0, -0.5, -0.5, -0.5, 1),
            ("d", 3, 4, 500.0, 0.5, 0.5, 0.5, 0),
        ],
        "customer_id string, recency bigint, frequency bigint, monetary double, "
        "z_recency double, z_frequency double, z_monetary double, cluster int",
    )
    actions = insights.segment_actions(segments)
    got = {r.customer_id: r for r in insights.customer_value_report(segments, actions, 90).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert [got[c].churned for c in "abcd"] == [None, True, False, False]
    assert all(got[c].clv == got[c].monetary for c in got)
    assert {got[c].segment for c in "ad"} == {"Champions"}
    assert {got[c].segment for c in "bc"} == {"At Risk"}


def test_k_sweep_costs_nothing_with_few_distinct_points(spark):
    rows = [(str(i), float(i % 3), 0.0, 1.0, 5.0) for i in range(12)]
    few = spark.createDataFrame(rows, ["customer_id", *segmentation.Z_FEATURES, "monetary"])
    cost = {r.k: r.cost for r in segmentation.kmeans_k_sweep(few, range(2, 6), n_init=2).collect()}
    assert cost[2] > 0 and all(abs(cost[k]) < 1e-9 for k in (3, 4, 5))
    with pytest.raises(ValueError, match="distinct"):
        segmentation.kmeans_segments(few, k=4, n_init=2)


def test_summaries_of_hand_made_clusters(spark):
    # made up for this test; means end in 5 behind the second decimal, which rounds to even
    rows = [(0, 1, 2, 10.0), (0, 2, 3, 10.25), (1, 9, 1, 3.0), (0, 2, 2, 10.125), (0, 2, 2, 10.125)]
    labelled = spark.createDataFrame(rows, "cluster int, recency bigint, frequency bigint, monetary double")
    assert [tuple(r) for r in segmentation.cluster_sizes(labelled).collect()] == [(0, 4), (1, 1)]
    assert [tuple(r) for r in segmentation.cluster_profiles(labelled).collect()] == [(0, 1.75, 2.25, 10.12), (1, 9.0, 1.0, 3.0)]


@pytest.mark.parametrize("preset", [classification.boosted_trees_fast, classification.boosted_trees_slow])
def test_boosted_presets_learn_planted_segments(labelled, preset):
    inputs = classification.model_inputs(labelled[0])
    run = classification.train_and_predict(inputs, inputs, {"boosted": preset(rounds=3)})
    assert evaluation.accuracy(run.predictions).first().accuracy > 0.95


def test_unfinished_kmeans_raises(blobs, monkeypatch):
    monkeypatch.setattr(segmentation, "MAX_POLISH_STEPS", 1)
    with pytest.raises(RuntimeError, match="still change"):
        segmentation.polish_clusters(blobs, [[0.0, 0.0, 0.0], [1.0, -1.0, -1.0], [-1.0, 1.0, 1.0]], 3)


def test_new_file_in_a_subfolder_changes_the_input(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/invoice_lines.parquet").limit(20)
    lines.write.parquet(f"{tmp_path}/invoice_lines.parquet/day=1")
    first = modelling._input_identity(spark, str(tmp_path))
    assert first == modelling._input_identity(spark, str(tmp_path))
    lines.write.parquet(f"{tmp_path}/invoice_lines.parquet/day=2")
    assert first != modelling._input_identity(spark, str(tmp_path))


def test_boosted_trees_learn_from_all_customers_by_weight(spark, labelled, monkeypatch):
    many = labelled[0].crossJoin(spark.range(5)).withColumn("customer_id", F.concat("customer_id", F.col("id").cast("string"))).drop("id")
    fitted_on = []
    fit = classification.OneVsRest.fit
    monkeypatch.setattr(classification.OneVsRest, "fit", lambda self, rows: fitted_on.append(rows) or fit(self, rows))
    monkeypatch.setattr(modelling, "ROWS_PER_TRAINING_PARTITION", 500)
    monkeypatch.setattr(classification, "gradient_boosting", lambda seed: classification._one_vs_rest(classification.GBTClassifier(maxIter=3, seed=seed)))
    run = modelling.classify_segments(spark, many, ["gradient_boosting"], keep_models=False, max_train_customers=100)
    assert fitted_on[0].agg(F.sum("weight")).first()[0] == 1200 and fitted_on[0].count() <= 300
    assert run.predictions.count() == 300 and evaluation.accuracy(run.predictions).first().accuracy > 0.95


def test_boosted_trees_share_many_rows_among_tasks(spark, labelled, monkeypatch):
    tasks = []
    fit = classification.OneVsRest.fit
    monkeypatch.setattr(classification.OneVsRest, "fit", lambda self, rows: tasks.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    monkeypatch.setattr(modelling, "ROWS_PER_TRAINING_PARTITION", 200)
    monkeypatch.setattr(modelling, "ROWS_PER_BOOSTING_TASK", 60)
    monkeypatch.setattr(classification, "gradient_boosting", lambda seed: classification._one_vs_rest(classification.GBTClassifier(maxIter=3, seed=seed)))
    run = modelling.classify_segments(spark, labelled[0], ["gradient_boosting"], keep_models=False)
    assert tasks[0] >= 3 and evaluation.accuracy(run.predictions).first().accuracy > 0.95


def test_starts_of_many_customers_are_fitted_on_cells_and_settle_on_all(spark, blobs, monkeypatch):
    few = {r.k: r.cost for r in segmentation.kmeans_k_sweep(blobs, [2, 3], n_init=3).collect()}
    many = blobs.crossJoin(spark.range(20)).withColumn("customer_id", F.concat("customer_id", F.col("id").cast("string"))).drop("id")
    fitted_on = []
    fit = segmentation.KMeans.fit
    monkeypatch.setattr(segmentation.KMeans, "fit", lambda self, rows: fitted_on.append(rows.agg(F.count("*"), F.sum("weight")).first()) or fit(self, rows))
    monkeypatch.setattr(segmentation, "MANY_CUSTOMERS", 5000)
    monkeypatch.setattr(segmentation, "ENOUGH_CELLS", 50)
    cost = {r.k: r.cost for r in segmentation.kmeans_k_sweep(many, [2, 3], n_init=3).collect()}
    assert len(fitted_on) == 6 and all(rows <= 300 and weight == 6000 for rows, weight in fitted_on)
    assert cost == pytest.approx({k: 20 * c for k, c in few.items()}, rel=1e-9)
