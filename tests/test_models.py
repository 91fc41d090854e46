"""Classifier kernel gradients, Shapley efficiency, and the model jobs' laws on the smallest tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.models import mlp


def test_mlp_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = mlp.init_params([5, 4, 3, 1], seed=1)
    # non-zero biases keep pre-activations off the ReLU kink, where differences are one-sided
    for k in p:
        if k.startswith("b"):
            p[k] = rng.uniform(0.1, 0.3, p[k].shape)
    x, y = rng.standard_normal((7, 5)), rng.integers(0, 2, 7).astype(float)
    logits, cache = mlp.forward(p, x)
    _, d = mlp.bce_loss(logits, y)
    grads = mlp.backward(p, cache, d)
    eps = 1e-6
    for name, value in p.items():
        flat = value.reshape(-1)
        for i in range(flat.size):
            old = flat[i]
            flat[i] = old + eps
            up = mlp.bce_loss(mlp.forward(p, x)[0], y)[0]
            flat[i] = old - eps
            down = mlp.bce_loss(mlp.forward(p, x)[0], y)[0]
            flat[i] = old
            assert abs((up - down) / (2 * eps) - grads[name].reshape(-1)[i]) < 1e-6


def test_shapley_attributions_add_up_to_prediction_minus_baseline():
    rng = np.random.default_rng(1)
    p = mlp.init_params([6, 8, 4, 1], seed=2)
    x = rng.standard_normal((5, 6))
    phi = mlp.shapley_permutation(p, x, np.zeros(6), n_perm=8)
    gap = mlp.probability(p, x) - mlp.probability(p, np.zeros((5, 6)))
    assert np.allclose(phi.sum(axis=1), gap)


def test_risk_jobs_laws(spark, small_dir):
    from tidemark.functions.vocab import CHART_FEATURES
    from tidemark.plans import risk

    scores = risk.score_risk_file(spark, small_dir)
    bad = scores.filter((F.col("mortality_pct") < 0) | (F.col("mortality_pct") > 100)
                        | (F.abs(F.col("mortality_pct") + F.col("survival_pct") - 100) > 0.011)
                        | ((F.col("predicted_class") == 1) & (F.col("mortality_pct") < 49.995))
                        | ((F.col("predicted_class") == 0) & (F.col("mortality_pct") > 50.005)))
    assert scores.count() == spark.read.parquet(f"{small_dir}/chart_rows.parquet").count() and bad.count() == 0

    tree = risk.fit_risk_tree(spark, small_dir).collect()[0]
    assert tree["depth"] <= 5 and tree["n_leaves"] <= 32

    weights, scaler = risk.load(spark, small_dir)
    shap = risk.explain_risk(spark, small_dir)
    per_row = shap.groupBy("icustayid", "charttime", "bloc", F.col("z").isNotNull()).agg(F.count("*").alias("k"))
    assert per_row.filter(F.col("k") % len(CHART_FEATURES) != 0).count() == 0
    rows = risk.standardized(spark.read.parquet(f"{small_dir}/chart_rows.parquet"), scaler).limit(5).collect()
    x = np.array([r["x"] for r in rows])
    gap = mlp.probability(weights, x) - mlp.probability(weights, np.zeros_like(x))
    phi = mlp.shapley_permutation(weights, x, np.zeros(x.shape[1]), risk.SHAPLEY_PERMUTATIONS)
    assert np.allclose(phi.sum(axis=1), gap)


def test_imputation_keeps_present_cells_and_fills_the_rest(spark, small_dir):
    from tidemark.functions.vocab import CHART_FEATURES
    from tidemark.plans import imputation

    rows = spark.read.parquet(f"{small_dir}/chart_rows.parquet")
    out = imputation.impute_chart_missing(spark, small_dir)
    assert out.count() == rows.count()
    missing = sum((F.col(f).isNull() | F.isnan(f)).cast("int") for f in CHART_FEATURES)
    assert out.filter(missing > 0).count() == 0
    key = ["icustayid", "charttime", "bloc"]
    # rows are matched by key only where the key is unique (one stay has two different rows at one time)
    unique_keys = rows.groupBy(*key).count().filter(F.col("count") == 1).drop("count")
    original = rows.join(unique_keys, key, "left_semi").select(*key, *[F.col(f).alias("o_" + f) for f in CHART_FEATURES])
    joined = out.join(unique_keys, key, "left_semi").join(original, key)
    changed = sum(((~F.isnan("o_" + f)) & (F.col("o_" + f) != F.col(f))).cast("int") for f in CHART_FEATURES)
    assert joined.filter(changed > 0).count() == 0
    assert out.agg(F.sum("n_imputed")).collect()[0][0] == rows.select(
        sum((F.col(f).isNull() | F.isnan(f)).cast("int") for f in CHART_FEATURES).alias("m")).agg(F.sum("m")).collect()[0][0]


def test_risk_classifier_reports_its_figures_and_bounds_its_rows(spark, tmp_path):
    """Made-up stays whose outcome shows in one feature; the first stay holds a third of all rows."""
    from tidemark.functions.vocab import CHART_FEATURES
    from tidemark.plans import risk

    draw = np.random.default_rng(4)
    rows = []
    for stay, n in [(200000, 1000)] + [(200001 + i, 10) for i in range(200)]:
        died = stay % 2
        for t in range(n):
            values = draw.standard_normal(len(CHART_FEATURES))
            values[6] += 4 * died
            rows.append((float(stay), float(t), t, *values.tolist(), died))
    schema = "icustayid double, charttime double, bloc int, " + ", ".join(f"{f} double" for f in CHART_FEATURES) + ", mortality_90d int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "chart_rows.parquet"))
    table = spark.read.parquet(str(tmp_path / "chart_rows.parquet"))
    sizes = {r["split"]: r["count"] for r in table.withColumn("split", risk.stay_split()).groupBy("split").count().collect()}
    report = risk.train_risk_classifier(spark, str(tmp_path)).first()
    assert [report[f"n_{s}_rows"] for s in ("train", "val", "test")] == [sizes[s] for s in ("train", "val", "test")]
    assert 0.95 < report["test_accuracy"] <= 1 and 0.98 < report["test_auc"] <= 1

    drawn = risk.fit_rows(table.select("icustayid", "charttime", "bloc", F.array(*CHART_FEATURES).alias("x"), F.lit(0.0).alias("label")),
                          len(rows), most=300).collect()
    big = sum(r["_key"].startswith("200000|") for r in drawn)
    assert len(drawn) == 300 and 60 < big < 140  # a third of the rows, as in the table


def test_rows_of_the_risk_network_carry_no_text_of_their_features(spark):
    from tidemark.plans import risk

    rows = spark.range(5).selectExpr("200000.0D + id AS icustayid", "1.0D AS charttime", "1 AS bloc", "array_repeat(rand(), 24) AS x", "0.0D AS label")
    assert sorted(r["_key"] for r in risk.fit_rows(rows, 5).collect()) == [f"{200000 + i}|1.0|1|" for i in range(5)]
