"""90-day mortality models on the ICU chart table: network classifier, scoring, attributions, tree.

Stays (never rows) are split by the seeded hash of the stay id: bucket < 64 train, < 80
validation, else test. Features are standardised with means and population deviations fitted
on train+validation stays; missing cells become 0 (the mean) after scaling.

The network is fitted in one task on single training rows chosen by hash, up to a fixed number of rows.
Scoring and attributions of all rows run in Arrow-batched Python on executors with broadcast
weights; accuracy and AUC are Spark aggregates.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import hash_bucket, seeded_hash
from tidemark.functions.timeparse import integer_id_text, nan_to_null
from tidemark.functions.vocab import CHART_FEATURES, CHART_LABEL
from tidemark.models import mlp, store
from tidemark.operators import metrics
from tidemark.plans import charts
from tidemark.session import input_key, input_path, input_version, path_has_success, table_path, write_table

HIDDEN = [64, 32]
DROPOUT = 0.3
EPOCHS = 20
BATCH = 32
LEARNING_RATE = 1e-3
SEED = 42
MAX_FIT_ROWS = 1_000_000  # most training rows to fit on
TREE_DEPTH = 5
SHAPLEY_PERMUTATIONS = 32


def stay_split():
    b = hash_bucket(integer_id_text("icustayid"))
    return F.when(b < 64, "train").when(b < 80, "val").otherwise("test")


def _paths(spark: SparkSession, base_dir: str) -> dict[str, str]:
    src = input_path(base_dir, charts.TABLE)
    root = table_path(spark, "risk_model", input_key(spark, src), input_version(spark, src), HIDDEN, DROPOUT, EPOCHS, BATCH,
                      LEARNING_RATE, SEED, MAX_FIT_ROWS)
    return {k: f"{root}/{k}" for k in ("weights", "scaler", "report")}


def standardized(rows: DataFrame, stats: list) -> DataFrame:
    """Add ``x``: the 24 standardised features as an array, missing cells 0. ``stats`` is the
    collected 24-row scaler table (parameter-sized), inlined as literals."""
    by_name = {r["feature"]: r for r in stats}
    cells = [F.coalesce((nan_to_null(f) - F.lit(by_name[f]["mean"])) / F.lit(by_name[f]["std"]), F.lit(0.0))
             for f in CHART_FEATURES]
    return rows.withColumn("x", F.array(*cells))


def _fit(batches):
    """Train the network on the rows of one task, in their order; yields its weights and the loss of each epoch.

    Every batch becomes plain numbers as it arrives, some 200 bytes a row.
    """
    parts = [(np.stack(pdf["x"].to_numpy()).astype(np.float64), pdf["label"].to_numpy(dtype=np.float64))
             for pdf in batches if len(pdf)]
    if not parts:
        return
    x, y = (np.concatenate(column) for column in zip(*parts, strict=True))
    params, opt_state, opt = mlp.init_params([len(CHART_FEATURES), *HIDDEN, 1], SEED), {}, mlp.Adam(lr=LEARNING_RATE)
    rng, history = np.random.default_rng(SEED), []
    for _ in range(EPOCHS):
        order, losses = rng.permutation(len(y)), []
        for start in range(0, len(order), BATCH):
            idx = order[start:start + BATCH]
            logits, cache = mlp.forward(params, x[idx], DROPOUT, rng)
            loss, dlog = mlp.bce_loss(logits, y[idx])
            opt.step(params, mlp.backward(params, cache, dlog), opt_state)
            losses.append(loss)
        history.append(float(np.mean(losses)))
    yield pd.DataFrame({"history": [history], "blob": [pickle.dumps(params)]})


def probability_udf(bc_params):
    """Arrow-batched model probability of an array column of standardised features."""
    @F.pandas_udf(T.DoubleType())
    def prob(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(mlp.probability(bc_params.value, np.stack(x.to_numpy()).astype(np.float64)))
    return prob


def _prepared(spark: SparkSession, base_dir: str, stats: list) -> DataFrame:
    rows = charts.chart(spark, base_dir).withColumn("split", stay_split())
    return standardized(rows, stats).withColumn("label", F.col(CHART_LABEL).cast("double"))


def fit_rows(rows: DataFrame, n_rows: int, most: int = MAX_FIT_ROWS) -> DataFrame:
    """At most ``most`` of ``n_rows`` training rows, chosen by a hash of stay, time and block.

    Single rows are drawn, so a stay of any length is thinned out like the others and the bound holds.
    ``_key`` and then the features as text put them in order.
    """
    key = F.concat_ws("|", integer_id_text("icustayid"), F.col("charttime").cast("string"), F.col("bloc").cast("string"))
    keyed = rows.select(F.concat(key, F.lit("|")).alias("_key"), seeded_hash(key, SEED).alias("_draw"), "x", "label")
    if n_rows > most:  # a little more than wanted passes the filter, so that only that is sorted
        keyed = keyed.filter(F.col("_draw") < F.lit(1.1 * most / n_rows * 2 ** 32)).orderBy("_draw", "_key", F.col("x").cast("string")).limit(most)
    return keyed.drop("_draw")


def train(spark: SparkSession, base_dir: str) -> dict:
    """Fit (or reuse) the mortality network; writes the scaler, weights and report tables."""
    paths = _paths(spark, base_dir)
    report = store.read_record(spark, paths["report"])
    if report is not None:
        return report
    rows = charts.chart(spark, base_dir)
    stats_df = write_table(charts.fit_chart_standardizer(rows), paths["scaler"])
    stats = stats_df.collect()
    data = _prepared(spark, base_dir, stats)
    counts = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    fitted = (fit_rows(data.filter(F.col("split") == "train"), counts.get("train", 0)).repartition(1)
              .sortWithinPartitions("_key", F.col("x").cast("string")).select("x", "label")
              .mapInPandas(_fit, "history array<double>, blob binary").first())
    params = pickle.loads(fitted["blob"]) if fitted else mlp.init_params([len(CHART_FEATURES), *HIDDEN, 1], SEED)
    store.write_arrays(spark, params, paths["weights"])

    weights = store.read_arrays(spark, paths["weights"])
    scaler = spark.read.parquet(paths["scaler"]).collect()
    bc = spark.sparkContext.broadcast(weights)
    test = (_prepared(spark, base_dir, scaler).filter(F.col("split") == "test")
            .withColumn("p", probability_udf(bc)(F.col("x"))))
    acc = test.agg(F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("a"),
                   F.avg("label").alias("pos")).collect()[0]
    auc = metrics.exact_auc(test.select(F.lit("test").alias("g"), F.col("p").alias("score"),
                                        F.col("label").alias("label")), "g").collect()
    report = {"n_train_rows": counts.get("train", 0), "n_val_rows": counts.get("val", 0),
              "n_test_rows": counts.get("test", 0), "test_accuracy": acc["a"],
              "test_auc": auc[0]["auc"] if auc else None, "test_positive_rate": acc["pos"],
              "train_loss": list(fitted["history"]) if fitted else []}
    store.write_record(spark, report, paths["report"])
    return report


def load(spark: SparkSession, base_dir: str):
    """Saved weights and scaler rows (training first when none are stored)."""
    train(spark, base_dir)
    paths = _paths(spark, base_dir)
    return store.read_arrays(spark, paths["weights"]), spark.read.parquet(paths["scaler"]).collect()


def train_risk_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the 90-day mortality network on stays split by hash; report test accuracy and AUC."""
    r = train(spark, base_dir)
    return spark.createDataFrame(
        [(int(r["n_train_rows"]), int(r["n_val_rows"]), int(r["n_test_rows"]), r["test_accuracy"], r["test_auc"])],
        "n_train_rows long, n_val_rows long, n_test_rows long, test_accuracy double, test_auc double")


SCORE_SCHEMA = ("icustayid double, charttime double, bloc int, predicted_class int, survival_pct double, "
                "mortality_pct double")


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    weights, scaler = load(spark, base_dir)
    bc = spark.sparkContext.broadcast(weights)
    scored = standardized(charts.chart(spark, base_dir), scaler).withColumn("p", probability_udf(bc)(F.col("x")))
    return scored.select("icustayid", "charttime", "bloc",
                         (F.col("p") >= 0.5).cast("int").alias("predicted_class"),
                         (F.rint((1.0 - F.col("p")) * 10000.0) / 100.0).alias("survival_pct"),
                         (F.rint(F.col("p") * 10000.0) / 100.0).alias("mortality_pct"))


def score_risk_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every chart row with the saved model and scaler; write a headed CSV score file."""
    path = table_path(spark, "risk_scores_csv", input_key(spark, input_path(base_dir, charts.TABLE)))
    if not path_has_success(spark, path):
        score_rows(spark, base_dir).write.mode("overwrite").option("header", "true").csv(path)
    return spark.read.schema(SCORE_SCHEMA).option("header", "true").csv(path)


def _shapley_rows(bc_params, n_perm: int):
    names = np.asarray(CHART_FEATURES)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            phi = mlp.shapley_permutation(bc_params.value, x, np.zeros(x.shape[1]), n_perm)
            d = x.shape[1]
            yield pd.DataFrame({"icustayid": np.repeat(pdf["icustayid"].to_numpy(), d),
                                "charttime": np.repeat(pdf["charttime"].to_numpy(), d),
                                "bloc": np.repeat(pdf["bloc"].to_numpy(), d).astype(np.int32),
                                "feature": np.tile(names, len(pdf)), "z": x.reshape(-1), "shap": phi.reshape(-1)})
    return run


def explain_risk(spark: SparkSession, base_dir: str, n_perm: int = SHAPLEY_PERMUTATIONS) -> DataFrame:
    """Shapley attribution of every feature of every chart row to the predicted mortality probability.

    The baseline is the standardised training mean (all zeros); attributions of a row add up to its
    probability minus the baseline probability. Each row also carries the feature's mean absolute
    attribution over the whole table (a 24-row aggregate joined back).
    """
    weights, scaler = load(spark, base_dir)
    bc = spark.sparkContext.broadcast(weights)
    rows = standardized(charts.chart(spark, base_dir), scaler).select("icustayid", "charttime", "bloc", "x")
    attributions = rows.mapInPandas(
        _shapley_rows(bc, n_perm),
        "icustayid double, charttime double, bloc int, feature string, z double, shap double")
    attributions = write_table(attributions, table_path(spark, "risk_attributions", input_key(spark, input_path(base_dir, charts.TABLE)),
                                                         n_perm))
    summary = attributions.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    return attributions.join(F.broadcast(summary), "feature").select(
        "icustayid", "charttime", "bloc", "feature", "z", "shap", "mean_abs_shap")


# ---------------------------------------------------------------------------------------------
# Decision tree

def fit_risk_tree(spark: SparkSession, base_dir: str, max_depth: int = TREE_DEPTH) -> DataFrame:
    """Depth-limited decision tree for 90-day mortality with held-out accuracy and AUC.

    Train+validation stays fit mean imputation and the tree (MLlib, distributed split finding);
    the fitted pipeline is written as Parquet tables. AUC uses leaf probabilities, ties half.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import Imputer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = charts.chart(spark, base_dir).withColumn("split", stay_split())
    rows = rows.select("split", *[nan_to_null(f).alias(f) for f in CHART_FEATURES],
                       F.col(CHART_LABEL).cast("double").alias("label"))
    fit_rows = rows.filter(F.col("split").isin("train", "val"))
    test_rows = rows.filter(F.col("split") == "test")
    imputed = [f + "_filled" for f in CHART_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(strategy="mean", inputCols=CHART_FEATURES, outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        DecisionTreeClassifier(maxDepth=max_depth, labelCol="label", featuresCol="features", seed=SEED)])
    path = table_path(spark, "risk_tree", input_key(spark, input_path(base_dir, charts.TABLE)), max_depth)
    if path_has_success(spark, path + "_saved"):
        model = PipelineModel.load(path)
    else:  # none yet, or a save that stopped half way
        model = pipeline.fit(fit_rows)
        model.write().overwrite().save(path)
        store.write_record(spark, {"depth": max_depth}, path + "_saved")
    tree = model.stages[-1]
    pred = model.transform(test_rows).select(
        "label", "prediction", vector_to_array("probability")[1].alias("score"))
    acc = pred.agg(F.count(F.lit(1)).alias("n"),
                   F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).collect()[0]
    auc = metrics.exact_auc(pred.withColumn("g", F.lit(1)), "g").collect()
    n_fit = fit_rows.count()
    return spark.createDataFrame(
        [(int(n_fit), int(acc["n"]), int(tree.depth), int((tree.numNodes + 1) // 2), acc["a"],
          auc[0]["auc"] if auc else None)],
        "n_train_rows long, n_test_rows long, depth int, n_leaves int, test_accuracy double, test_auc double")
