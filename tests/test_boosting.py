"""Boosted trees: rounds chosen by rank score, scores per round, and total split gains."""

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from panelforge.operators import boosting, learners, metrics
from panelforge.plans import modeling
from panelforge.session import stored

QUICK = learners.BoostedPreset(rounds=16, first_rounds=8, max_depth=3, step_size=0.1, feature_fraction=1.0)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up customers whose default depends on one of three measures."""
    df = spark.range(600).select(F.col("id").cast("string").alias("key"), F.rand(1).alias("fe_noise"),
                                 F.rand(2).alias("fe_signal"), F.lit(1.0).alias("fe_constant"), F.rand(3).alias("u"))
    df = df.withColumn("target", (F.col("fe_signal") + F.col("u") / 2 > 1).cast("int"))
    data = learners.assemble(df, ["fe_noise", "fe_signal", "fe_constant"], keep=["key", "target"])
    return stored(data, "boosting-test")


def test_rounds_scores_and_gains(spark, rows, tmp_path):
    train, valid = rows.where("key % 4 != 0"), rows.where("key % 4 = 0")
    model = learners.fit_boosted(train, valid, QUICK, "key", "target", str(tmp_path))
    assert 8 <= model.getNumTrees <= 16
    scored = learners.positive_probability(model.transform(valid), "score")
    assert metrics.binary_auc_value(scored, "score", "target") > 0.8
    per_round = {r["round"]: r for r in spark.read.parquet(f"{tmp_path}/rounds=8/scores").collect()}
    assert sorted(per_round) == list(range(1, 9))
    # The scores after the last round are those of the whole model.
    if model.getNumTrees == 8:
        assert per_round[8]["rank_score"] == pytest.approx(metrics.rank_score_value(scored, "score", "target", "key"))
        loss = scored.select(F.avg(-F.log(F.when(F.col("target") == 1, F.col("score")).otherwise(1 - F.col("score"))))).first()[0]
        assert per_round[8]["log_loss"] == pytest.approx(loss)
    gains = {r["feature"]: r["importance"] for r in
             learners.split_gains(spark, f"{tmp_path}/model", ["noise", "signal", "constant"]).collect()}
    assert gains["signal"] > gains["noise"] >= 0 and gains["constant"] == 0


@pytest.mark.parametrize("left", ["target = 0", "false"])
def test_nothing_to_rank(rows, tmp_path, left):
    model = learners.fit_boosted(rows, rows.where(left), QUICK, "key", "target", str(tmp_path))
    assert model.getNumTrees == 8


def test_selected_names_are_recipe_columns(spark, mid_dir):
    got = modeling.select_by_gain(spark, mid_dir, n=50, preset=QUICK).collect()
    assert len(got) == 50 and got[0]["importance"] > 0
    assert not any(r["feature"].startswith(("fe_kmeans", "fe_svd", "fe_tar_enc", "fe_code")) for r in got)
    assert [r["importance"] for r in got] == sorted((r["importance"] for r in got), reverse=True)


def test_classifier_ranks_held_out_customers(spark, mid_dir, tmp_path):
    got = modeling.boosted_classifier(spark, mid_dir, out_dir=f"{tmp_path}/run")
    labels = spark.read.parquet(f"{mid_dir}/statement_labels.parquet")
    assert metrics.binary_auc_value(got.join(labels, "customer_ID"), "prediction", "target") >= 0.7


def test_fold_models_report_gains_and_rounds(spark, mid_dir, tmp_path):
    gains = modeling.fold_model_gains(spark, mid_dir, preset=QUICK, out_dir=f"{tmp_path}/gains").toPandas()
    folds = gains[[f"gain_fold_{i}" for i in range(5)]]
    assert (folds >= 0).all(axis=None) and gains["importance"].to_numpy() == pytest.approx(folds.mean(axis=1).to_numpy())
    assert ((gains["importance"] == 0) == (gains["split_count"] == 0)).all() and gains["feature"].is_unique
    wide = spark.read.parquet(f"{tmp_path}/gains/training_rows")
    assert set(gains["feature"]) == {c for c in wide.columns if c.startswith("fe_") and not c.startswith("fe_code_")}
    rounds = modeling.boosting_round_scores(spark, mid_dir, preset=QUICK, out_dir=f"{tmp_path}/rounds").toPandas()
    for fold, own in rounds.sort_values("round").groupby("fold"):
        assert own["round"].tolist() == list(range(1, len(own) + 1)) and len(own) >= 8
        assert own["round"][own["is_best"]].tolist() == [own["eval_score"].to_numpy().argmax() + 1]
        assert own["train_score"].iloc[-1] > own["eval_score"].iloc[-1] - 0.5
        assert spark.read.parquet(f"{tmp_path}/rounds/folds/{fold}/round_scores").count() == len(own)


def test_partitions_of_a_fit_follow_the_cores(spark, rows):
    cores = spark.sparkContext.defaultParallelism
    many = rows.repartition(60)
    assert learners.for_boosting(many, 600, fits=5).rdd.getNumPartitions() == -(-cores // 5)
    assert learners.for_boosting(many, 50 * learners.PARTITION_ROWS).rdd.getNumPartitions() == 50


def test_levels_are_summed_up_by_no_more_tasks_than_a_fit_has_cores(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(learners, "PARTITION_ROWS", 20)
    many = spark.range(0, 600, 1, 60).select((F.col("id") % 7).alias("fe_0"), (F.col("id") % 7 > 4).cast("int").alias("target"))
    grown = learners.start_boosting(learners.assemble(many, ["fe_0"], keep=["target"]), QUICK, "target", fits=2)
    sc, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    sc.setJobGroup("levels", "one tree")
    grown.grow(1)
    sc.setLocalProperty("spark.jobGroup.id", None)
    grown.close()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("levels") for s in tracker.getJobInfo(job).stageIds]
    assert {stage.numTasks for stage in stages if stage} == {-(-sc.defaultParallelism // 2)}


def test_a_table_of_one_partition_grows_all_its_trees_in_one_job(spark, rows):
    grown = learners.start_boosting(rows, QUICK, "target")
    sc = spark.sparkContext
    sc.setJobGroup("trees", "eight trees, then two more")
    grown.grow(8)
    grown.grow(10)
    sc.setLocalProperty("spark.jobGroup.id", None)
    grown.close()
    assert len(grown.trees) == 10 and len(sc.statusTracker().getJobIdsForGroup("trees")) == 2


def test_losses_without_a_feature_are_those_of_rows_that_lack_it(spark, rows, tmp_path):
    model = learners.fit_boosted(rows.where("key % 4 != 0"), rows.where("key % 4 = 0"), QUICK, "key", "target", str(tmp_path))
    got = {r["index"]: r["loss"] for r in learners.losses_without(model, f"{tmp_path}/model", rows, "target").collect()}
    assert {-1, 1} <= set(got) <= {-1, 0, 1}
    for missing in got:
        cells = F.transform(vector_to_array("features"), lambda x, i: F.when(i == missing, learners.MISSING_SENTINEL).otherwise(x))
        scored = learners.positive_probability(model.transform(rows.withColumn("features", array_to_vector(cells))), "p")
        loss = scored.select(F.avg(-F.log(F.when(F.col("target") == 1, F.col("p")).otherwise(1 - F.col("p"))))).first()[0]
        assert got[missing] == pytest.approx(loss, rel=1e-12)


@pytest.mark.parametrize("rows_per_task", [800, boosting.ROWS_PER_TASK])
def test_trees_are_those_of_the_spark_classifier_and_more_rounds_continue(spark, tmp_path, monkeypatch, rows_per_task):
    """Made-up rows with few distinct values, so that both learners see the same bins."""
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", rows_per_task)
    df = spark.range(3000).select(*[F.floor(F.rand(i) * 20).cast("double").alias(f"fe_{i}") for i in range(4)], F.rand(9).alias("u"))
    df = df.withColumn("target", (F.col("fe_0") * F.col("fe_1") / 400 + F.col("u") > 0.9).cast("int"))
    data = stored(learners.assemble(df, [f"fe_{i}" for i in range(4)], keep=["target"]).repartition(4), "boosting-test")
    preset = learners.BoostedPreset(rounds=12, max_depth=4, step_size=0.1, feature_fraction=1.0, bagging_fraction=1.0, rows_per_leaf=20)
    weighted, count = learners.balance_weights(data, "target")
    grown = learners.start_boosting(data, preset, "target")
    for rounds in (5, 12):
        grown.grow(rounds)
        ours = learners.positive_probability(grown.save(rounds, f"{tmp_path}/{rounds}").transform(data), "p").select("p").toPandas()["p"]
        theirs = preset.estimator(rounds, count, "target").fit(weighted)
        expected = learners.positive_probability(theirs.transform(data), "p").select("p").toPandas()["p"]
        assert ours.to_numpy() == pytest.approx(expected.to_numpy(), abs=1e-5)
    grown.close()
