"""Encoding, embedding, selection, training and scoring jobs.

The training flow: per-customer recipe features, per-family
k-means clusters and SVD components, target encodings of the latest text
codes, gain-based feature selection on a customer sample, five stratified
folds of boosted trees, out-of-fold scores, fold-averaged test scores.  Every
fitted stage is kept and applied unchanged to new customers.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.columns import code_map
from panelforge.operators import embeddings as emb
from panelforge.operators import learners, metrics
from panelforge.operators.encoders import FrequencyEncoder, MappingModel, TargetEncoder
from panelforge.operators.entity import FeatureRecipe, wide_to_long
from panelforge.operators.ranking import sample_keys, stratified_folds
from panelforge.operators.selection import null_shares
from panelforge.plans.features import recipe_wide, train_statements
from panelforge.session import new_run_dir
from panelforge.sources.statements import read_statements
from panelforge.spec import (CONTINUOUS, D63_CODES, D64_CODES, D64_MISSING_CODE, DATE, FAMILIES, KEY,
                             STATEMENT_SPEC, StatementTables, TEXT_CODES)

SPEC = STATEMENT_SPEC
LAST = "fe_group_last_key_ID_{}"


def _labels(spark, data_dir) -> DataFrame:
    return spark.read.parquet(StatementTables(data_dir).path("statement_labels")).select(
        KEY, F.col("target").cast("int").alias("target"))


def _statements(spark, data_dir, split, columns=None):
    return read_statements(spark, StatementTables(data_dir).path(f"{split}_statements"), columns=columns)


def _persist(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- encoders ---------------------------------------------------------------

def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test statements' D_63 and D_64 encoded by their frequency in training statements."""
    train = _statements(spark, data_dir, "train", [])
    test = _statements(spark, data_dir, "test", [])
    model = FrequencyEncoder(list(TEXT_CODES)).fit(train)
    return model.transform(test).select(KEY, DATE, *[f"fe_freq_enc_{c}" for c in TEXT_CODES])


def latest_text_codes(df: DataFrame) -> DataFrame:
    r = FeatureRecipe(SPEC).add_stats(list(TEXT_CODES), ("last",)).transform(df)
    return r.select(KEY, *[F.col(LAST.format(c)).alias(c) for c in TEXT_CODES])


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customers' latest text codes encoded by the smoothed default rate in training."""
    fit_rows = latest_text_codes(_statements(spark, data_dir, "train", [])).join(_labels(spark, data_dir), KEY, "inner")
    model = TargetEncoder(list(TEXT_CODES)).fit(fit_rows)
    test = latest_text_codes(_statements(spark, data_dir, "test", []))
    return model.transform(test).select(KEY, *[f"fe_tar_enc_smoothing_{c}" for c in TEXT_CODES])


# --- embeddings of latest measures ---------------------------------------------

def latest_measures(df: DataFrame) -> DataFrame:
    """Each customer's latest non-null value of every continuous measure present."""
    cols = [c for c in CONTINUOUS if c in df.columns]
    r = FeatureRecipe(SPEC).add_stats(cols, ("last",)).transform(df)
    return r.select(KEY, *[F.col(LAST.format(c)).alias(c) for c in cols])


def _standardized(spark, data_dir, run, fill="raw_mean"):
    """Standardized latest measures, and the scaler, which ``run`` keeps; the measures are computed once."""
    x = _persist(latest_measures(train_statements(spark, data_dir, CONTINUOUS)), f"{run}/latest_measures")
    model = emb.StandardizeImpute(CONTINUOUS, fill=fill, prefix="z_").fit(x)
    emb.save_fitted(spark, model, f"{run}/scaler")
    return model.transform(x, keep=[KEY])


def standardize_impute(spark: SparkSession, data_dir: str, fill: str = "raw_mean", out_dir: str | None = None) -> DataFrame:
    """Latest continuous measures z-scored (population sd) with gaps filled."""
    return _standardized(spark, data_dir, out_dir or new_run_dir(spark, "standardize_impute"), fill)


def kmeans_features(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Cluster id and distance to each of k centres for standardized latest measures.

    The run folder keeps ``scaler`` and ``kmeans`` to apply to new customers.
    """
    run = out_dir or new_run_dir(spark, "kmeans_features")
    z = _standardized(spark, data_dir, run)
    model = emb.KMeansFeatures([f"z_{c}" for c in CONTINUOUS], k=k, seed=seed, suffix="all").fit(z)
    emb.save_fitted(spark, model, f"{run}/kmeans")
    return model.transform(z, keep=[KEY])


def _projected(spark, data_dir, job, fit, columns, names, out_dir) -> DataFrame:
    run = out_dir or new_run_dir(spark, f"{job}_features")
    z = _standardized(spark, data_dir, run)
    model = fit(z, [f"z_{c}" for c in (columns or CONTINUOUS)], len(names), names)
    emb.save_fitted(spark, model, f"{run}/{job}")
    return model.transform(z, keep=[KEY])


def pca_features(spark: SparkSession, data_dir: str, k: int = 8, columns=None, out_dir: str | None = None) -> DataFrame:
    """Centred scores on the first k principal components (all continuous by default); the run keeps ``scaler`` and ``pca``."""
    return _projected(spark, data_dir, "pca", emb.fit_pca, columns, [f"fe_pca_{i}_all" for i in range(k)], out_dir)


def svd_features(spark: SparkSession, data_dir: str, k: int = 8, columns=None, out_dir: str | None = None) -> DataFrame:
    """Uncentred projections on the top k right singular vectors; the run keeps ``scaler`` and ``svd``."""
    return _projected(spark, data_dir, "svd", emb.fit_svd, columns, [f"fe_svd_{i}_all" for i in range(k)], out_dir)


NMF_COLUMNS = ("D_39", "D_41", "D_45", "D_58", "D_71")


def nmf_features(spark: SparkSession, data_dir: str, rank: int = 4) -> DataFrame:
    """Four non-negative factor scores of five latest delinquency measures."""
    x = latest_measures(train_statements(spark, data_dir, list(NMF_COLUMNS))).select(KEY, *NMF_COLUMNS)
    cond = F.lit(True)
    for c in NMF_COLUMNS:
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= 0)
    x = x.where(cond)
    w, _ = emb.fit_nmf(x, KEY, list(NMF_COLUMNS), rank=rank)
    return w


# --- per-family clusters and components -----------------------------------------

def family_inputs(columns, family: str) -> list[str]:
    """Numeric summary features of one family: names containing ``key_ID_{family}_``."""
    tag = f"key_ID_{family}_"
    text = {LAST.format(c) for c in TEXT_CODES}
    return [c for c in columns if tag in c and c.startswith("fe_group_") and "_key_ID_last" not in c
            and c not in text and not c.startswith("fe_group_key_ID_")]


class FamilyEmbeddings:
    """Per family: one standardisation, k-means (10) and SVD (15) when wide enough."""

    def __init__(self, k: int = 10, components: int = 15, seed: int = 42, families=FAMILIES):
        self.k, self.components, self.seed, self.families = k, components, seed, families

    def fit(self, wide: DataFrame) -> "FamilyEmbeddingsModel":
        def stages(fam: str):
            cols = family_inputs(wide.columns, fam)
            scaler = emb.StandardizeImpute(cols, prefix="__z_").fit(wide)
            z = scaler.transform(wide, keep=[KEY])
            zc = [f"__z_{c}" for c in cols]
            km = emb.KMeansFeatures(zc, k=self.k, seed=self.seed, suffix=fam).fit(z)
            svd = None
            if len(cols) >= self.components:
                svd = emb.fit_svd(z, zc, self.components, [f"fe_svd_{i}_{fam}" for i in range(self.components)])
            return scaler, km, svd

        # Each fit is a row of short jobs, so the families share the cores.
        families = [fam for fam in self.families if len(family_inputs(wide.columns, fam)) >= self.k]
        with ThreadPoolExecutor(max(1, len(families))) as pool:
            return FamilyEmbeddingsModel(dict(zip(families, pool.map(stages, families))))


class FamilyEmbeddingsModel:
    def __init__(self, stages):
        self.stages = stages

    def columns(self, fam):
        scaler, km, svd = self.stages[fam]
        names = [km.id_name] + [km.dist_name(i) for i in range(len(km.centres))]
        return names + (svd.names if svd else [])

    def transform(self, wide: DataFrame) -> DataFrame:
        """Append every family's cluster and component columns.

        Three narrow projections: standardized inputs packed into one array
        per family, then distances and projections over that array, then the
        nearest-centre ids from the distances.
        """
        packed = []
        for fam, (scaler, km, svd) in self.stages.items():
            z = [e for e in scaler.exprs()]
            packed.append(F.array(*z).alias(f"__zx_{fam}"))
        zdf = wide.select("*", *packed)
        outs, names = [], []
        for fam, (scaler, km, svd) in self.stages.items():
            arr = f"`__zx_{fam}`"
            outs += km.distance_exprs(arr) + (svd.exprs(arr) if svd else [])
        step = zdf.select(*wide.columns, *outs)
        ids = [km.id_expr() for _, (_, km, _) in self.stages.items()]
        rest = [c for c in step.columns if c not in wide.columns]
        ordered = []
        for fam in self.stages:
            ordered += self.columns(fam)
        return step.select(*wide.columns, *ids, *[c for c in rest]).select(*wide.columns, *ordered)

    def to_dict(self):
        return {f: {"scaler": s.to_dict(), "kmeans": k.to_dict(), "svd": v.to_dict() if v else None}
                for f, (s, k, v) in self.stages.items()}

    @classmethod
    def from_dict(cls, d):
        return cls({f: (emb.StandardizeImputeModel.from_dict(m["scaler"]), emb.KMeansFeaturesModel.from_dict(m["kmeans"]),
                        emb.ProjectionModel.from_dict(m["svd"]) if m["svd"] else None) for f, m in d.items()})


def family_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and family: k-means cluster, distances and 15 SVD scores."""
    run = new_run_dir(spark, "family_embeddings")
    wide = _persist(recipe_wide(train_statements(spark, data_dir)), f"{run}/features")
    model = FamilyEmbeddings().fit(wide)
    emb.save_fitted(spark, model, f"{run}/fitted")
    scored = _persist(model.transform(wide.select(KEY, *sorted({c for f in model.stages
                                                                  for c in model.stages[f][0].cols}))),
                      f"{run}/embeddings")
    parts = []
    for fam in model.stages:
        _, km, svd = model.stages[fam]
        cols = [F.col(km.id_name).alias("fe_kmeans_cluster_id")]
        cols += [F.col(km.dist_name(i)).alias(f"fe_kmeans_distance_from_cluster_{i}") for i in range(len(km.centres))]
        cols += [F.col(n).alias(f"fe_svd_{i}") for i, n in enumerate(svd.names)] if svd else []
        parts.append(scored.select(KEY, F.lit(fam).alias("family"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# --- training table ---------------------------------------------------------------

def _text_as_codes(df: DataFrame) -> DataFrame:
    """Latest text codes as numbers for the learners (unknown values stay missing)."""
    return df.withColumns({
        f"fe_code_{c}": code_map(LAST.format(c), codes, missing_code=miss, strict=False)
        for c, codes, miss in (("D_63", D63_CODES, None), ("D_64", D64_CODES, D64_MISSING_CODE))
        if LAST.format(c) in df.columns})


class TrainingStages:
    """Everything fitted on training customers and replayed on new ones."""

    def __init__(self, embeddings: FamilyEmbeddingsModel, encoder, features=None):
        self.embeddings, self.encoder, self.features = embeddings, encoder, features

    def transform(self, wide: DataFrame) -> DataFrame:
        out = self.embeddings.transform(wide)
        enc_in = out.select("*", *[F.col(LAST.format(c)).alias(c) for c in TEXT_CODES])
        out = self.encoder.transform(enc_in).drop(*TEXT_CODES)
        return _text_as_codes(out)

    def save(self, spark: SparkSession, path: str) -> None:
        emb.save_fitted(spark, self.embeddings, f"{path}/embeddings")
        self.encoder.save(f"{path}/encoder")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainingStages":
        encoder = MappingModel.load(spark, f"{path}/encoder", list(TEXT_CODES), TargetEncoder(()).prefix)
        return cls(emb.load_fitted(spark, FamilyEmbeddingsModel, f"{path}/embeddings"), encoder)


def fit_training_stages(wide: DataFrame, labels: DataFrame) -> TrainingStages:
    embeddings = FamilyEmbeddings().fit(wide)
    fit_rows = wide.select(KEY, *[F.col(LAST.format(c)).alias(c) for c in TEXT_CODES]).join(labels, KEY, "inner")
    encoder = TargetEncoder(list(TEXT_CODES)).fit(fit_rows)
    return TrainingStages(embeddings, encoder)


def training_table(spark: SparkSession, data_dir: str, run: str):
    """``(table, stages)``: one row per labelled customer with statements, written to ``run``."""
    labels = _labels(spark, data_dir)
    wide = _persist(recipe_wide(_statements(spark, data_dir, "train")), f"{run}/recipe")
    stages = fit_training_stages(wide, labels)
    stages.save(spark, f"{run}/stages")
    table = stages.transform(wide).join(labels, KEY, "inner")
    return _persist(table, f"{run}/feature_table"), stages


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full training feature table: recipe, family embeddings, labels, target encodings."""
    table, _ = training_table(spark, data_dir, new_run_dir(spark, "build_training_features"))
    return table


def new_customer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clusters, components and target encodings of training and test customers, by stages fitted on training customers.

    The stages are saved to the run folder and applied as loaded from there; nothing is fitted on test customers.
    """
    run = out_dir or new_run_dir(spark, "new_customer_features")
    wide = {split: _persist(recipe_wide(_statements(spark, data_dir, split)), f"{run}/{split}_recipe") for split in ("train", "test")}
    fit_training_stages(wide["train"], _labels(spark, data_dir)).save(spark, f"{run}/stages")
    return apply_stages(spark, f"{run}/stages", wide, run)


def apply_stages(spark: SparkSession, path: str, wide: dict[str, DataFrame], run: str) -> DataFrame:
    """``(split, customer_ID, feature, value)`` of the stages saved at ``path`` on each recipe table of ``wide``."""
    stages = TrainingStages.load(spark, path)
    names = [c for family in stages.embeddings.stages for c in stages.embeddings.columns(family)]
    names += [f"{stages.encoder.prefix}{c}" for c in TEXT_CODES]
    parts = []
    for split, table in wide.items():
        fitted = _persist(stages.transform(table).select(KEY, *names), f"{run}/{split}_fitted")
        parts.append(wide_to_long(fitted, KEY, names).select(F.lit(split).alias("split"), KEY, "feature", "value"))
    return reduce(DataFrame.unionByName, parts)


# --- learners ------------------------------------------------------------------

def _with_folds(spark: SparkSession, data_dir: str, table: DataFrame, seed: int = 0) -> DataFrame:
    """``table`` with the fold of each customer; all labelled customers are dealt, so every job agrees on them."""
    return table.join(stratified_folds(_labels(spark, data_dir), KEY, "target", 5, seed).select(KEY, "fold"), KEY, "inner")


def _fold_training_rows(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Recipe rows of labelled customers with ``target`` and ``fold``, written to ``run``.

    The folds are those of all labelled customers, so every model and report agrees on them.
    """
    statements = _statements(spark, data_dir, "train")
    folds = stratified_folds(_labels(spark, data_dir), KEY, "target", 5, 0).select(KEY, "target", "fold")
    wide = _text_as_codes(recipe_wide(statements))
    return _persist(wide.join(folds, KEY, "inner"), f"{run}/training_rows")


def _design(table: DataFrame, features, extra=()):
    return learners.assemble(table, features, keep=[KEY, *extra])


def _fit_boosted(data: DataFrame, preset, path: str, fold: int = 0, fits: int = 1):
    """Boosted trees fitted on the other folds, with the rounds that rank ``fold`` best."""
    return learners.fit_boosted(data.where(F.col("fold") != fold), data.where(F.col("fold") == fold),
                                preset or learners.BoostedPreset(), KEY, "target", path, fits)


def boosted_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, preset: learners.BoostedPreset | None = None) -> DataFrame:
    """Boosted trees trained on folds 1-4 and validated on fold 0; fold-0 predictions."""
    run = out_dir or new_run_dir(spark, "boosted_classifier")
    table = _fold_training_rows(spark, data_dir, run)
    feats = learners.numeric_features(table)
    data = _persist(_design(table, feats, extra=["target", "fold"]), f"{run}/design")
    model = _fit_boosted(data, preset, run)
    scored = model.transform(data.where(F.col("fold") == 0))
    return learners.positive_probability(scored, "prediction").select(KEY, "prediction")


def _fit_folds(table: DataFrame, feats, preset, run: str):
    data = _persist(_design(table, feats, extra=["target", "fold"]), f"{run}/design")
    preset = preset or learners.BoostedPreset()
    return learners.cross_validate(data, KEY, "target", "fold", 5, lambda train, valid, fold: learners.fit_boosted(
        train, valid, preset, KEY, "target", f"{run}/folds/{fold}", fits=5))


def _selected(table: DataFrame, run: str, n: int = 2000, fraction: float = 0.3, seed: int = 0, preset=None, fold: int = 0) -> DataFrame:
    """Top ``n`` features by total split gain of trees fitted on a seeded customer sample.

    ``fold`` of the sample tells how many rounds help; the trees that count are then fitted on the whole sample.
    """
    feats = learners.numeric_features(table)
    drawn = sample_keys(table.select(KEY), KEY, fraction, seed)
    data = _persist(_design(table.join(drawn, KEY, "left_semi"), feats, extra=["target", "fold"]), f"{run}/selection/design")
    preset = preset or learners.BoostedPreset(rounds=10_000)
    rounds = _fit_boosted(data, preset, f"{run}/selection", fold).getNumTrees
    whole = learners.start_boosting(data, preset, "target")
    whole.grow(rounds)
    whole.close()
    whole.save(rounds, f"{run}/selection/whole_sample")
    return learners.split_gains(table.sparkSession, f"{run}/selection/whole_sample", feats).orderBy(
        F.desc("importance"), "feature").limit(n)


def select_by_gain(spark: SparkSession, data_dir: str, n: int = 2000, preset: learners.BoostedPreset | None = None) -> DataFrame:
    """The features of highest split gain in boosted trees fitted on a 30% customer sample."""
    run = new_run_dir(spark, "select_by_gain")
    table = _fold_training_rows(spark, data_dir, run)
    recipe = table.drop(*[c for c in table.columns if c.startswith("fe_code_")])
    return _selected(recipe, run, n, preset=preset)


def select_by_null_rate(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Recipe features present (not null, not NaN) for at least half of the customers."""
    wide = recipe_wide(train_statements(spark, data_dir))
    feats = [c for c in wide.columns if c.startswith("fe_")]
    return null_shares(wide, feats).where(F.col("null_share") < threshold)


def select_by_lasso(spark: SparkSession, data_dir: str, alpha: float = 1.0, threshold: float = 0.5) -> DataFrame:
    """Non-zero L1 coefficients over null-free features, united with the null-rate selection."""
    labels = _labels(spark, data_dir)
    table = recipe_wide(train_statements(spark, data_dir)).join(labels, KEY, "inner")
    run = new_run_dir(spark, "select_by_lasso")
    table = _persist(table, f"{run}/training_rows")
    feats = [c for c in table.columns if c.startswith("fe_")]
    numeric = set(learners.numeric_features(table))
    shares = {r["feature"]: r["null_share"] for r in null_shares(table, feats).collect()}
    dense = [f for f in feats if f in numeric and shares.get(f) == 0.0]
    keep = set(f for f in feats if shares.get(f) is not None and shares[f] < threshold)
    if dense:
        data = learners.assemble(table, dense, keep=["target"]).withColumn("target", F.col("target").cast("double"))
        lr = LinearRegression(featuresCol="features", labelCol="target", elasticNetParam=1.0, regParam=alpha,
                              standardization=False, maxIter=200)
        coefs = lr.fit(data).coefficients.toArray()
        keep |= {f for f, c in zip(dense, coefs) if c != 0.0}
    return spark.createDataFrame([(f,) for f in feats if f in keep], "feature string")


def train_folds(spark: SparkSession, data_dir: str, table: DataFrame, run: str, preset=None, n_select: int = 2000, seed: int = 0):
    """``(models, scores, features)``: fold models of a training table on its ``n_select`` best features, and out-of-fold scores.

    ``seed`` governs the folds and the sample that ranks the features, which is only drawn if some have to go.
    """
    table, feats = _with_folds(spark, data_dir, table, seed), learners.numeric_features(table)
    if len(feats) > n_select:
        feats = [r["feature"] for r in _selected(table, run, n_select, seed=seed, preset=preset).collect()]
    models, oof = _fit_folds(table, feats, preset, run)
    return models, _persist(oof, f"{run}/oof"), feats


def _train(spark, data_dir, run, preset=None, n_select=2000):
    table, stages = training_table(spark, data_dir, run)
    models, oof, stages.features = train_folds(spark, data_dir, table, run, preset, n_select)
    return table, stages, models, oof, stages.features


def write_reports(spark, run, models, feats, oof):
    """Write the out-of-fold scores, the mean feature importances and the rank scores of a run."""
    from panelforge.sources.files import write_csv
    write_csv(oof.select(KEY, F.col("score").alias("target")).orderBy(KEY), f"{run}/oof_csv")
    imp = reduce(DataFrame.unionByName, [learners.split_gains(spark, f"{run}/folds/{i}/model", feats)
                                         for i in range(len(models))])
    mean = imp.groupBy("feature").agg(F.avg("importance").alias("importance")).orderBy(F.desc("importance"), "feature")
    write_csv(mean, f"{run}/feature_importance")
    return _write_scores(spark, run, oof)


def _write_scores(spark, run, oof):
    """Write and return the rank score of each fold and of all rows, and the AUC."""
    comp = metrics.rank_components(
        oof.unionByName(oof.withColumn("fold", F.lit(None).cast("int"))), ["fold"], "score", "target", KEY)
    scores = metrics.rank_score(comp, ["fold"])
    auc = metrics.binary_auc_value(oof, "score", "target")
    report = {"folds": {str(r["fold"]): r["rank_score"] for r in scores.collect()}, "auc": auc}
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode(
        "errorifexists").text(f"{run}/scores")
    return report


def out_of_fold_scores(spark: SparkSession, data_dir: str, preset: learners.BoostedPreset | None = None) -> DataFrame:
    """Five-fold cross-validated boosted trees; one out-of-fold score per labelled customer."""
    run = new_run_dir(spark, "out_of_fold_scores")
    table = _fold_training_rows(spark, data_dir, run)
    feats = learners.numeric_features(table)
    models, oof = _fit_folds(table, feats, preset, run)
    return _persist(oof, f"{run}/oof").select(KEY, F.col("score").alias("target"))


#: Statement columns suspected of doing more harm than good, as named sets.
SUSPECT_COLUMNS = {"none": (), "first": ("B_30", "D_63", "D_68", "D_116", "D_126"),
                   "second": ("B_30", "D_63", "D_68", "D_116", "D_126", "S_6")}


def compare_dropped_columns(spark: SparkSession, data_dir: str, drop_sets: dict[str, tuple[str, ...]] | None = None,
                            preset: learners.BoostedPreset | None = None) -> DataFrame:
    """Pooled out-of-fold rank score and AUC of the classifier without the features of each set of statement columns.

    All sets share folds and seed.  ``gain`` is the rank score minus that of the set that drops nothing, null without one.
    """
    run = new_run_dir(spark, "compare_dropped_columns")
    table = _fold_training_rows(spark, data_dir, run)
    feats, drop_sets = learners.numeric_features(table), drop_sets or SUSPECT_COLUMNS
    rows = []
    for i, (name, dropped) in enumerate(drop_sets.items()):
        left = [f for f in feats if not f.endswith(tuple(f"_{c}" for c in dropped))]
        oof = _persist(_fit_folds(table, left, preset, f"{run}/{i}")[1], f"{run}/{i}/oof")
        ranked = oof.agg(F.count_distinct("target")).first()[0] == 2
        rows.append((name, len(left), metrics.rank_score_value(oof, "score", "target", KEY) if ranked else None,
                     metrics.binary_auc_value(oof, "score", "target") if ranked else None))
    base = next((score for name, _, score, _ in rows if not drop_sets[name]), None)
    return spark.createDataFrame([(*r, None if base is None or r[2] is None else r[2] - base) for r in rows],
                                 "drop_set string, feature_count int, rank_score double, auc double, gain double")


def refit_per_fold_scores(spark: SparkSession, data_dir: str, preset: learners.BoostedPreset | None = None, n_select: int = 2000,
                          out_dir: str | None = None) -> DataFrame:
    """Out-of-fold scores whose encodings, clusters, components and features are fitted without the scored fold.

    Each fold's stages and model are kept together in ``folds/{fold}`` of the run folder; ``scores`` holds the rank
    score of each fold, the pooled one and the AUC.  A fold's own labels only choose its number of boosting rounds.
    """
    run = out_dir or new_run_dir(spark, "refit_per_fold_scores")
    rows = _persist(_with_folds(spark, data_dir, recipe_wide(_statements(spark, data_dir, "train"))), f"{run}/recipe")
    labels = _labels(spark, data_dir)

    def one(i: int) -> DataFrame:
        path, others = f"{run}/folds/{i}", F.col("fold") != i
        stages = fit_training_stages(rows.where(others), labels)
        stages.save(spark, f"{path}/stages")
        table = _persist(stages.transform(rows).join(labels, KEY), f"{path}/features")
        feats = learners.numeric_features(table)
        if len(feats) > n_select:
            chosen = _selected(table.where(others), path, n_select, fraction=1.0, preset=preset, fold=(i + 1) % 5)
            feats = [r["feature"] for r in chosen.collect()]
        data = _persist(_design(table, feats, extra=["target", "fold"]), f"{path}/design")
        scored = _fit_boosted(data, preset, path, i, fits=5).transform(data.where(F.col("fold") == i))
        scores = learners.positive_probability(scored, "score").select(KEY, "fold", "target", "score")
        return scores.join(table.select(KEY, *[f"{stages.encoder.prefix}{c}" for c in TEXT_CODES]), KEY)

    with ThreadPoolExecutor(5) as pool:
        oof = _persist(reduce(DataFrame.unionByName, pool.map(one, range(5))), f"{run}/oof")
    _write_scores(spark, run, oof.select(KEY, "fold", "target", "score"))
    return oof.drop("target").withColumnRenamed("score", "target").select(
        KEY, "fold", "target", *[c for c in oof.columns if c.startswith(TargetEncoder(()).prefix)])


def store_fold_models(spark: SparkSession, data_dir: str, path: str, preset: learners.BoostedPreset | None = None) -> None:
    """Train the five fold models of :func:`out_of_fold_scores` and keep them at ``path`` with the names of their features."""
    table = _fold_training_rows(spark, data_dir, path)
    feats = learners.numeric_features(table)
    _fit_folds(table, feats, preset, path)
    spark.createDataFrame(list(enumerate(feats)), "place int, feature string").write.parquet(f"{path}/features")


def load_fold_models(spark: SparkSession, path: str):
    """``(models, features)`` as kept by :func:`store_fold_models`."""
    feats = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("place").collect()]
    return [GBTClassificationModel.load(f"{path}/folds/{i}/model") for i in range(5)], feats


def recipe_design(wide: DataFrame, features, key: str = KEY) -> DataFrame:
    """``key`` and the learners' ``features`` of each row of a recipe table."""
    return learners.assemble(_text_as_codes(wide), features, keep=[key])


def score_recipe(models, features, wide: DataFrame, key: str = KEY) -> DataFrame:
    """Mean probability of the fold models for each row of a recipe table, as ``prediction``."""
    return learners.fold_average(models, recipe_design(wide, features, key), key, "prediction")


def recipe_name(feature: str) -> str:
    """The recipe's name of a design column; text codes enter the design as numbers under names of their own."""
    return LAST.format(feature.removeprefix("fe_code_")) if feature.startswith("fe_code_") else feature


def fold_model_gains(spark: SparkSession, data_dir: str, preset: learners.BoostedPreset | None = None, out_dir: str | None = None) -> DataFrame:
    """Total split gain of every recipe feature in each of the five fold models, their mean, and the number of splits.

    The run folder keeps ``feature_importance``, the features by descending mean gain.
    """
    from panelforge.sources.files import write_csv
    run = out_dir or new_run_dir(spark, "fold_model_gains")
    table = _fold_training_rows(spark, data_dir, run)
    feats = learners.numeric_features(table)
    models, _ = _fit_folds(table, feats, preset, run)
    names = [recipe_name(f) for f in feats]
    folds = range(len(models))
    gains = reduce(DataFrame.unionByName, [
        learners.split_totals(spark, f"{run}/folds/{i}/model", names).withColumn("fold", F.lit(i)) for i in folds])
    out = gains.groupBy("feature").agg(
        (F.sum("importance") / len(models)).alias("importance"),
        *[F.sum(F.when(F.col("fold") == i, F.col("importance")).otherwise(0.0)).alias(f"gain_fold_{i}") for i in folds],
        F.sum("splits").alias("split_count"))
    out = _persist(out, f"{run}/gains")
    write_csv(out.select("feature", "importance").orderBy(F.desc("importance"), "feature"), f"{run}/feature_importance")
    return out


def boosting_round_scores(spark: SparkSession, data_dir: str, preset: learners.BoostedPreset | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Rank score of each fold model after every boosting round, on its held-out fold and on the rows it was trained on.

    The scores are kept with each fold model, as ``round_scores``.
    """
    run = out_dir or new_run_dir(spark, "boosting_round_scores")
    table = _fold_training_rows(spark, data_dir, run)
    models, _ = _fit_folds(table, learners.numeric_features(table), preset, run)
    data = spark.read.parquet(f"{run}/design")

    def scored(i: int) -> DataFrame:
        path = f"{run}/folds/{i}"
        held_out, trained = (learners.round_scores(models[i], f"{path}/model", data.where(rows), KEY, "target").select(
            "round", F.col("rank_score").alias(name)) for rows, name in
            ((F.col("fold") == i, "eval_score"), (F.col("fold") != i, "train_score")))
        every = spark.range(1, models[i].getNumTrees + 1).select(F.col("id").cast("int").alias("round"))
        both = every.join(held_out, "round", "left").join(trained, "round", "left")
        best = both.where("eval_score is not null").agg(F.max_by("round", F.struct("eval_score", -F.col("round")))).first()[0]
        out = both.select(F.lit(i).alias("fold"), "round", "eval_score", "train_score", (F.col("round") == F.lit(best or 0)).alias("is_best"))
        return _persist(out, f"{path}/round_scores")

    with ThreadPoolExecutor(len(models)) as pool:
        return reduce(DataFrame.unionByName, pool.map(scored, range(len(models))))


def train_default_model(spark: SparkSession, data_dir: str, preset: learners.BoostedPreset | None = None) -> DataFrame:
    """End-to-end training: features, selection, five folds; out-of-fold default scores."""
    run = new_run_dir(spark, "train_default_model")
    _, _, models, oof, feats = _train(spark, data_dir, run, preset)
    write_reports(spark, run, models, feats, oof)
    return oof.select(KEY, F.col("score").alias("target"))


def test_table(spark: SparkSession, data_dir: str, stages: TrainingStages, run: str) -> DataFrame:
    """The features of all test customers by stages fitted on training customers, written to ``run``."""
    wide = recipe_wide(_statements(spark, data_dir, "test"))
    return _persist(stages.transform(wide), f"{run}/test_features")


def score_customers(models, features, table: DataFrame) -> DataFrame:
    """Mean probability of the fold models for each customer of a feature table, as ``prediction``."""
    return learners.fold_average(models, _design(table, features), KEY, "prediction")


def _predict(spark, data_dir, run, stages, models, feats):
    return score_customers(models, feats, test_table(spark, data_dir, stages, run))


def predict_submission(spark: SparkSession, data_dir: str, preset: learners.BoostedPreset | None = None) -> DataFrame:
    """Fold-averaged default probability of every test customer, written as the submission."""
    from panelforge.sources.files import write_csv
    run = new_run_dir(spark, "predict_submission")
    _, stages, models, oof, feats = _train(spark, data_dir, run, preset)
    sub = _persist(_predict(spark, data_dir, run, stages, models, feats), f"{run}/submission_rows")
    write_csv(sub.orderBy(KEY), f"{run}/submission")
    return sub


def fold_average_scores(spark: SparkSession, data_dir: str, preset: learners.BoostedPreset | None = None) -> DataFrame:
    """Mean of the five fold models' probabilities for each test customer."""
    run = new_run_dir(spark, "fold_average_scores")
    table = _fold_training_rows(spark, data_dir, run)
    feats = learners.numeric_features(table)
    models, _ = _fit_folds(table, feats, preset, run)
    test = _persist(_text_as_codes(recipe_wide(_statements(spark, data_dir, "test"))), f"{run}/test_features")
    return learners.fold_average(models, _design(test, feats), KEY, "prediction")


def train_and_predict_run(spark: SparkSession, data_dir: str, debug: bool = False, out_dir: str | None = None,
                          preset: learners.BoostedPreset | None = None) -> DataFrame:
    """The whole training entry point in a fresh run folder; returns the submission rows.

    A run never reuses a folder: it starts in a new one, and only a finished
    run writes its ``completed`` marker, so readers of the latest complete
    run never see the outputs of a stopped one.
    """
    from panelforge.sources.files import write_csv
    run = out_dir or new_run_dir(spark, "train_and_predict_run")
    _, stages, models, oof, feats = _train(spark, data_dir, run, preset)
    write_reports(spark, run, models, feats, oof)
    if debug:
        sub = spark.createDataFrame([], "customer_ID string, prediction double")
    else:
        sub = _persist(_predict(spark, data_dir, run, stages, models, feats), f"{run}/submission_rows")
        write_csv(sub.orderBy(KEY), f"{run}/submission")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("errorifexists").text(f"{run}/completed")
    return sub


def loss_change_importance(spark: SparkSession, data_dir: str, preset: learners.BoostedPreset | None = None) -> DataFrame:
    """Increase of log loss over all labelled customers when each feature is set to missing, largest first.

    Only features that the fitted trees split on are scored again; taking away any other changes nothing.
    """
    run = new_run_dir(spark, "loss_change_importance")
    table = _fold_training_rows(spark, data_dir, run)
    feats = learners.numeric_features(table)
    data = _persist(_design(table, feats, extra=["target", "fold"]), f"{run}/design")
    model = _fit_boosted(data, preset, run)
    losses = {r["index"]: r["loss"] for r in learners.losses_without(model, f"{run}/model", data, "target").collect()}
    out = spark.createDataFrame([(f, losses[i] - losses[-1] if i in losses else 0.0) for i, f in enumerate(feats)],
                                "feature string, importance double")
    return _persist(out, f"{run}/importance").orderBy(F.desc("importance"), "feature")


def pluggable_learner_cv(spark: SparkSession, data_dir: str, make_estimator=None, criterion=None) -> DataFrame:
    """Cross-validate any learner and scoring function; per-fold and pooled scores.

    ``make_estimator(train_df)`` returns a ``pyspark.ml`` estimator with a
    probability output (logistic regression by default); ``criterion(df)``
    scores a table of ``(customer_ID, target, score)`` (the rank score by
    default).  Returns ``(fold, score)`` rows, fold NULL for the pooled rows.
    """
    run = new_run_dir(spark, "pluggable_learner_cv")
    table = _fold_training_rows(spark, data_dir, run)
    feats = learners.numeric_features(table)
    scaler = emb.StandardizeImpute(feats, fill="zero").fit(table)
    data = learners.assemble(scaler.transform(table, keep=[KEY, "target", "fold"]), feats,
                             keep=[KEY, "target", "fold"])
    make_estimator = make_estimator or (lambda train: LogisticRegression(
        featuresCol="features", labelCol="target", regParam=0.1, elasticNetParam=0.0, maxIter=50))
    criterion = criterion or (lambda df: metrics.rank_score_value(df, "score", "target", KEY))
    _, oof = learners.cross_validate(data, KEY, "target", "fold", 5,
                                     lambda train, valid, fold: make_estimator(train).fit(train))
    oof = _persist(oof, f"{run}/oof")
    rows = [(i, criterion(oof.where(F.col("fold") == i))) for i in range(5)]
    rows.append((None, criterion(oof)))
    return spark.createDataFrame(rows, "fold int, score double")



# --- reference SQL (DuckDB) ------------------------------------------------

FREQUENCY_ENCODE_SQL = """
WITH tot AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM train_statements),
f63 AS (SELECT D_63 AS v, count(*) / any_value(tot.n) AS f FROM train_statements, tot
        WHERE D_63 IS NOT NULL GROUP BY D_63),
f64 AS (SELECT D_64 AS v, count(*) / any_value(tot.n) AS f FROM train_statements, tot
        WHERE D_64 IS NOT NULL GROUP BY D_64)
SELECT t.customer_ID, t.S_2, f63.f AS fe_freq_enc_D_63, f64.f AS fe_freq_enc_D_64
FROM test_statements t LEFT JOIN f63 ON t.D_63 = f63.v LEFT JOIN f64 ON t.D_64 = f64.v
"""
