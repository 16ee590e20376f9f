"""Jobs on the surveillance grid: presence update, risk model fit and evaluation, risk map."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from centinela.operators import model as mdl
from centinela.operators import localities, spatial
from centinela.plans.duck import uniform
from centinela.schemas import COVARIATES
from centinela.session import fresh_path
from centinela.sources.tables import load, write_snapshot

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
CV_THRESHOLD = 0.2
HALF_WIDTH = 0.25
LABEL = "dengue_SA"


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "grid_cells")


def trend_surface_terms(spark: SparkSession, root: str) -> DataFrame:
    return mdl.trend_surface_terms(_grid(spark, root), altitude=True)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return mdl.train_test_split(_grid(spark, root), SEED, TEST_SHARE).select("FID", "u", "is_test")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return mdl.stratified_folds(_grid(spark, root), LABEL, FOLDS, SEED).select("FID", LABEL, "fold")


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    model = mdl.fit_logistic(_grid(spark, root), COVARIATES, LABEL)
    return mdl.coefficients_frame(spark, model, COVARIATES)


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    model = mdl.fit_logistic(_grid(spark, root), COVARIATES, LABEL)
    return mdl.model_summary(spark, model, COVARIATES)


def _stored_coefficients(spark: SparkSession, root: str) -> dict[str, float]:
    return mdl.coefficients_map(mdl.latest_run(load(spark, root, "model_terms")))


def scored_cells(spark: SparkSession, root: str, missing_rule: str = "zero_feature") -> DataFrame:
    return mdl.score(_grid(spark, root), _stored_coefficients(spark, root), COVARIATES, missing_rule)


def score_cells(spark: SparkSession, root: str) -> DataFrame:
    return scored_cells(spark, root).select("FID", "logit", "p", "clase")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return mdl.class_balance(_grid(spark, root), LABEL).select("rows", "n1", "n0", "n_unlabelled")


def _favourability(spark: SparkSession, root: str) -> DataFrame:
    grid = _grid(spark, root)
    balance = mdl.class_balance(grid, LABEL).first()
    return mdl.favourability(scored_cells(spark, root), balance["n1"], balance["n0"])


def favourability(spark: SparkSession, root: str) -> DataFrame:
    return _favourability(spark, root).select("FID", "p", "favourability")


def trend_surface_favourability(spark: SparkSession, root: str) -> DataFrame:
    """Favourability of every cell by the stored trend-surface model, which needs only coordinates.

    A cell without coordinates keeps its row with NULL scores and still counts
    in the prevalence.
    """
    grid = _grid(spark, root)
    coefs = mdl.coefficients_map(mdl.latest_run(load(spark, root, "model_terms"), "trend_surface"))
    terms = mdl.trend_surface_terms(grid, altitude=False)
    scored = terms.withColumn("logit", F.when(
        F.col("xcoord").isNotNull() & F.col("ycoord").isNotNull(), mdl.logit(coefs, mdl.TREND_TERMS)))
    balance = mdl.class_balance(grid, LABEL).first()
    scored = scored.withColumn("p", 1 / (1 + F.exp(-F.col("logit"))))
    return mdl.favourability(scored, balance["n1"], balance["n0"]).select("FID", "logit", "p", "favourability")


def risk_classes(spark: SparkSession, root: str) -> DataFrame:
    return mdl.risk_classes(_favourability(spark, root)).select("FID", "v", "clase_riesgo")


def risk_by_locality(spark: SparkSession, root: str) -> DataFrame:
    """Registered addresses of each locality in high, medium and low risk cells, to plan visits."""
    risk = mdl.risk_classes(_favourability(spark, root)).select("FID", "geometry", "clase_riesgo")
    return localities.risk_by_locality(load(spark, root, "addresses"), risk)


def risk_map_features(spark: SparkSession, root: str) -> DataFrame:
    """One GeoJSON feature per cell; the layer is also written as GeoJSON files.

    Every file is one complete FeatureCollection with the cells of a fixed block
    of IDs, so no task assembles a document that grows with the layer.
    """
    features = spatial.map_features(_grid(spark, root), mdl.risk_classes(_favourability(spark, root)))
    spatial.feature_collections(features).write.option("maxRecordsPerFile", 1).text(fresh_path(spark, "risk_map"))
    return features


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return mdl.confusion_matrix(scored_cells(spark, root), LABEL)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mdl.classification_metrics(scored_cells(spark, root), LABEL)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return mdl.roc_curve(scored_cells(spark, root), LABEL)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return mdl.roc_auc(scored_cells(spark, root), LABEL)


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    return mdl.roc_auc_binned(scored_cells(spark, root), LABEL)


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validation of the trend-surface logit (class 1 when p >= 0.2); plus the mean row."""
    grid = _grid(spark, root)
    folds = mdl.stratified_folds(grid, LABEL, FOLDS, SEED).select("FID", LABEL, "fold")
    terms = mdl.trend_surface_terms(grid, altitude=False)
    cells = folds.join(terms, "FID").where(F.col("xcoord").isNotNull() & F.col("ycoord").isNotNull()).persist()

    def fold_metrics(f: int) -> DataFrame:
        model = mdl.fit_logistic(cells.where(F.col("fold") != f), mdl.TREND_TERMS, LABEL)
        coefs = dict(mdl.coefficient_rows(model, mdl.TREND_TERMS))
        scored = mdl.score(cells.where(F.col("fold") == f), coefs, mdl.TREND_TERMS,
                           threshold=CV_THRESHOLD, inclusive=True)
        return mdl.with_metrics(mdl.confusion_counts(scored, LABEL, by=["fold"]))

    try:
        # The k fits are independent Spark jobs; submitting them together keeps the cluster busy.
        with ThreadPoolExecutor(max_workers=FOLDS) as pool:
            per_fold = list(pool.map(fold_metrics, range(FOLDS)))
        table = per_fold[0]
        for df in per_fold[1:]:
            table = table.unionByName(df)
        table = table.select(F.col("fold").cast("int").alias("fold"), "tp", "fp", "tn", "fn",
                             "accuracy", "precision", "recall", "f1")
        path = write_snapshot(table, fresh_path(spark, "cross_validation"))
    finally:
        cells.unpersist()
    written = spark.read.parquet(path)
    mean = written.agg(*[F.avg(c).alias(c) for c in ("accuracy", "precision", "recall", "f1")]).select(
        F.lit(None).cast("int").alias("fold"), *[F.lit(None).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")],
        "accuracy", "precision", "recall", "f1")
    return written.unionByName(mean)


def train_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Split 80/20, fit the covariate logit on training cells, store rows, coefficients and test metrics."""
    grid = mdl.train_test_split(_grid(spark, root).where(F.col(LABEL).isNotNull()), SEED, TEST_SHARE)
    train, test = grid.where(~F.col("is_test")), grid.where(F.col("is_test"))
    model = mdl.fit_logistic(train, COVARIATES, LABEL)
    run_id = f"run-{uuid.uuid4().hex[:8]}"
    trained_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    base = fresh_path(spark, "risk_model")
    stamp = F.lit(trained_at).cast("timestamp_ntz")
    train.withColumn("run_id", F.lit(run_id)).withColumn("trained_at", stamp).write.parquet(f"{base}/training_rows")
    coefs = mdl.coefficient_rows(model, COVARIATES)
    spark.createDataFrame(coefs, "term string, coefficient double").select(
        F.lit(run_id).alias("run_id"), F.lit("covariates").alias("model"), "term", "coefficient",
        stamp.alias("trained_at")).write.parquet(f"{base}/model_terms")
    scored = mdl.score(test, dict(coefs), COVARIATES)
    metrics = mdl.classification_metrics(scored, LABEL).join(mdl.roc_auc(scored, LABEL), how="inner")
    long = metrics.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("accuracy", "precision", "recall", "f1", "auc")])).alias("m")).select("m.*")
    long.select(F.lit(run_id).alias("run_id"), "metric", "value").write.parquet(f"{base}/metrics")
    stored = spark.read.parquet(f"{base}/metrics")
    terms = spark.read.parquet(f"{base}/model_terms").select(
        "term", "coefficient", F.lit(None).cast("string").alias("metric"), F.lit(None).cast("double").alias("value"))
    return terms.unionByName(stored.select(F.lit(None).cast("string").alias("term"),
                                           F.lit(None).cast("double").alias("coefficient"), "metric", "value"))


def altitude_model(grid: DataFrame, base: str) -> DataFrame:
    """Fit presence on second-degree terms of position and altitude; (FID, is_test, p, clase, favourability) of every cell.

    The ten coefficients are stored under `base`/model_terms, the measures of the
    labelled test cells under `base`/metrics. A fit that does not converge raises
    ConvergenceError and stores nothing. Cells without position or altitude have no score.
    """
    spark = grid.sparkSession
    split = mdl.train_test_split(grid, SEED, TEST_SHARE)
    complete = ~reduce(Column.__or__, (mdl.missing(F.col(c)) for c in mdl.SURFACE))
    training = split.where(~F.col("is_test") & F.col(LABEL).isNotNull() & complete)
    scales = mdl.scaling(training)
    surface = lambda cells: mdl.trend_surface_terms(mdl.scaled(cells, scales)).join(
        cells.select("FID", LABEL, "is_test", complete.alias("complete")), "FID")
    coefs = dict(mdl.coefficient_rows(mdl.fit_logistic(surface(training), mdl.SURFACE_TERMS, LABEL), mdl.SURFACE_TERMS))
    scored = mdl.score(surface(split), coefs, mdl.SURFACE_TERMS, inclusive=True)
    scored = scored.withColumns({c: F.when(F.col("complete"), F.col(c)) for c in ("p", "clase")})

    run_id, now = f"run-{uuid.uuid4().hex[:8]}", dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    spark.createDataFrame(list(mdl.unscaled_coefficients(coefs, scales).items()), "term string, coefficient double").select(
        F.lit(run_id).alias("run_id"), F.lit("altitude_surface").alias("model"), "term", "coefficient",
        F.lit(now).cast("timestamp_ntz").alias("trained_at")).write.parquet(f"{base}/model_terms")
    tested = scored.where(F.col("is_test") & F.col("complete"))
    mdl.with_metrics(mdl.confusion_counts(tested, LABEL)).withColumn("run_id", F.lit(run_id)).write.parquet(f"{base}/metrics")
    balance = mdl.class_balance(grid, LABEL).first()
    return mdl.favourability(scored, balance["n1"], balance["n0"]).select("FID", "is_test", "p", "clase", "favourability")


def altitude_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Model job with altitude: fitted, tested and mapped as favourability for every cell."""
    return altitude_model(_grid(spark, root), fresh_path(spark, "altitude_model"))


def update_presence(spark: SparkSession, root: str) -> DataFrame:
    """Presence labels refreshed from confirmed dengue cases; the updated grid is written for the model job."""
    updated = spatial.update_presence(_grid(spark, root), load(spark, root, "case_store"), HALF_WIDTH)
    path = write_snapshot(updated, fresh_path(spark, "grid_presence"))
    return spark.read.parquet(path).select("FID", f"{LABEL}_before", LABEL, "newly_marked")


def cells_with_confirmed_points(spark: SparkSession, root: str) -> DataFrame:
    points = spatial.located_points(load(spark, root, "case_store"))
    return spatial.cells_with_points(_grid(spark, root), points, HALF_WIDTH, ["evento"]).select(
        "FID", "evento", "n_points")


def reevaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Stored model against refreshed labels over all labelled cells (a missing feature makes p = 0.5)."""
    refreshed = spatial.update_presence(_grid(spark, root), load(spark, root, "case_store"), HALF_WIDTH)
    scored = mdl.score(refreshed, _stored_coefficients(spark, root), COVARIATES, missing_rule="zero_logit")
    metrics = mdl.classification_metrics(scored, LABEL)
    return metrics.join(mdl.roc_auc(scored, LABEL), how="inner").select(
        "n", "accuracy", "precision", "recall", "f1", "auc")


def layer_centre(spark: SparkSession, root: str) -> DataFrame:
    return spatial.layer_centre(_grid(spark, root))


def reproject_cells(spark: SparkSession, root: str) -> DataFrame:
    return spatial.reproject_cells(_grid(spark, root))


def _clean(c: str) -> str:
    return f"CASE WHEN (lower(CAST({c} AS VARCHAR)) = 'nan') THEN NULL ELSE {c} END"


TREND_SURFACE_TERMS_SQL = f"""WITH g AS (SELECT FID, {_clean('xcoord')} AS x, {_clean('ycoord')} AS y,
                                {_clean('Alt_mean')} AS z FROM grid_cells)
SELECT FID, x AS xcoord, y AS ycoord, x * x AS xcoord_2, x * y AS xcoord_ycoord, y * y AS ycoord_2,
       z AS Alt_mean, x * z AS xcoord_Alt_mean, y * z AS ycoord_Alt_mean, z * z AS Alt_mean_2 FROM g"""

TRAIN_TEST_SPLIT_SQL = f"""SELECT FID, {uniform(SEED, 'FID')} AS u, {uniform(SEED, 'FID')} < {TEST_SHARE} AS is_test
FROM grid_cells"""

STRATIFIED_FOLDS_SQL = f"""SELECT FID, dengue_SA,
       CAST((row_number() OVER (PARTITION BY dengue_SA ORDER BY {uniform(SEED, 'FID')}, FID) - 1) % {FOLDS} AS INTEGER)
       AS fold FROM grid_cells WHERE dengue_SA IS NOT NULL"""

CLASS_BALANCE_SQL = """SELECT count(*) AS rows, count(*) FILTER (WHERE dengue_SA = 1) AS n1,
       count(*) - count(*) FILTER (WHERE dengue_SA = 1) AS n0,
       count(*) FILTER (WHERE dengue_SA IS NULL) AS n_unlabelled FROM grid_cells"""


def _feature(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR (lower(CAST({c} AS VARCHAR)) = 'nan') THEN 0.0 ELSE {c} END)"


def _coef(term: str) -> str:
    return f"coalesce((SELECT coefficient FROM lt WHERE term = '{term}'), 0.0)"


def _scores_sql(labels: str = "grid_cells", zero_logit: bool = False) -> str:
    total = " + ".join([_coef("intercept")] + [f"{_coef(c)} * {_feature(c)}" for c in COVARIATES])
    if zero_logit:
        any_missing = " OR ".join(f"{c} IS NULL OR (lower(CAST({c} AS VARCHAR)) = 'nan')" for c in COVARIATES)
        total = f"CASE WHEN {any_missing} THEN 0.0 ELSE {total} END"
    return f"""lt AS (SELECT DISTINCT run_id, term, coefficient FROM model_terms WHERE model = 'covariates'
                  AND trained_at = (SELECT max(trained_at) FROM model_terms WHERE model = 'covariates')),
    sc AS (SELECT FID, dengue_SA, {total} AS logit FROM {labels}),
    s AS (SELECT FID, dengue_SA, logit, 1.0 / (1.0 + exp(-logit)) AS p,
                 CAST(1.0 / (1.0 + exp(-logit)) > 0.5 AS INTEGER) AS clase FROM sc)"""


_METRICS = """tp AS (SELECT count(*) FILTER (WHERE dengue_SA = 1 AND clase = 1) AS tp,
                   count(*) FILTER (WHERE dengue_SA = 0 AND clase = 1) AS fp,
                   count(*) FILTER (WHERE dengue_SA = 0 AND clase = 0) AS tn,
                   count(*) FILTER (WHERE dengue_SA = 1 AND clase = 0) AS fn FROM s WHERE dengue_SA IS NOT NULL),
    mt AS (SELECT tp + fp + tn + fn AS n,
                  CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy,
                  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM tp),
    mf AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END
                  AS f1 FROM mt),
    sc_counts AS (SELECT p, count(*) FILTER (WHERE dengue_SA = 1) AS pos, count(*) FILTER (WHERE dengue_SA = 0) AS neg
                  FROM s WHERE dengue_SA IS NOT NULL GROUP BY p),
    auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
                        sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
            FROM (SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                         AS below FROM sc_counts))"""

SCORE_CELLS_SQL = f"WITH {_scores_sql()} SELECT FID, logit, p, clase FROM s"

FAVOURABILITY_SQL = f"""WITH {_scores_sql()},
    b AS (SELECT count(*) FILTER (WHERE dengue_SA = 1) AS n1, count(*) - count(*) FILTER (WHERE dengue_SA = 1) AS n0
          FROM grid_cells)
SELECT FID, p, CASE WHEN n0 > 0 AND n1 > 0 THEN p * n0 / (p * n0 + (1 - p) * n1) END AS favourability FROM s, b"""

RISK_CLASSES_SQL = f"""WITH f AS ({FAVOURABILITY_SQL}),
    v AS (SELECT FID, least(greatest({_feature('favourability')}, 0.0), 1.0) AS v FROM f)
SELECT FID, v, CASE WHEN v <= 0.2 THEN 'low' WHEN v <= 0.8 THEN 'medium' ELSE 'high' END AS clase_riesgo FROM v"""

CONFUSION_MATRIX_SQL = f"""WITH {_scores_sql()},
    pairs AS (SELECT a.l AS label, b.p AS prediction FROM (SELECT unnest([0, 1]) AS l) a, (SELECT unnest([0, 1]) AS p) b)
SELECT label, prediction, count(s.FID) AS n FROM pairs
LEFT JOIN s ON s.dengue_SA = pairs.label AND s.clase = pairs.prediction GROUP BY ALL"""

CLASSIFICATION_METRICS_SQL = f"WITH {_scores_sql()}, {_METRICS} SELECT n, accuracy, precision, recall, f1 FROM mf"

ROC_CURVE_SQL = f"""WITH {_scores_sql()}, {_METRICS},
    t AS (SELECT sum(pos) AS n1, sum(neg) AS n0 FROM sc_counts)
SELECT p AS threshold,
       CASE WHEN n0 > 0 THEN sum(neg) OVER (ORDER BY p DESC) / n0 END AS fpr,
       CASE WHEN n1 > 0 THEN sum(pos) OVER (ORDER BY p DESC) / n1 END AS tpr
FROM sc_counts, t"""

ROC_AUC_SQL = f"WITH {_scores_sql()}, {_METRICS} SELECT auc FROM auc"

_PRESENCE = f"""hits AS (SELECT DISTINCT g.FID FROM grid_cells g JOIN case_store c
                  ON c.evento = 'Dengue' AND c.estado = 'confirmado' AND c.latitud IS NOT NULL
                 AND c.longitud IS NOT NULL AND NOT (lower(CAST(c.latitud AS VARCHAR)) = 'nan') AND NOT (lower(CAST(c.longitud AS VARCHAR)) = 'nan')
                 AND abs(c.longitud - g.xcoord) <= {HALF_WIDTH} AND abs(c.latitud - g.ycoord) <= {HALF_WIDTH}),
    upd AS (SELECT g.*, g.dengue_SA AS before, h.FID IS NOT NULL AS hit FROM grid_cells g LEFT JOIN hits h USING (FID)),
    refreshed AS (SELECT * REPLACE (CASE WHEN hit AND before IN (0, 1) THEN 1 ELSE before END AS dengue_SA) FROM upd)"""

UPDATE_PRESENCE_SQL = f"""WITH {_PRESENCE}
SELECT FID, before AS dengue_SA_before, dengue_SA, hit AND coalesce(before = 0, false) AS newly_marked FROM refreshed"""

CELLS_WITH_CONFIRMED_POINTS_SQL = f"""SELECT g.FID, c.evento, count(*) AS n_points FROM grid_cells g JOIN case_store c
  ON c.estado = 'confirmado' AND c.latitud IS NOT NULL AND c.longitud IS NOT NULL
 AND NOT (lower(CAST(c.latitud AS VARCHAR)) = 'nan') AND NOT (lower(CAST(c.longitud AS VARCHAR)) = 'nan')
 AND abs(c.longitud - g.xcoord) <= {HALF_WIDTH} AND abs(c.latitud - g.ycoord) <= {HALF_WIDTH}
GROUP BY ALL"""

REEVALUATE_MODEL_SQL = f"""WITH {_PRESENCE}, {_scores_sql('refreshed', zero_logit=True)}, {_METRICS}
SELECT n, accuracy, precision, recall, f1, auc FROM mf, auc"""

LAYER_CENTRE_SQL = """WITH r AS (SELECT FID, geometry[1] AS ring FROM grid_cells),
    v AS (SELECT FID, generate_subscripts(ring, 1) AS i, unnest(ring) AS p FROM r),
    e AS (SELECT a.FID, a.p[1] AS x0, a.p[2] AS y0, b.p[1] AS x1, b.p[2] AS y1
          FROM v a JOIN v b ON a.FID = b.FID AND b.i = a.i + 1),
    c AS (SELECT FID, sum(x0 * y1 - x1 * y0) AS a2, sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS sx,
                 sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS sy FROM e GROUP BY FID)
SELECT avg(sx / (3 * a2)) AS cx, avg(sy / (3 * a2)) AS cy, (SELECT count(*) FROM grid_cells) AS n_cells FROM c"""

REPROJECT_CELLS_SQL = """SELECT FID, list_transform(geometry, lambda ring: list_transform(ring, lambda p:
    [6378137.0 * p[1] * pi() / 180.0, 6378137.0 * ln(tan(pi() / 4.0 + p[2] * pi() / 360.0))])) AS geometry_3857
FROM grid_cells"""
