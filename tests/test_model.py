"""Fitted models against independent computations; threshold-free metrics against brute force."""

import numpy as np
import pytest

from centinela.operators import model
from centinela.schemas import COVARIATES


def newton_logit(X, y, iters=50):
    X = np.column_stack([np.ones(len(X)), X])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        W = p * (1 - p)
        H = X.T @ (X * W[:, None])
        b = b + np.linalg.solve(H, X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ b))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    return b, np.sqrt(np.diag(cov))


def test_closed_form_logit(spark):
    rows = [(0.0, 1), (0.0, 0), (0.0, 0), (0.0, 0), (1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)]
    df = spark.createDataFrame(rows, "x double, y int")
    m = model.fit_logistic(df, ["x"], "y")
    assert abs(m.intercept - -1.098612) < 1e-5 and abs(m.coefficients[0] - 2.197225) < 1e-5
    scored = model.score(df, dict(model.coefficient_rows(m, ["x"])), ["x"])
    assert abs(model.roc_auc(scored, "y").first()["auc"] - 0.75) < 1e-9


def test_grid_fit_matches_newton(spark, data_dir):
    grid = spark.read.parquet(f"{data_dir}/sf0.01/grid_cells.parquet")
    m = model.fit_logistic(grid, COVARIATES)
    pdf = grid.where("dengue_SA IS NOT NULL").select(*[model.zero_filled(c).alias(c) for c in COVARIATES],
                                                     "dengue_SA").toPandas()
    b, se = newton_logit(pdf[COVARIATES].to_numpy(float), pdf["dengue_SA"].to_numpy(float))
    ours = np.array([m.intercept, *m.coefficients.toArray()])
    assert np.allclose(ours, b, rtol=1e-4, atol=1e-6)
    summary = {r["term"]: r for r in model.model_summary(spark, m, COVARIATES).collect()}
    assert abs(summary["intercept"]["std_error"] - se[0]) < 1e-4 * max(1, se[0])
    r = summary["dengue_TS"]
    assert abs(r["z"] - r["coefficient"] / r["std_error"]) < 1e-9 and 0 <= r["p_value"] <= 1


def test_separable_labels_report_non_convergence(spark):
    df = spark.createDataFrame([(float(i), int(i > 4)) for i in range(10)], "x double, y int")
    with pytest.raises(model.ConvergenceError):
        model.fit_logistic(df, ["x"], "y", max_iter=25)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_auc_and_roc_against_brute_force(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(400), 2).tolist()  # rounded so ties occur
    labels = [int(rng.random() < s) for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "p double, y int")
    assert abs(model.roc_auc(df, "y").first()["auc"] - brute_auc(scores, labels)) < 1e-12
    roc = {r["threshold"]: (r["fpr"], r["tpr"]) for r in model.roc_curve(df, "y").collect()}
    n1, n0 = sum(labels), len(labels) - sum(labels)
    for t in set(scores):
        fpr = sum(1 for s, y in zip(scores, labels) if y == 0 and s >= t) / n0
        tpr = sum(1 for s, y in zip(scores, labels) if y == 1 and s >= t) / n1
        assert roc[t] == pytest.approx((fpr, tpr))
    binned = model.roc_auc_binned(df, "y", bins=50).first()["auc"]
    assert abs(binned - brute_auc(scores, labels)) <= 0.01


def test_auc_null_when_a_class_is_empty(spark):
    df = spark.createDataFrame([(0.3, 1), (0.6, 1)], "p double, y int")
    assert model.roc_auc(df, "y").first()["auc"] is None


def test_folds_keep_class_ratio(spark, data_dir):
    grid = spark.read.parquet(f"{data_dir}/sf0.01/grid_cells.parquet")
    counts = model.stratified_folds(grid).groupBy("dengue_SA", "fold").count().collect()
    for label in (0, 1):
        c = [r["count"] for r in counts if r["dengue_SA"] == label]
        assert len(c) == 5 and max(c) - min(c) <= 1


def test_split_is_partition_independent(spark, data_dir):
    grid = spark.read.parquet(f"{data_dir}/sf0.01/grid_cells.parquet")
    a = {r["FID"]: r["is_test"] for r in model.train_test_split(grid).collect()}
    b = {r["FID"]: r["is_test"] for r in model.train_test_split(grid.repartition(7)).collect()}
    assert a == b and 0.1 < sum(a.values()) / len(a) < 0.3


def test_stored_trend_surface_binds_terms_by_name(spark, tmp_path):
    from centinela.plans.risk import trend_surface_favourability

    terms = {"intercept": 1.0, "xcoord": 0.5, "ycoord": -1.0, "xcoord^2": 0.25, "xcoord*ycoord": 2.0, "ycoord^2": -0.5}
    cells = [(1, 2.0, 3.0, 1), (2, None, 1.0, 0), (3, 0.0, 0.0, None)]
    spark.createDataFrame([(i, x, y, 0.0, s) for i, x, y, s in cells],
                          "FID int, xcoord double, ycoord double, Alt_mean double, dengue_SA int").write.parquet(f"{tmp_path}/grid_cells.parquet")
    rows = spark.createDataFrame([("r1", "trend_surface", t, c) for t, c in terms.items()],
                                 "run_id string, model string, term string, coefficient double")
    rows.selectExpr("*", "timestamp'2024-01-01' AS trained_at").write.parquet(f"{tmp_path}/model_terms.parquet")
    out = {r.FID: r for r in trend_surface_favourability(spark, str(tmp_path)).collect()}
    logit = 1 + 0.5 * 2 - 3 + 0.25 * 4 + 2 * 6 - 0.5 * 9
    p = 1 / (1 + np.exp(-logit))
    assert out[1].logit == pytest.approx(logit) and out[1].favourability == pytest.approx(2 * p / (2 * p + 1 - p))
    assert out[2].logit is None and out[2].p is None and out[2].favourability is None and out[3].logit == 1.0


def test_a_model_without_a_term_is_an_error(spark):
    from centinela.operators import model

    with pytest.raises(ValueError, match="ycoord"):
        model.logit({"intercept": 0.0, "xcoord": 1.0}, ["xcoord", "ycoord"])


def test_altitude_model_does_not_depend_on_the_unit_of_altitude(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from centinela.operators import model
    from centinela.plans import risk

    grid = spark.read.parquet(f"{data_dir}/sf0.001/grid_cells.parquet")
    metres = {r.FID: r for r in risk.altitude_model(grid, f"{scratch}/metres").collect()}
    other = {r.FID: r for r in risk.altitude_model(grid.withColumn("Alt_mean", F.col("Alt_mean") * 3.28 + 5000), f"{scratch}/feet").collect()}
    assert len(metres) == grid.count()
    for fid, row in metres.items():
        assert (row.p is None) == (other[fid].p is None) == (row.clase is None)
        assert row.p is None or abs(row.p - other[fid].p) < 1e-6 and row.clase == int(row.p >= 0.5)
    # The stored coefficients of the plain terms give the same probabilities.
    terms = {r.term: r.coefficient for r in spark.read.parquet(f"{scratch}/metres/model_terms").collect()}
    assert len(terms) == 10
    plain = model.trend_surface_terms(grid).dropna().withColumn("logit", model.logit(terms, model.SURFACE_TERMS)).withColumn(
        "p", 1 / (1 + F.exp(-F.col("logit")))).collect()
    assert plain and all(abs(r.p - metres[r.FID].p) < 1e-6 for r in plain)
    measured = spark.read.parquet(f"{scratch}/metres/metrics").first()
    assert measured.n == measured.tp + measured.fp + measured.tn + measured.fn > 0
    apart = grid.withColumn("dengue_SA", (F.col("xcoord") > -56).cast("int"))
    with pytest.raises(model.ConvergenceError):
        risk.altitude_model(apart, f"{scratch}/apart")
