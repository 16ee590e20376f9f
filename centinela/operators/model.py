"""Risk model on the surveillance grid: features, logistic fit, scoring and evaluation.

The fit uses MLlib's GeneralizedLinearRegression (binomial family, logit
link, no penalty), whose IRLS steps aggregate the normal equations across
partitions, so the cell table is never brought to the driver. Only the
fitted coefficients (one number per term) are. Coefficients are bound to
features by term name, never by position. Threshold-free metrics (ROC,
AUC) aggregate one row per distinct score and take running sums in score
buckets, so no window spans the whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, functions as F

from centinela.functions.hashing import seeded_uniform
from centinela.operators.ranking import bucketed_running_sum, rank_in_buckets

INTERCEPT = "intercept"
Z_975 = 1.959964
SCORE_BUCKETS = 65536

# Stored trend-surface term names and the column names they stand for.
TREND_TERM_ALIASES = {"xcoord^2": "xcoord_2", "xcoord*ycoord": "xcoord_ycoord", "ycoord^2": "ycoord_2"}
TREND_TERMS = ["xcoord", "ycoord", "xcoord_2", "xcoord_ycoord", "ycoord_2"]
ALTITUDE_TERMS = ["Alt_mean", "xcoord_Alt_mean", "ycoord_Alt_mean", "Alt_mean_2"]


class ConvergenceError(RuntimeError):
    """The likelihood maximisation did not converge (for example, separable classes)."""


def missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def zero_filled(c: str) -> Column:
    """Feature value with NULL and NaN as 0."""
    return F.when(missing(F.col(c)), F.lit(0.0)).otherwise(F.col(c).cast("double"))


def clean_double(c: Column) -> Column:
    """NaN as NULL."""
    return F.when(~F.isnan(c), c)


def trend_surface_terms(grid: DataFrame, altitude: bool = True) -> DataFrame:
    """Named second-degree terms of the cell centre (and altitude); NULL or NaN inputs give NULL terms."""
    x, y, z = clean_double(F.col("xcoord")), clean_double(F.col("ycoord")), clean_double(F.col("Alt_mean"))
    cols = [F.col("FID"), x.alias("xcoord"), y.alias("ycoord"), (x * x).alias("xcoord_2"),
            (x * y).alias("xcoord_ycoord"), (y * y).alias("ycoord_2")]
    if altitude:
        cols += [z.alias("Alt_mean"), (x * z).alias("xcoord_Alt_mean"), (y * z).alias("ycoord_Alt_mean"),
                 (z * z).alias("Alt_mean_2")]
    return grid.select(*cols)


SURFACE = ["xcoord", "ycoord", "Alt_mean"]
SURFACE_TERMS = TREND_TERMS + ALTITUDE_TERMS


def scaling(grid: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation of position and altitude over cells that have all three; a constant has deviation 1."""
    known = grid.select(*(clean_double(F.col(c)).alias(c) for c in SURFACE)).dropna()
    row = known.agg(*(f(c).alias(f"{c}_{i}") for c in SURFACE for i, f in enumerate((F.avg, F.stddev_pop)))).first()
    return {c: (row[f"{c}_0"] or 0.0, row[f"{c}_1"] or 1.0) for c in SURFACE}


def scaled(grid: DataFrame, scales: dict[str, tuple[float, float]]) -> DataFrame:
    """Position and altitude as deviations from the mean, so that their products hardly depend on one another."""
    return grid.withColumns({c: (F.col(c) - mean) / deviation for c, (mean, deviation) in scales.items()})


def unscaled_coefficients(coefs: dict[str, float], scales: dict[str, tuple[float, float]]) -> dict[str, float]:
    """The coefficients of a second-degree surface for the plain terms, from those for the scaled ones."""
    out = dict.fromkeys([INTERCEPT, *SURFACE_TERMS], 0.0)
    out[INTERCEPT] = coefs[INTERCEPT]
    for i, a in enumerate(SURFACE):
        mean_a, deviation_a = scales[a]
        out[a] += coefs[a] / deviation_a
        out[INTERCEPT] -= coefs[a] * mean_a / deviation_a
        for b in SURFACE[i:]:
            mean_b, deviation_b = scales[b]
            term = f"{a}_2" if a == b else f"{a}_{b}"
            value = coefs[term] / (deviation_a * deviation_b)
            out[term] += value
            out[a] -= value * mean_b
            out[b] -= value * mean_a
            out[INTERCEPT] += value * mean_a * mean_b
    return out


def train_test_split(grid: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    u = seeded_uniform(seed, F.col("FID"))
    return grid.withColumn("u", u).withColumn("is_test", F.col("u") < test_share)


def stratified_folds(grid: DataFrame, label: str = "dengue_SA", k: int = 5, seed: int = 42) -> DataFrame:
    """Fold (rank - 1) mod k, ranking each class by (u, FID); class counts per fold differ by at most 1."""
    labelled = grid.where(F.col(label).isNotNull()).withColumn("_u", seeded_uniform(seed, F.col("FID")))
    ranked = rank_in_buckets(labelled, [label], F.floor(F.col("_u") * SCORE_BUCKETS),
                             [F.col("_u").asc(), F.col("FID").asc()], name="_rank")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_u", "_rank")


def fit_logistic(df: DataFrame, features: list[str], label: str = "dengue_SA", max_iter: int = 100,
                 tol: float = 1e-8):
    """Unpenalised logistic regression with intercept; features zero-filled. Returns the MLlib model.

    Raises ConvergenceError when IRLS runs out of iterations or yields
    non-finite coefficients.
    """
    labelled = df.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"), *[zero_filled(c).alias(c) for c in features])
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(labelled)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=max_iter,
                                      tol=tol, fitIntercept=True, labelCol="label", featuresCol="features")
    model = glr.fit(assembled)
    coefs = [model.intercept, *model.coefficients.toArray().tolist()]
    if model.summary.numIterations >= max_iter or not all(map(_finite, coefs)):
        raise ConvergenceError(f"logistic fit did not converge in {max_iter} iterations")
    return model


def _finite(v: float) -> bool:
    return v == v and abs(v) != float("inf")


def coefficient_rows(model, features: list[str]) -> list[tuple[str, float]]:
    return [(INTERCEPT, float(model.intercept))] + [
        (f, float(b)) for f, b in zip(features, model.coefficients.toArray().tolist())]


def coefficients_frame(spark, model, features: list[str]) -> DataFrame:
    return spark.createDataFrame(coefficient_rows(model, features), "term string, coefficient double")


def model_summary(spark, model, features: list[str]) -> DataFrame:
    """Per-term coefficient, standard error, z, two-sided p, 95% interval and the fit's deviances.

    The table has one row per model term, so it is assembled from the
    fitted summary on the driver.
    """
    s = model.summary
    se = list(s.coefficientStandardErrors)  # MLlib lists the intercept last
    terms = [(INTERCEPT, float(model.intercept), float(se[-1]))] + [
        (f, float(b), float(e)) for f, b, e in zip(features, model.coefficients.toArray().tolist(), se[:-1])]
    rows = []
    for term, coef, err in terms:
        z = coef / err if err else float("nan")
        p = math.erfc(abs(z) / math.sqrt(2.0)) if z == z else float("nan")
        rows.append((term, coef, err, z, p, coef - Z_975 * err, coef + Z_975 * err,
                     float(s.deviance), float(s.nullDeviance)))
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, z double, "
                                       "p_value double, ci_low double, ci_high double, deviance double, "
                                       "null_deviance double")


def latest_run(model_terms: DataFrame, model: str = "covariates") -> DataFrame:
    """(term, coefficient) of the newest run of `model`; copies of a row collapse."""
    rows = model_terms.where(F.col("model") == model).dropDuplicates(["run_id", "term"])
    newest = rows.agg(F.max(F.struct("trained_at", "run_id")).alias("newest")).select("newest.*")
    return rows.join(newest, ["trained_at", "run_id"], "left_semi").select("term", "coefficient")


def coefficients_map(coefficients: DataFrame, limit: int = 10_000) -> dict[str, float]:
    """Collect a coefficient table (one row per model term; bounded) to the driver, by feature column name."""
    rows = coefficients.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("coefficient table is not a model: too many terms")
    return {TREND_TERM_ALIASES.get(r["term"], r["term"]): float(r["coefficient"]) for r in rows}


def logit(coefs: dict[str, float], features: list[str], missing_rule: str = "zero_feature") -> Column:
    """intercept + sum(b * x) bound by name; 'zero_feature' fills NULL/NaN features with 0,
    'zero_logit' makes the whole logit 0 when any feature is missing. A model that lacks a term is an error."""
    lacking = [term for term in [INTERCEPT, *features] if term not in coefs]
    if lacking:
        raise ValueError(f"the model has no coefficient for {', '.join(lacking)}")
    total = F.lit(coefs[INTERCEPT])
    for f in features:
        total = total + F.lit(coefs[f]) * zero_filled(f)
    if missing_rule == "zero_logit":
        any_missing = None
        for f in features:
            m = missing(F.col(f))
            any_missing = m if any_missing is None else (any_missing | m)
        total = F.when(any_missing, F.lit(0.0)).otherwise(total)
    return total


def score(df: DataFrame, coefs: dict[str, float], features: list[str], missing_rule: str = "zero_feature",
          threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Add logit, p = sigmoid(logit) and clase (p > threshold, or >= when inclusive)."""
    z = logit(coefs, features, missing_rule)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit")))
    out = df.withColumn("logit", z).withColumn("p", p)
    cmp = F.col("p") >= threshold if inclusive else F.col("p") > threshold
    return out.withColumn("clase", cmp.cast("int"))


def class_balance(grid: DataFrame, label: str = "dengue_SA") -> DataFrame:
    """rows, n1 (label 1), n0 = rows - n1 (unlabelled count as absences), n_unlabelled."""
    return grid.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("n1"),
                    F.count_if(F.col(label).isNull()).alias("n_unlabelled")).select(
        "rows", "n1", (F.col("rows") - F.col("n1")).alias("n0"), "n_unlabelled")


def favourability(scored: DataFrame, n1: int, n0: int) -> DataFrame:
    """p n0 / (p n0 + (1 - p) n1): the probability with the sample prevalence removed."""
    p = F.col("p")
    fav = (p * n0 / (p * n0 + (F.lit(1.0) - p) * n1)) if n0 > 0 and n1 > 0 else F.lit(None).cast("double")
    return scored.withColumn("favourability", fav)


def risk_classes(df: DataFrame, value: str = "favourability") -> DataFrame:
    """v = value with NULL/NaN as 0, clipped to [0, 1]; low <= 0.2 < medium <= 0.8 < high."""
    v = F.least(F.greatest(zero_filled(value), F.lit(0.0)), F.lit(1.0))
    return df.withColumn("v", v).withColumn(
        "clase_riesgo", F.when(F.col("v") <= 0.2, "low").when(F.col("v") <= 0.8, "medium").otherwise("high"))


def confusion_matrix(scored: DataFrame, label: str = "dengue_SA", prediction: str = "clase") -> DataFrame:
    spark = scored.sparkSession
    pairs = spark.range(1).select(F.explode(F.array(F.lit(0), F.lit(1))).alias("label")).select(
        "label", F.explode(F.array(F.lit(0), F.lit(1))).alias("prediction"))
    counts = (scored.where(F.col(label).isNotNull())
              .groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction"))
              .agg(F.count(F.lit(1)).alias("n")))
    return pairs.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str = "dengue_SA", prediction: str = "clase",
                     by: list[str] | None = None) -> DataFrame:
    by = by or []
    y, yhat = F.col(label), F.col(prediction)
    return scored.where(y.isNotNull()).groupBy(*by).agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"), F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"), F.count_if((y == 1) & (yhat == 0)).alias("fn"))


def with_metrics(counts: DataFrame) -> DataFrame:
    """accuracy, class-1 precision, recall, F1 from tp, fp, tn, fn; zero-denominator ratios are 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return (counts.withColumn("n", tp + fp + tn + fn)
            .withColumn("accuracy", _ratio(tp + tn, tp + fp + tn + fn))
            .withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))


def classification_metrics(scored: DataFrame, label: str = "dengue_SA", prediction: str = "clase") -> DataFrame:
    return with_metrics(confusion_counts(scored, label, prediction)).select(
        "n", "accuracy", "precision", "recall", "f1")


def score_counts(scored: DataFrame, label: str = "dengue_SA", score_col: str = "p") -> DataFrame:
    """One row per distinct score: pos and neg label counts."""
    y = F.col(label)
    return scored.where(y.isNotNull()).groupBy(F.col(score_col).alias("s")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def _score_bucket(col: str = "s") -> Column:
    return F.floor(F.col(col) * SCORE_BUCKETS)


def roc_curve(scored: DataFrame, label: str = "dengue_SA", score_col: str = "p") -> DataFrame:
    """fpr and tpr at every distinct score t (share of each class with score >= t)."""
    counts = score_counts(scored, label, score_col)
    n1, n0 = counts.agg(F.sum("pos"), F.sum("neg")).first()
    n1, n0 = n1 or 0, n0 or 0
    run = bucketed_running_sum(counts, [], "s", ["pos", "neg"], _score_bucket(), descending=True)
    return run.select(F.col("s").alias("threshold"),
                      (F.col("cum_neg") / F.lit(n0) if n0 else F.lit(None).cast("double")).alias("fpr"),
                      (F.col("cum_pos") / F.lit(n1) if n1 else F.lit(None).cast("double")).alias("tpr"))


def auc_from_counts(counts: DataFrame) -> DataFrame:
    """P(score of a positive > score of a negative), ties half, from per-score counts (NULL if a class is empty)."""
    run = bucketed_running_sum(counts, [], "s", ["neg"], _score_bucket())
    below = F.col("cum_neg") - F.col("neg")
    part = run.agg(F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("w"),
                   F.sum("pos").alias("n1"), F.sum("neg").alias("n0"))
    return part.select(F.when((F.col("n1") > 0) & (F.col("n0") > 0),
                              F.col("w") / (F.col("n1") * F.col("n0"))).alias("auc"))


def roc_auc(scored: DataFrame, label: str = "dengue_SA", score_col: str = "p") -> DataFrame:
    return auc_from_counts(score_counts(scored, label, score_col))


def roc_auc_binned(scored: DataFrame, label: str = "dengue_SA", score_col: str = "p",
                   bins: int = 1000) -> DataFrame:
    """AUC on at most `bins` score quantile bins; scores in one bin count as ties."""
    labelled = scored.where(F.col(label).isNotNull()).select(F.col(score_col).alias("p"), F.col(label).alias("y"))
    disc = QuantileDiscretizer(numBuckets=bins, inputCol="p", outputCol="bin", relativeError=1e-4,
                               handleInvalid="keep").fit(labelled)
    binned = disc.transform(labelled)
    counts = binned.groupBy(F.col("bin").alias("s")).agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    return auc_from_counts(counts.withColumn("s", F.col("s") / F.lit(float(bins + 1))))
