"""Models of the daily table and of ticket locations.

Training data are day rows or distinct locations, both small next to the
tickets; only fitted parameters (class statistics, centres) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_FEATURES = ["day_sin", "day_cos", "temp", "humidity"]


# -- Gaussian naive Bayes ---------------------------------------------------------

def fit_gaussian_nb(train: DataFrame, features: list[str], label: str = "label",
                    smoothing: float = 1e-9) -> dict:
    """Class priors, means and population variances, smoothed by a share of the largest variance."""
    overall = train.agg(*[F.var_pop(f).alias(f) for f in features]).first()
    spread = [overall[f] for f in features if overall[f] is not None]
    eps = smoothing * (max(spread, default=0.0) or 1.0)  # also when no feature varies
    stats = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(f).alias(f"m_{f}") for f in features],
        *[F.var_pop(f).alias(f"v_{f}") for f in features]).collect()
    total = sum(r["_n"] for r in stats)
    classes = {}
    for r in stats:
        classes[int(r[label])] = {
            "log_prior": math.log(r["_n"] / total),
            "mean": [r[f"m_{f}"] for f in features],
            "var": [r[f"v_{f}"] + eps for f in features],
        }
    return {"features": features, "classes": classes}


def nb_score(model: dict, c: int) -> Column:
    params = model["classes"][c]
    score = F.lit(params["log_prior"])
    for f, mu, var in zip(model["features"], params["mean"], params["var"]):
        score = score - F.lit(0.5 * math.log(2 * math.pi * var)) - (
            F.pow(F.col(f) - F.lit(mu), 2) / F.lit(2 * var))
    return score


def nb_predict(model: dict) -> Column:
    """The class with the larger score; ties go to the smaller class."""
    classes = sorted(model["classes"])
    if not classes:
        return F.lit(None).cast("int")
    best, best_score = F.lit(classes[0]), nb_score(model, classes[0])
    for c in classes[1:]:
        s = nb_score(model, c)
        best = F.when(s > best_score, F.lit(c)).otherwise(best)
        best_score = F.greatest(s, best_score)
    return best.cast("int")


def naive_bayes_accuracy(days: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Fit on 'train' rows, score 'test' rows: one row of day counts and accuracy."""
    days = days.cache()
    train = days.where(F.col("role") == "train")
    model = fit_gaussian_nb(train, features, label)
    is_test = F.col("role") == "test"
    hit = F.when(is_test, (nb_predict(model) == F.col(label)).cast("double"))
    return days.agg(F.count_if(F.col("role") == "train").alias("train_days"),
                    F.count_if(is_test).alias("test_days"),
                    F.avg(hit).alias("accuracy"))


# -- logistic regression, walk-forward ---------------------------------------------

def _assemble(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def walk_forward_logistic(days: DataFrame, folds: DataFrame, features: list[str] = BASE_FEATURES,
                          max_iter: int = 150, tol: float = 1e-6, reg: float = 1e-4) -> DataFrame:
    """Per fold, fit on its training days and score its test days."""
    data = _assemble(days.select("issue_day", "label", *features), features)
    rows = folds.join(data, "issue_day").cache()
    fold_ids = [r["fold"] for r in rows.select("fold").distinct().orderBy("fold").collect()]
    out = None
    for fold in fold_ids:
        train = rows.where((F.col("fold") == fold) & (F.col("role") == "train"))
        test = rows.where((F.col("fold") == fold) & (F.col("role") == "test"))
        lr = LogisticRegression(maxIter=max_iter, tol=tol, regParam=reg, elasticNetParam=0.0,
                                labelCol="label", featuresCol="features")
        scored = lr.fit(train.withColumn("label", F.col("label").cast("double"))).transform(test)
        prob = vector_to_array("probability")[1]
        part = scored.select(F.col("fold").cast("int").alias("fold"), "issue_day",
                             F.col("label").cast("int").alias("label"),
                             prob.alias("probability"),
                             (prob > 0.5).cast("int").alias("prediction"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return days.sparkSession.createDataFrame(
            [], "fold int, issue_day date, label int, probability double, prediction int")
    return out


def fold_scores(scored: DataFrame) -> DataFrame:
    """Accuracy and log loss per fold; the row without a fold holds their plain means over the folds."""
    p = F.least(F.greatest("probability", F.lit(1e-15)), F.lit(1 - 1e-15))
    folds = scored.groupBy("fold").agg(
        F.count("*").alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("a"),
        F.avg(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))).alias("l"))
    return folds.rollup("fold").agg(F.sum("n").alias("test_days"), F.avg("a").alias("accuracy"),
                                    F.avg("l").alias("log_loss"))


# -- gradient-boosted trees -----------------------------------------------------------

def boosted_trees(days: DataFrame, features: list[str] = BASE_FEATURES, rounds: int = 4,
                  depth: int = 6, rate: float = 0.3, seed: int = 42) -> DataFrame:
    """Binary logistic boosting fitted on 'train' days; one scored row per 'test' day."""
    data = _assemble(days, features).withColumn("label", F.col("label").cast("double")).cache()
    train = data.where(F.col("role") == "train")
    test = data.where(F.col("role") == "test")
    gbt = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=rate, maxBins=256, seed=seed,
                        labelCol="label", featuresCol="features")
    scored = gbt.fit(train).transform(test)
    prob = vector_to_array("probability")[1]
    return scored.select("issue_day", F.col("label").cast("int").alias("label"),
                         prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction"))


# -- k-means of locations ------------------------------------------------------------

def nearest_centre(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre; ties to the lower index."""
    best_i, best_d = F.lit(0), None
    for i, (cx, cy) in enumerate(centres):
        d = F.pow(F.col("lon") - F.lit(cx), 2) + F.pow(F.col("lat") - F.lit(cy), 2)
        if best_d is None:
            best_d = d
            continue
        best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
        best_d = F.least(d, best_d)
    return best_i


def kmeans_locations(located: DataFrame, k: int = 5, seed: int = 42, max_rounds: int = 300,
                     tol: float = 1e-10) -> DataFrame:
    """Converged k-means of (lon, lat) points, counting repeated points by weight.

    Points are first reduced to distinct locations with a count, which is
    bounded by the number of street segments however many tickets there are.
    MLlib's k-means|| gives the starting centres; Lloyd steps (each one
    aggregate over the distinct points) then run until no centre moves, so
    every centre is the mean of the points nearest to it.  An emptied cluster
    starts again at the point farthest from all centres; if ``max_rounds`` do not
    settle the centres, an error is raised.
    """
    pts = (located.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
           .groupBy("lon", "lat").agg(F.count(F.lit(1)).cast("double").alias("w")).cache())
    spark = located.sparkSession
    empty = "cluster int, lon double, lat double, tickets bigint"
    if pts.limit(1).count() == 0:
        return spark.createDataFrame([], empty)
    km = KMeans(k=k, seed=seed, weightCol="w", maxIter=100, tol=1e-12, featuresCol="features")
    model = km.fit(VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(pts))
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        stats = (pts.withColumn("cluster", nearest_centre(centres)).groupBy("cluster")
                 .agg((F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("lon"),
                      (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("lat"))
                 .collect())
        moved = {r["cluster"]: (r["lon"], r["lat"]) for r in stats}
        if emptied := [i for i in range(len(centres)) if i not in moved]:
            distance = F.least(*[F.pow(F.col("lon") - x, 2) + F.pow(F.col("lat") - y, 2) for x, y in centres])
            far = pts.orderBy(distance.desc(), "lon", "lat").limit(len(emptied)).collect()
            moved |= {i: (r["lon"], r["lat"]) for i, r in zip(emptied, far)}
        new = [moved[i] for i in range(len(centres))]
        shift = max(abs(a[0] - b[0]) + abs(a[1] - b[1]) for a, b in zip(centres, new))
        centres = new
        if shift <= tol:
            break
    else:
        raise RuntimeError(f"k-means still moved by {shift:g} after {max_rounds} rounds")
    final = pts.withColumn("cluster", nearest_centre(centres)).groupBy("cluster").agg(
        F.sum("w").cast("long").alias("tickets"))
    lookup = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centres)],
                                   "cluster int, lon double, lat double")
    return lookup.join(final, "cluster").select(
        F.col("cluster").cast("int").alias("cluster"), "lon", "lat", "tickets")


def least_squares(days: DataFrame, features: list[str], target: str = "num_tix") -> tuple[float, dict[str, float]] | None:
    """Intercept and weights of the linear function with the least sum of squared errors over the training days.

    One aggregate gives all means and covariances, so the driver solves a system as large as the list of
    features.  Where features depend on each other, the smallest of the equally good weights are
    taken.  None without training days.
    """
    names = [*features, target]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    row = days.where(F.col("role") == "train").agg(
        *[F.avg(c) for c in names], *[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")) for a, b in pairs]).first()
    if row[0] is None:
        return None
    mean, spread = np.array(row[:len(names)], float), np.zeros((len(names), len(names)))
    for (a, b), value in zip(pairs, row[len(names):]):
        spread[names.index(a), names.index(b)] = spread[names.index(b), names.index(a)] = value
    scale = np.sqrt(np.diag(spread)[:-1])
    scale[scale == 0] = 1.0
    weights = np.linalg.pinv(spread[:-1, :-1] / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (spread[:-1, -1] / scale) / scale
    return float(mean[-1] - weights @ mean[:-1]), dict(zip(features, weights.tolist()))


def predict_linear(days: DataFrame, fitted: tuple[float, dict[str, float]] | None, out: str = "prediction") -> DataFrame:
    """Add the fitted linear function's value, or null where nothing was fitted."""
    if fitted is None:
        return days.withColumn(out, F.lit(None).cast("double"))
    value = F.lit(fitted[0])
    for name, weight in fitted[1].items():
        value = value + F.lit(weight) * F.col(name)
    return days.withColumn(out, value)
