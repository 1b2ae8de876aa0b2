"""The daily table, high-volume-day models and the rolling fine trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import us_date
from ..operators import daily as D
from ..operators import enrich as E
from ..operators import ml as M
from ..operators.fines import with_fine
from ..operators.rolling import rolling_stats
from ..session import fresh_dir
from ..sources.tables import Tables
from . import sqlparts as q
from .enrichment import (_BUSINESS_COUNTS_CTE, _PERMIT_COUNTS_CTE, _SCHOOL_COUNTS_CTE,
                         _WEATHER_CTE)
from .tickets import current_tickets


def run_daily_rollup(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Write the daily table and return it read back."""
    daily = D.daily_rollup(current_tickets(spark, base_dir), Tables(spark, base_dir).weather)
    daily.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per issue day with the day's weather."""
    return run_daily_rollup(spark, base_dir, fresh_dir(spark, "daily"))


_DAILY_CTE = f"""{q.CURRENT_CTE}, {_WEATHER_CTE},
daily AS (
  SELECT d.issue_day, d.num_tix, w.temp, w.humidity, w.snowdepth, w.conditions, w.description,
    CAST(dayofyear(d.issue_day) AS INTEGER) AS day_of_year
  FROM (SELECT {q.us_date('issue_date')} AS issue_day, count(*) AS num_tix FROM current_tickets
        WHERE {q.us_date('issue_date')} IS NOT NULL GROUP BY 1) d
  LEFT JOIN w ON w.day = d.issue_day)"""
DAILY_ROLLUP_SQL = f"WITH {_DAILY_CTE} SELECT * FROM daily"


def _daily(spark, base_dir) -> DataFrame:
    return D.daily_rollup(current_tickets(spark, base_dir), Tables(spark, base_dir).weather)


def _context(spark, base_dir) -> DataFrame:
    t = Tables(spark, base_dir)
    cur = current_tickets(spark, base_dir).withColumn("issue_day", us_date("issue_date"))
    cur = D.first_tickets(cur, ["street_name", "violation_county", "issuer_precinct"])
    from ..functions.places import county_to_borough
    from ..functions.streets import with_street_key
    cur = with_street_key(cur, "street_name", t.street_suffixes).withColumn(
        "borough", county_to_borough("violation_county"))
    cur = E.attach_schools(cur, E.school_counts(t.schools, t.street_suffixes))
    cur = E.attach_businesses(cur, E.active_business_counts(t.businesses, t.street_suffixes))
    cur = E.attach_events(cur, E.permit_counts(t.permits), "issue_day")
    return cur.select(F.col("issue_day").alias("_cday"), "schools", "businesses", "events")


def _daily_context(spark, base_dir) -> DataFrame:
    daily = _daily(spark, base_dir)
    ctx = _context(spark, base_dir)
    return daily.join(ctx, F.col("issue_day") == F.col("_cday"), "left").drop("_cday")


def daily_context_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table with the school, business and event counts of each day's first ticket."""
    target = fresh_dir(spark, "daily-context")
    _daily_context(spark, base_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


_DK_JOIN, _DK = q.street_key_join("c", "street_name", "dk")
DAILY_CONTEXT_ROLLUP_SQL = f"""
WITH {_DAILY_CTE}, {_SCHOOL_COUNTS_CTE}, {_BUSINESS_COUNTS_CTE}, {_PERMIT_COUNTS_CTE},
firsts AS (
  SELECT {q.us_date('c.issue_date')} AS day,
    min_by(coalesce(sc.schools, 0), c.summons_number) AS schools,
    min_by(coalesce(bc.businesses, 0), c.summons_number) AS businesses,
    min_by(coalesce(pc.events, 0), c.summons_number) AS events
  FROM current_tickets c {_DK_JOIN}
  LEFT JOIN sc ON sc.street = {_DK} AND sc.precinct = c.issuer_precinct
  LEFT JOIN bc ON bc.street = {_DK} AND bc.borough = {q.borough('c.violation_county')}
  LEFT JOIN pc ON pc.precinct = c.issuer_precinct AND pc.day = {q.us_date('c.issue_date')}
  WHERE {q.us_date('c.issue_date')} IS NOT NULL
  GROUP BY 1)
SELECT daily.*, firsts.schools, firsts.businesses, firsts.events
FROM daily LEFT JOIN firsts ON firsts.day = daily.issue_day"""


def daily_count_vs_temp(spark: SparkSession, base_dir: str, start: str = "2022-06-01",
                        end: str = "2023-05-15") -> DataFrame:
    """Daily tickets and temperature for days after ``start`` up to and including ``end``."""
    d = _daily(spark, base_dir)
    return d.where((F.col("issue_day") > F.lit(start).cast("date"))
                   & (F.col("issue_day") <= F.lit(end).cast("date"))).select(
        "issue_day", F.col("num_tix").alias("tickets"), "temp")


DAILY_COUNT_VS_TEMP_SQL = f"""WITH {_DAILY_CTE}
SELECT issue_day, num_tix AS tickets, temp FROM daily
WHERE issue_day > DATE '2022-06-01' AND issue_day <= DATE '2023-05-15'"""


def _features(spark, base_dir) -> DataFrame:
    return D.daily_features(_daily(spark, base_dir))


def daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day model features, label and volume class."""
    return _features(spark, base_dir)


_FEATURES_CTE = f"""{_DAILY_CTE},
feat AS (
  SELECT issue_day, num_tix, sin(2 * pi() * day_of_year / 365.25) AS day_sin,
    cos(2 * pi() * day_of_year / 365.25) AS day_cos, temp, humidity,
    CAST(num_tix > 9000 AS INTEGER) AS label,
    CAST(CASE WHEN num_tix < 4000 THEN 1 WHEN num_tix < 8000 THEN 2 WHEN num_tix < 10000 THEN 3 ELSE 4 END AS INTEGER) AS volume_class
  FROM daily WHERE temp IS NOT NULL AND humidity IS NOT NULL)"""
DAILY_FEATURES_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM feat"


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days per high-volume label."""
    return _features(spark, base_dir).groupBy("label").agg(F.count(F.lit(1)).alias("days"))


CLASS_BALANCE_SQL = f"WITH {_FEATURES_CTE} SELECT label, count(*) AS days FROM feat GROUP BY label"


def _with_roles(spark, base_dir) -> DataFrame:
    return D.split_roles(_features(spark, base_dir))


def train_test_split_days(spark: SparkSession, base_dir: str, seed: int = 42,
                          test_percent: int = 33) -> DataFrame:
    """'train' or 'test' per feature day, from a hash of seed and date."""
    return D.split_roles(_features(spark, base_dir), seed, test_percent).select("issue_day", "role")


_ROLES_CTE = f"""{_FEATURES_CTE},
roles AS (
  SELECT feat.*, CASE WHEN CAST(('0x' || substr(md5('42:' || strftime(issue_day, '%Y-%m-%d')), 1, 8)) AS UBIGINT) % 100 < 33
    THEN 'test' ELSE 'train' END AS role
  FROM feat)"""
TRAIN_TEST_SPLIT_DAYS_SQL = f"WITH {_ROLES_CTE} SELECT issue_day, role FROM roles"


def time_series_folds(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Walk-forward train and test days per fold."""
    return D.time_series_folds(_features(spark, base_dir), folds)


_FOLDS_CTE = f"""{_FEATURES_CTE},
pos AS (SELECT issue_day, row_number() OVER (ORDER BY issue_day) AS p, count(*) OVER () AS n FROM feat),
folds AS (
  SELECT CAST(f AS INTEGER) AS fold, issue_day,
    CASE WHEN p <= n - (5 - f) * (n // 6) THEN 'train' ELSE 'test' END AS role
  FROM pos, range(0, 5) t(f)
  WHERE p <= n - (5 - f) * (n // 6) + (n // 6))"""
TIME_SERIES_FOLDS_SQL = f"WITH {_FOLDS_CTE} SELECT fold, issue_day, role FROM folds"


def high_volume_naive_bayes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of Gaussian naive Bayes on season and weather."""
    return M.naive_bayes_accuracy(_with_roles(spark, base_dir), M.BASE_FEATURES)


def _nb_sql(source_cte: str, source: str, features: list[str]) -> str:
    var_all = ", ".join(f"var_pop({f})" for f in features)
    stats = ", ".join(f"avg({f}) AS m_{f}, var_pop({f}) AS v_{f}" for f in features)
    score = " + ".join(
        f"(-0.5 * ln(2 * pi() * (c.v_{f} + e.eps)) - pow(x.{f} - c.m_{f}, 2) / (2 * (c.v_{f} + e.eps)))"
        for f in features)
    return f"""
WITH {source_cte},
tr AS (SELECT * FROM {source} WHERE role = 'train'),
e AS (SELECT 1e-9 * greatest({var_all}) AS eps FROM tr),
c AS (SELECT label, ln(count(*) / (SELECT count(*) FROM tr)) AS lp, {stats} FROM tr GROUP BY label),
scored AS (SELECT x.issue_day, x.label AS y, c.label AS cls, c.lp + {score} AS s
       FROM {source} x, c, e WHERE x.role = 'test'),
pred AS (SELECT issue_day, y, cls AS p FROM (
           SELECT *, row_number() OVER (PARTITION BY issue_day ORDER BY s DESC, cls ASC) AS rk FROM scored)
         WHERE rk = 1)
SELECT (SELECT count(*) FROM {source} WHERE role = 'train') AS train_days,
  (SELECT count(*) FROM {source} WHERE role = 'test') AS test_days,
  (SELECT avg(CAST(p = y AS DOUBLE)) FROM pred) AS accuracy"""


HIGH_VOLUME_NAIVE_BAYES_SQL = _nb_sql(_ROLES_CTE, "roles", M.BASE_FEATURES)


def walk_forward_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fold and test day: label, fitted probability and prediction."""
    feats = _features(spark, base_dir).cache()
    return M.walk_forward_logistic(feats, D.time_series_folds(feats))


def walk_forward_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and log loss of the walk-forward classifier, for each fold and on average."""
    return M.fold_scores(walk_forward_logistic(spark, base_dir))


def high_volume_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees fitted on training days, scored on test days."""
    return M.boosted_trees(_with_roles(spark, base_dir))


def _context_roles(spark, base_dir) -> DataFrame:
    ctx = _daily_context(spark, base_dir).select(
        F.col("issue_day").alias("_d"), "schools", "businesses", "events")
    roles = _with_roles(spark, base_dir)
    return (roles.join(ctx, F.col("issue_day") == F.col("_d")).drop("_d")
            .where(F.col("events").isNotNull()))


CONTEXT_FEATURES = M.BASE_FEATURES + ["schools", "businesses"]


_CONTEXT_ROLES_CTE = DAILY_CONTEXT_ROLLUP_SQL.strip()[len("WITH "):].split("\nSELECT daily.*")[0] + f""",
{_ROLES_CTE.split(_DAILY_CTE + ",", 1)[1]},
croles AS (
  SELECT roles.*, firsts.schools, firsts.businesses, firsts.events
  FROM roles JOIN firsts ON firsts.day = roles.issue_day WHERE firsts.events IS NOT NULL)"""
CONTEXT_FEATURE_CLASSIFIER_SQL = _nb_sql(_CONTEXT_ROLES_CTE, "croles", M.BASE_FEATURES + ["schools", "businesses"])


def context_feature_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes on season, weather and the day's school and business context."""
    return M.naive_bayes_accuracy(_context_roles(spark, base_dir), CONTEXT_FEATURES)


def daily_count_mean_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mean as a forecast of daily counts, and its test error."""
    return D.volume_mean_baseline(_with_roles(spark, base_dir))


DAILY_COUNT_MEAN_BASELINE_SQL = f"""WITH {_ROLES_CTE}
SELECT count(*) FILTER (WHERE role = 'train') AS train_days, count(*) FILTER (WHERE role = 'test') AS test_days,
  (SELECT avg(num_tix) FROM roles WHERE role = 'train') AS prediction,
  avg(pow(num_tix - (SELECT avg(num_tix) FROM roles WHERE role = 'train'), 2)) FILTER (WHERE role = 'test') AS mse
FROM roles"""


def daily_count_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily tickets as a linear function of season and weather, for every test day.

    The mean squared errors of this and of the training mean are written side by side to a table
    below the session's shared work folder; see :func:`compare_daily_forecasts`.
    """
    days = _with_roles(spark, base_dir).cache()
    predicted = M.predict_linear(days, M.least_squares(days, M.BASE_FEATURES))
    compare_daily_forecasts(predicted).write.parquet(fresh_dir(spark, "daily-forecast-errors"))
    return predicted.where(F.col("role") == "test").select("issue_day", "num_tix", "prediction")


def compare_daily_forecasts(predicted: DataFrame) -> DataFrame:
    """Test days and mean squared errors of ``prediction`` and of the training mean."""
    error = F.avg(F.when(F.col("role") == "test", F.pow(F.col("num_tix") - F.col("prediction"), 2)))
    return predicted.agg(error.alias("regression_mse")).crossJoin(
        D.volume_mean_baseline(predicted.drop("prediction")).select("test_days", F.col("mse").alias("mean_mse")))


def weather_condition_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily tickets and temperature per weather condition, with snow-covered days."""
    d = _daily(spark, base_dir)
    return d.groupBy("conditions").agg(
        F.count(F.lit(1)).alias("days"), F.avg("num_tix").alias("mean_tickets"),
        F.avg("temp").alias("mean_temp"), F.count_if(F.col("snowdepth") > 0).alias("snow_days"))


WEATHER_CONDITION_VOLUME_SQL = f"""WITH {_DAILY_CTE}
SELECT conditions, count(*) AS days, avg(num_tix) AS mean_tickets, avg(temp) AS mean_temp,
  count(*) FILTER (WHERE snowdepth > 0) AS snow_days
FROM daily GROUP BY conditions"""


def rolling_fine_stats(spark: SparkSession, base_dir: str, n: int | None = None) -> DataFrame:
    """Rolling mean and sample variance of fines over the last ``n`` tickets in date order."""
    t = Tables(spark, base_dir)
    cur = current_tickets(spark, base_dir).withColumn("issue_day", us_date("issue_date"))
    cur = with_fine(cur.where(F.col("issue_day").isNotNull()), t.fines).select(
        "summons_number", "issue_day", "fine")
    frame = n or (lambda tickets: max(2, tickets // 356))
    return rolling_stats(cur, ["issue_day", "summons_number"], "fine", frame).select(
        "position", "summons_number", "issue_day", "fine", "rolling_mean", "rolling_var")


ROLLING_FINE_STATS_SQL = f"""
WITH {q.CURRENT_CTE},
t AS (SELECT c.summons_number, {q.us_date('c.issue_date')} AS issue_day,
        CAST(coalesce(f.fine_other_streets, 0) AS INTEGER) AS fine
      FROM current_tickets c LEFT JOIN fines f ON f.violation_code = c.violation_code
      WHERE {q.us_date('c.issue_date')} IS NOT NULL),
p AS (SELECT *, row_number() OVER (ORDER BY issue_day, summons_number) AS position,
        greatest(2, (count(*) OVER ()) // 356) AS n FROM t),
r AS (SELECT *, sum(fine) OVER w AS s, sum(CAST(fine AS BIGINT) * fine) OVER w AS q
      FROM p WINDOW w AS (ORDER BY position ROWS BETWEEN (n - 1) PRECEDING AND CURRENT ROW))
SELECT position, summons_number, issue_day, fine,
  CASE WHEN position >= n THEN CAST(s AS DOUBLE) / n END AS rolling_mean,
  CASE WHEN position >= n THEN CAST(n * q - s * s AS DOUBLE) / (CAST(n AS DOUBLE) * (n - 1)) END AS rolling_var
FROM r"""
