"""Effect-model jobs: fit on the train fold, score on test, tune penalties.

Folds follow the fixed rule on ``ts`` (see ``functions.fixed_fold``), so every
model sees the same rows without a stored split. Bias keys are the movie, the
user, the movie's age in years at rating time, its release year and its whole
genre set; null ages, years and genre sets form their own group and match
null at scoring time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.functions import FOLD_TEST, FOLD_VALIDATION, utc_year
from ratinglab.operators import backtest
from ratinglab.operators import effect_scores as scores
from ratinglab.operators.effects import AdditiveEffects, AdditiveEffectsModel, score, training_mean
from ratinglab.operators.features import movie_attributes
from ratinglab.plans import inputs
from ratinglab.plans.records import make_current, new_version, publish, record_scores
from ratinglab.plans.sql_fragments import FOLDED_FEATURES_CTE, PENALTY_GRID_CTE, UTC_YEAR_EXPR
from ratinglab.sources import tables
from ratinglab.workspace import ensure_checkpoint_dir

FIXED_PENALTY = 4.5

# Model keys, and the column name each bias has in its job's output.
MOVIE, USER, AGE, RELEASE, GENRE = "movie_id", "user_id", "year_diff", "year_released", "tagset"
BIAS_NAMES = {MOVIE: "b_movie", USER: "b_user", AGE: "b_age", RELEASE: "b_release", GENRE: "b_genre"}

RATING_OUT = ("user_id", "movie_id", "rating", "ts")


def global_mean_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training mean rating and the number of training rows."""
    train = inputs.train_rows(spark, source_dir)
    return train.agg(F.avg("rating").alias("mean_rating"), F.count("*").alias("n_ratings"))


GLOBAL_MEAN_RATING_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """
SELECT avg(rating) AS mean_rating, count(*) AS n_ratings FROM r WHERE fold = 'train'"""
)


def model_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the training mean for every test rating; report mu and RMSE."""
    train, test, _ = inputs.folds(spark, source_dir)
    mu = training_mean(train)
    scored = score(test.withColumn("prediction", mu.select("mu").scalar()))
    record_scores(spark, source_dir, [("mean", FOLD_TEST, None, *scored.first())])
    return scored.select(mu.select("mu").scalar().alias("mu"), "rmse", "n_scored", "n_total")


MODEL_MEAN_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """
SELECT mu.mu, sqrt(avg((r.rating - mu.mu) * (r.rating - mu.mu))) AS rmse,
       count(*) AS n_scored, count(*) AS n_total
FROM r CROSS JOIN mu WHERE r.fold = 'test' GROUP BY mu.mu"""
)


def _single_effect(spark: SparkSession, source_dir: str, key: str, method: str) -> DataFrame:
    train, test, _ = inputs.folds(spark, source_dir, attributes=key in (AGE, RELEASE, GENRE))
    sums = scores.key_sums(scores.centred(train, test, [key]), key)
    _record_curve(spark, source_dir, method, scores.single_effect_scores(sums, [0.0]), test, regularized=False)
    return scores.biases(sums, key).withColumnRenamed("bias", BIAS_NAMES[key])


def _record_curve(spark, source_dir: str, method: str, curve: list[scores.Score], test: DataFrame, regularized=True) -> None:
    """Put the best score of a curve on the board."""
    best = scores.best_of(curve)
    penalty = best.penalty if regularized else None
    record_scores(spark, source_dir, [(method, FOLD_TEST, penalty, best.rmse, best.n_scored, test.count())])


def model_movie_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-movie bias: mean deviation of the movie's train ratings from mu."""
    return _single_effect(spark, source_dir, MOVIE, "movie")


def model_user_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user bias: mean deviation of the user's train ratings from mu."""
    return _single_effect(spark, source_dir, USER, "user")


def model_age_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bias per exact movie age in years at rating time (null is its own group)."""
    return _single_effect(spark, source_dir, AGE, "age")


def model_release_year_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bias per movie release year (null is its own group)."""
    return _single_effect(spark, source_dir, RELEASE, "release_year")


def model_genre_set_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bias per whole combination of genre tags (null is its own group)."""
    return _single_effect(spark, source_dir, GENRE, "genre_set")


def _single_effect_sql(key: str, bias: str) -> str:
    return (
        "WITH "
        + FOLDED_FEATURES_CTE
        + f"""
SELECT {key}, sum(rating - mu.mu) / count(*) AS {bias}, count(*) AS n_train
FROM r CROSS JOIN mu WHERE fold = 'train' GROUP BY {key}"""
    )


MODEL_MOVIE_EFFECT_SQL = _single_effect_sql("movie_id", "b_movie")
MODEL_USER_EFFECT_SQL = _single_effect_sql("user_id", "b_user")
MODEL_AGE_EFFECT_SQL = _single_effect_sql("year_diff", "b_age")
MODEL_RELEASE_YEAR_EFFECT_SQL = _single_effect_sql("year_released", "b_release")
MODEL_GENRE_SET_EFFECT_SQL = _single_effect_sql("tagset", "b_genre")


def _independent(spark: SparkSession, source_dir: str, keys: list[str], method: str) -> DataFrame:
    train, test, _ = inputs.folds(spark, source_dir, attributes=GENRE in keys)
    model = AdditiveEffects(keys, mode="independent").fit(train)
    predicted = model.transform(test)
    record_scores(spark, source_dir, [(method, FOLD_TEST, None, *score(predicted).first())])
    return predicted.select(*RATING_OUT, "prediction")


def model_movie_user_independent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test predictions mu + b_movie + b_user, each bias fitted to rating - mu."""
    return _independent(spark, source_dir, [MOVIE, USER], "movie_user")


def model_movie_user_genre_independent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test predictions mu + b_movie + b_user + b_genre, fitted independently."""
    return _independent(spark, source_dir, [MOVIE, USER, GENRE], "movie_user_genre_set")


_INDEPENDENT_TABLES = """,
bm AS (SELECT movie_id, sum(rating - mu.mu) / count(*) AS b FROM r CROSS JOIN mu WHERE fold = 'train' GROUP BY movie_id),
bu AS (SELECT user_id, sum(rating - mu.mu) / count(*) AS b FROM r CROSS JOIN mu WHERE fold = 'train' GROUP BY user_id),
bg AS (SELECT tagset, sum(rating - mu.mu) / count(*) AS b FROM r CROSS JOIN mu WHERE fold = 'train' GROUP BY tagset)"""

MODEL_MOVIE_USER_INDEPENDENT_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + _INDEPENDENT_TABLES
    + """
SELECT r.user_id, r.movie_id, r.rating, r.ts, mu.mu + bm.b + bu.b AS prediction
FROM r CROSS JOIN mu
LEFT JOIN bm ON r.movie_id = bm.movie_id
LEFT JOIN bu ON r.user_id = bu.user_id
WHERE r.fold = 'test'"""
)

MODEL_MOVIE_USER_GENRE_INDEPENDENT_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + _INDEPENDENT_TABLES
    + """
SELECT r.user_id, r.movie_id, r.rating, r.ts, mu.mu + bm.b + bu.b + bg.b AS prediction
FROM r CROSS JOIN mu
LEFT JOIN bm ON r.movie_id = bm.movie_id
LEFT JOIN bu ON r.user_id = bu.user_id
LEFT JOIN bg ON r.tagset IS NOT DISTINCT FROM bg.tagset
WHERE r.fold = 'test'"""
)


CURVE_SCHEMA = "penalty DOUBLE, rmse DOUBLE, n_scored BIGINT, is_best BOOLEAN"


def _curve(spark: SparkSession, source_dir: str, keys: list[str], method: str) -> DataFrame:
    """Test RMSE of sequential effects per penalty; stored, with the best score on the board."""
    train, test, _ = inputs.folds(spark, source_dir, attributes=GENRE in keys)
    curve = scores.penalty_curve(train, test, keys)
    _record_curve(spark, source_dir, method, curve, test)
    best = scores.best_of(curve)
    rows = [(x.penalty, x.rmse, x.n_scored, x == best) for x in curve]
    return publish(spark, source_dir, f"curves/{method}", spark.createDataFrame(rows, CURVE_SCHEMA).coalesce(1))


def _best_penalty(curve: DataFrame) -> float:
    return curve.where("is_best").first().penalty


def tune_movie_penalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the regularized movie bias for each of 41 penalties."""
    return _curve(spark, source_dir, [MOVIE], "reg_movie")


def tune_user_penalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the regularized user bias for each of 41 penalties."""
    return _curve(spark, source_dir, [USER], "reg_user")


def tune_genre_set_penalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the regularized genre-set bias for each of 41 penalties."""
    return _curve(spark, source_dir, [GENRE], "reg_genre_set")


def tune_movie_user_penalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared penalty for sequential movie then user biases; refit and store at the best one."""
    curve = _curve(spark, source_dir, [MOVIE, USER], "reg_movie_user")
    train, _, _ = inputs.folds(spark, source_dir)
    store_model(spark, source_dir, "reg_movie_user", AdditiveEffects([MOVIE, USER], penalty=_best_penalty(curve)).fit(train))
    return curve


def tune_movie_user_genre_penalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared penalty for sequential movie, user and genre-set biases."""
    return _curve(spark, source_dir, [MOVIE, USER, GENRE], "reg_movie_user_genre_set")


def store_model(spark: SparkSession, source_dir: str, name: str, model: AdditiveEffectsModel) -> AdditiveEffectsModel:
    """Store a fitted model as the current version of ``name`` and return what was stored."""
    folder = new_version(spark, source_dir, f"models/{name}")
    model.save(folder)
    make_current(spark, source_dir, f"models/{name}", folder)
    return AdditiveEffectsModel.load(spark, folder, model.keys, model.penalty)


def tuned_single_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie and the user bias tables, each at its own best penalty, stored as models."""
    train, _, _ = inputs.folds(spark, source_dir)
    tables = []
    for effect, key, tune in (("movie", MOVIE, tune_movie_penalty), ("user", USER, tune_user_penalty)):
        penalty = _best_penalty(tune(spark, source_dir))
        model = store_model(spark, source_dir, f"reg_{effect}", AdditiveEffects([key], penalty=penalty).fit(train))
        tables.append(
            model.table(key).select(
                F.lit(effect).alias("effect"), F.col(key).alias("id"), F.lit(penalty).alias("penalty"), "bias", "n_train"
            )
        )
    return tables[0].unionByName(tables[1])


def _sweep_sql(keys: list[str]) -> str:
    """Reference SQL of a sequential sweep: every penalty fitted separately."""
    parts = ["WITH " + FOLDED_FEATURES_CTE + ",\n" + PENALTY_GRID_CTE]
    joins = ""
    offset = ""
    for i, key in enumerate(keys):
        cond = f"r.{key} IS NOT DISTINCT FROM b{i}.{key}" if key == GENRE else f"r.{key} = b{i}.{key}"
        parts.append(
            f""",
b{i} AS (
  SELECT g.penalty, r.{key}, sum(r.rating - mu.mu{offset}) / (count(*) + g.penalty) AS b
  FROM r CROSS JOIN mu CROSS JOIN grid g{joins}
  WHERE r.fold = 'train'
  GROUP BY g.penalty, r.{key})"""
        )
        joins += f"\n  JOIN b{i} ON {cond} AND b{i}.penalty = g.penalty"
        offset += f" - b{i}.b"
    left_joins = joins.replace("\n  JOIN", "\n  LEFT JOIN")
    pred = "mu.mu" + "".join(f" + b{i}.b" for i in range(len(keys)))
    parts.append(
        f""",
e AS (
  SELECT g.penalty, r.rating - ({pred}) AS err
  FROM r CROSS JOIN mu CROSS JOIN grid g{left_joins}
  WHERE r.fold = 'test'),
c AS (SELECT penalty, sqrt(avg(err * err)) AS rmse, count(err) AS n_scored FROM e GROUP BY penalty)
SELECT penalty, rmse, n_scored,
       row_number() OVER (ORDER BY round(rmse, 10) ASC NULLS LAST, penalty) = 1 AS is_best
FROM c"""
    )
    return "".join(parts)


TUNE_MOVIE_PENALTY_SQL = _sweep_sql([MOVIE])
TUNE_USER_PENALTY_SQL = _sweep_sql([USER])
TUNE_GENRE_SET_PENALTY_SQL = _sweep_sql([GENRE])
TUNE_MOVIE_USER_PENALTY_SQL = _sweep_sql([MOVIE, USER])
TUNE_MOVIE_USER_GENRE_PENALTY_SQL = _sweep_sql([MOVIE, USER, GENRE])


def _tuned_effect_sql(effect: str, key: str) -> str:
    return f"""
SELECT '{effect}' AS effect, {key} AS id, penalty, sum(rating - mu.mu) / (count(*) + penalty) AS bias, count(*) AS n_train
FROM r CROSS JOIN mu CROSS JOIN (SELECT penalty FROM ({_sweep_sql([key])}) WHERE is_best)
WHERE fold = 'train' GROUP BY {key}, penalty"""


TUNED_SINGLE_EFFECTS_SQL = (
    "WITH " + FOLDED_FEATURES_CTE + _tuned_effect_sql("movie", MOVIE) + "\nUNION ALL" + _tuned_effect_sql("user", USER)
)


def fixed_penalty_model(spark: SparkSession, source_dir: str, penalty: float = FIXED_PENALTY):
    """Sequential movie, user and genre-set biases at a fixed penalty, fitted on train."""
    train, _, _ = inputs.folds(spark, source_dir, attributes=True)
    return AdditiveEffects([MOVIE, USER, GENRE], penalty=penalty).fit(train)


def fit_fixed_penalty_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and store the final bias tables at penalty 4.5; return them in one long table."""
    model = store_model(spark, source_dir, "fixed_penalty", fixed_penalty_model(spark, source_dir))
    names = {MOVIE: "movie", USER: "user", GENRE: "genre_set"}
    parts = [
        model.table(key).select(F.lit(name).alias("effect"), F.col(key).cast("string").alias("key_value"), "bias", "n_train")
        for key, name in names.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FIT_FIXED_PENALTY_EFFECTS_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + """,
t AS (SELECT * FROM r WHERE fold = 'train'),
bm AS (SELECT movie_id, sum(rating - mu.mu) / (count(*) + 4.5) AS b, count(*) AS n
       FROM t CROSS JOIN mu GROUP BY movie_id),
bu AS (SELECT t.user_id, sum(t.rating - mu.mu - bm.b) / (count(*) + 4.5) AS b, count(*) AS n
       FROM t CROSS JOIN mu JOIN bm ON t.movie_id = bm.movie_id GROUP BY t.user_id),
bg AS (SELECT t.tagset, sum(t.rating - mu.mu - bm.b - bu.b) / (count(*) + 4.5) AS b, count(*) AS n
       FROM t CROSS JOIN mu JOIN bm ON t.movie_id = bm.movie_id JOIN bu ON t.user_id = bu.user_id
       GROUP BY t.tagset)
SELECT 'movie' AS effect, CAST(movie_id AS VARCHAR) AS key_value, b AS bias, n AS n_train FROM bm
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), b, n FROM bu
UNION ALL SELECT 'genre_set', tagset, b, n FROM bg"""
)


def predict_validation_fixed_penalty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation predictions of the fixed-penalty movie, user and genre-set model."""
    _, _, validation = inputs.folds(spark, source_dir, attributes=True)
    predicted = fixed_penalty_model(spark, source_dir).transform(validation)
    return predicted.select(*RATING_OUT, "prediction")


PREDICT_VALIDATION_FIXED_PENALTY_SQL = (
    FIT_FIXED_PENALTY_EFFECTS_SQL.split("\nSELECT 'movie'")[0]
    + """
SELECT r.user_id, r.movie_id, r.rating, r.ts, mu.mu + bm.b + bu.b + bg.b AS prediction
FROM r CROSS JOIN mu
LEFT JOIN bm ON r.movie_id = bm.movie_id
LEFT JOIN bu ON r.user_id = bu.user_id
LEFT JOIN bg ON r.tagset IS NOT DISTINCT FROM bg.tagset
WHERE r.fold = 'validation'"""
)


def residuals_by_release_and_rating_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the fixed-penalty model errs on validation: per release year and rating year."""
    _, _, validation = inputs.folds(spark, source_dir, attributes=True)
    predicted = fixed_penalty_model(spark, source_dir).transform(validation)
    error = F.col("rating") - F.col("prediction")
    return predicted.groupBy("year_released", utc_year("ts").alias("year_rated")).agg(
        F.count("*").alias("n_total"),
        F.count(error).alias("n_scored"),
        F.avg(error).alias("mean_error"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


RESIDUALS_BY_RELEASE_AND_RATING_YEAR_SQL = (
    PREDICT_VALIDATION_FIXED_PENALTY_SQL.replace(
        "SELECT r.user_id, r.movie_id, r.rating, r.ts, mu.mu + bm.b + bu.b + bg.b AS prediction",
        f"""SELECT year_released, year_rated, count(*) AS n_total, count(error) AS n_scored,
       avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM (SELECT r.year_released, {UTC_YEAR_EXPR} AS year_rated, r.rating - (mu.mu + bm.b + bu.b + bg.b) AS error""",
    )
    + ")\nGROUP BY year_released, year_rated"
)


def yearly_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error of the fixed-penalty model per year, each year predicted from all earlier ones."""
    rows = inputs.usable(spark, source_dir).select("user_id", "movie_id", "rating", utc_year("ts").alias("year"))
    tagsets = movie_attributes(tables.movies(spark, source_dir)).select("movie_id", "tagset")
    return backtest.yearly_backtest(rows, FIXED_PENALTY, tagsets)


YEARLY_BACKTEST_SQL = (
    "WITH "
    + FOLDED_FEATURES_CTE
    + f""",
y AS (SELECT *, {UTC_YEAR_EXPR} AS year FROM r),
e AS (SELECT a.year AS till, y.* FROM (SELECT DISTINCT year FROM y) a JOIN y ON y.year < a.year),
means AS (SELECT till, avg(rating) AS mu, count(*) AS n_train FROM e GROUP BY till),
bm AS (SELECT till, movie_id, sum(rating - mu) / (count(*) + 4.5) AS b FROM e JOIN means USING (till) GROUP BY till, movie_id),
bu AS (SELECT till, user_id, sum(rating - mu - bm.b) / (count(*) + 4.5) AS b
       FROM e JOIN means USING (till) JOIN bm USING (till, movie_id) GROUP BY till, user_id),
bg AS (SELECT till, tagset, sum(rating - mu - bm.b - bu.b) / (count(*) + 4.5) AS b
       FROM e JOIN means USING (till) JOIN bm USING (till, movie_id) JOIN bu USING (till, user_id) GROUP BY till, tagset),
p AS (SELECT y.year, n_train, rating - means.mu AS off, rating - (means.mu + bm.b + bu.b + bg.b) AS err
      FROM y LEFT JOIN means ON means.till = year
      LEFT JOIN bm ON bm.till = year AND bm.movie_id = y.movie_id
      LEFT JOIN bu ON bu.till = year AND bu.user_id = y.user_id
      LEFT JOIN bg ON bg.till = year AND bg.tagset IS NOT DISTINCT FROM y.tagset)
SELECT year, coalesce(max(n_train), 0) AS n_train, count(*) AS n_total, count(err) AS n_scored,
       sqrt(avg(err * err)) AS rmse, sqrt(avg(CASE WHEN err IS NOT NULL THEN off * off END)) AS mean_rmse
FROM p GROUP BY year"""
)

# Leaderboard order: the fitting order of the study.
LEADERBOARD_ORDER = (
    ("mean", []),
    ("movie", [MOVIE]),
    ("user", [USER]),
    ("age", [AGE]),
    ("release_year", [RELEASE]),
    ("genre_set", [GENRE]),
    ("reg_genre_set", [GENRE]),
    ("movie_user", [MOVIE, USER]),
    ("movie_user_genre_set", [MOVIE, USER, GENRE]),
    ("reg_movie", [MOVIE]),
    ("reg_user", [USER]),
    ("reg_movie_user", [MOVIE, USER]),
    ("reg_movie_user_genre_set", [MOVIE, USER, GENRE]),
)


LEADERBOARD_SCHEMA = (
    "position INT, method STRING, penalty DOUBLE, rmse DOUBLE, n_scored BIGINT, n_total BIGINT"
)


def leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """All effect models fitted on the fixed train fold and scored on test."""
    train, test, _ = inputs.folds(spark, source_dir, attributes=True)
    return leaderboard_of(spark, train, test)


def leaderboard_of(spark: SparkSession, train: DataFrame, test: DataFrame) -> DataFrame:
    """All effect models scored on ``test``, one row each in fitting order.

    Both inputs carry ``user_id, movie_id, rating, year_diff, year_released,
    tagset``. The ratings are read three times: for sums per movie and age, from
    which four effects follow, for sums per user, and for the models that combine
    movie and user. Only scores reach the driver.
    """
    keys = [MOVIE, USER, AGE, RELEASE, GENRE]
    rows = scores.centred(train, test, keys)
    ensure_checkpoint_dir(spark)
    cells = scores.key_sums(rows, MOVIE, AGE, RELEASE, GENRE).checkpoint()
    movie_sums = scores.add_up(cells, MOVIE)
    sums = {key: scores.key_sums(rows, key) if key == USER else scores.add_up(cells, key) for key in keys}
    single = {key: scores.single_effect_scores(table) for key, table in sums.items()}
    joint = scores.joint_scores(rows, movie_sums, MOVIE, USER, GENRE)
    n_total, squares = cells.agg(F.sum("m"), F.sum("q")).first()
    curves = {
        "mean": [scores.Score(0.0, (squares / n_total) ** 0.5 if n_total else None, n_total or 0)],
        "movie_user": [joint.two_independent],
        "movie_user_genre_set": [joint.three_independent],
        "reg_movie_user": joint.two,
        "reg_movie_user_genre_set": joint.three,
    }
    board = []
    for position, (method, used) in enumerate(LEADERBOARD_ORDER, start=1):
        curve = curves.get(method) or single[used[0]]
        regularized = method.startswith("reg_")
        best = scores.best_of(curve) if regularized else curve[0]
        board.append((position, method, best.penalty if regularized else None, best.rmse, best.n_scored, n_total or 0))
    return spark.createDataFrame(board, LEADERBOARD_SCHEMA)


def effects_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the effect-model leaderboard as a table and return it."""
    board = publish(spark, source_dir, "leaderboard", leaderboard(spark, source_dir).coalesce(1))
    record_scores(spark, source_dir, [(r.method, FOLD_TEST, r.penalty, r.rmse, r.n_scored, r.n_total) for r in board.collect()])
    return board
