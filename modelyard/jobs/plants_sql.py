"""DuckDB reference queries for the plant jobs that have a closed-form solution."""

from modelyard.jobs.inputs_sql import MEASURED_PLANTS_CTE, draw

_LABELLED_PLANTS_CTE = f"""{MEASURED_PLANTS_CTE},
identified AS (
    SELECT specimen_id, species, sepal_length AS y, sepal_width AS a, petal_length AS b, petal_width AS c,
           {draw("42", "specimen_id")} < 0.7 AS trains
    FROM measured WHERE species IS NOT NULL)"""

_COVARIANCES = ", ".join(
    f"array_value(covar_pop({x}, a), covar_pop({x}, b), covar_pop({x}, c)) AS with_{x}"
    for x in "abcy"
)

_MOMENTS = f"avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c, {_COVARIANCES}"

# Least squares on three features, solved by applying Cramer's rule to their covariance matrix.
_PREDICTION = """
    mean_y + ((a - mean_a) * array_dot_product(with_y, array_cross_product(with_b, with_c))
              + (b - mean_b) * array_dot_product(with_y, array_cross_product(with_c, with_a))
              + (c - mean_c) * array_dot_product(with_y, array_cross_product(with_a, with_b)))
             / array_dot_product(with_a, array_cross_product(with_b, with_c))"""

_SCORED_CTE = f"""{_LABELLED_PLANTS_CTE},
moments AS (SELECT {_MOMENTS} FROM identified WHERE trains HAVING count(*) > 0),
scored AS (
    SELECT specimen_id, species, trains, y AS actual, {_PREDICTION} AS prediction,
           (actual - prediction) ** 2 AS squared_error
    FROM identified, moments)"""

CROSS_VALIDATED_ERRORS = f"""
WITH {MEASURED_PLANTS_CTE},
dealt AS (
    SELECT sepal_length AS y, sepal_width AS a, petal_length AS b, petal_width AS c,
           floor(5 * ({draw("folds", "specimen_id")}))::INT AS fold
    FROM measured),
moments AS (
    SELECT held.fold, count(*) AS n_train, {_MOMENTS}
    FROM (SELECT DISTINCT fold FROM dealt) held JOIN dealt ON dealt.fold != held.fold GROUP BY held.fold)
SELECT fold, n_train, count(*) AS n_test, avg((y - ({_PREDICTION})) ** 2) AS mse
FROM dealt JOIN moments USING (fold) GROUP BY fold, n_train
"""

HOLDOUT_ERRORS = (
    f"WITH {_SCORED_CTE} SELECT * EXCLUDE (trains) FROM scored WHERE NOT trains"
)

REGRESSION_REPORT = f"""
SELECT species, count(*) AS n_rows, avg(abs(actual - prediction)) AS mae, avg(squared_error) AS mse, sqrt(mse) AS rmse,
       if(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2,
       if(min(actual) < max(actual), regr_slope(prediction, actual), NULL) AS slope,
       if(min(actual) < max(actual), regr_intercept(prediction, actual), NULL) AS intercept
FROM ({HOLDOUT_ERRORS}) GROUP BY species
"""

HOLDOUT_MSE = (
    f"SELECT count(*) AS n_rows, avg(squared_error) AS mse FROM ({HOLDOUT_ERRORS})"
)

TREND_LINE = f"""
SELECT count(*) AS n_rows, regr_slope(prediction, actual) AS slope, regr_intercept(prediction, actual) AS intercept
FROM ({HOLDOUT_ERRORS})
"""

MODEL_GCV = f"""
WITH {_SCORED_CTE}
SELECT count(*) AS n_rows, avg(squared_error) AS mse, if(n_rows > 4, mse / (1 - 4 / n_rows) ** 2, NULL) AS gcv
FROM scored WHERE trains HAVING count(*) > 0
"""

KNN_PREDICT = f"""
WITH {_LABELLED_PLANTS_CTE},
nearest AS (
    SELECT test.specimen_id,
           min({{'distance': round((test.a - train.a) ** 2 + (test.b - train.b) ** 2 + (test.c - train.c) ** 2, 6),
                'id': train.specimen_id, 'species': train.species, 'y': train.y}}, 5) AS five
    FROM identified AS test JOIN identified AS train ON train.trains AND NOT test.trains GROUP BY ALL)
SELECT specimen_id, five[1].id AS nearest_id, five[-1].distance AS last_distance,
       list_min([{{'rarity': -len([m FOR m IN five IF m.species = n.species]), 'name': n.species}} FOR n IN five]).name
           AS predicted_species,
       list_avg([n.y FOR n IN five]) AS predicted_length
FROM nearest
"""
