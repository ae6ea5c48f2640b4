"""Regression, classification and anomaly detection on plant measurements."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, lit, sort_array

from modelyard.functions.columns import map_lookup
from modelyard.functions.numbers import is_finite, squared_error
from modelyard.jobs import inputs
from modelyard.jobs.inputs import (
    MEASUREMENTS,
    PLANT_FEATURES,
    PLANT_NUMBERS,
    PLANT_TARGET,
)
from modelyard.models.base import FittedModel, NoRowsError, save_and_reload
from modelyard.models.boosting import BoostingSettings, fit_boosted_trees
from modelyard.models.chain import Chain, fit_chain
from modelyard.models.components import fit_principal_axes
from modelyard.models.cut_forest import fit_cut_forest
from modelyard.models.elastic_net import FoldMoments
from modelyard.models.features import find_levels, fit_imputer, fit_standardizer
from modelyard.models.inferred import infer_channel
from modelyard.models.linear import fit_linear
from modelyard.models.logistic import fit_logistic
from modelyard.models.neighbors import predict_by_neighbors
from modelyard.models.robust_linear import QuantileLoss, fit_robust_linear
from modelyard.models.splines import fit_splines
from modelyard.models.store import ModelStore
from modelyard.operators import metrics
from modelyard.operators.splits import (
    TRAIN_TEST,
    TRAIN_VALIDATION_TEST,
    in_split,
    weighted_split,
)
from modelyard.plans.parallel import parallel_map
from modelyard.plans.sizing import create_local_dataframe, repartition_if_small
from modelyard.plans.workspace import (
    materialize_as_parquet,
    discard,
    resolve_output_folder,
)

KEY = "specimen_id"
BOOSTING = BoostingSettings(
    "squared", num_round=100, max_depth=5, eta=0.2, subsample=0.8, patience=5
)
SPECIES_PENALTY = 0.0001
CHAIN_PENALTY = 0.01
CHANNEL_PENALTY = 0.001
SEGMENT_BOOSTING = BoostingSettings(
    "squared", num_round=100, max_depth=5, eta=0.2, min_improvement=0.005
)
SEGMENT_PENALTY = 0.001
MAX_CONCURRENT_SEGMENTS = 6
INFERRED_TERM_SCHEMA = (
    "term string, inferred_type string, coefficient double, n_rows bigint"
)
GCV_SCHEMA = "n_rows bigint, mse double, gcv double"
FOLD_SCHEMA = "fold int, n_train bigint, n_test bigint, mse double"
# Quantile losses for the median and the bounds of an 80% prediction interval, each smoothed over 0.1 mm.
INTERVAL = {
    "lower": QuantileLoss(0.1, 0.01),
    "median": QuantileLoss(0.5, 0.01),
    "upper": QuantileLoss(0.9, 0.01),
}


def _split_labelled_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 70/30 train/test split of the specimens with complete measurements and a known species."""
    return weighted_split(inputs.read_labelled_plants(spark, data_dir), KEY, TRAIN_TEST)


@inputs.handle_empty_training_data("term string, coefficient double, n_rows bigint")
def linear_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress sepal length on the other measurements and species, and return the least-squares coefficients."""
    model = fit_linear(
        _split_labelled_plants(spark, data_dir), PLANT_TARGET, PLANT_FEATURES
    )
    resolve_output_folder(spark, output_dir, "plant-regression").save_model(
        "model", model
    )
    return model.term_table(spark).select(
        "term", "coefficient", lit(model.n_rows).cast("bigint").alias("n_rows")
    )


@inputs.handle_empty_training_data(INFERRED_TERM_SCHEMA)
def train_on_inferred_channel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str | None = PLANT_TARGET,
) -> DataFrame:
    """Infer the train channel's schema, fit a ridge model on all non-target columns and return its coefficients.

    The saved model includes the parser, so it can score raw lines.
    """
    if not target:
        raise ValueError("no target is set")
    parser, lines = infer_channel(
        inputs.stored_files(spark, data_dir), "flowers/train/"
    )
    if parser.kinds.get(target) != "number":
        raise NoRowsError(f"the channel has no column of numbers named {target}")
    features = [name for name in parser.kinds if name != target]
    model = fit_linear(parser.transform(lines), target, features, CHANNEL_PENALTY)
    resolve_output_folder(spark, output_dir, "inferred-channel").save_model(
        "model", Chain([parser, model])
    )
    inferred_type = map_lookup(col("column"), parser.kinds, "string").alias(
        "inferred_type"
    )
    n_rows = lit(model.n_rows).cast("bigint").alias("n_rows")
    return model.term_table(spark).select("term", inferred_type, "coefficient", n_rows)


@inputs.handle_empty_training_data(
    "specimen_id bigint, species string, actual double, prediction double, squared_error double"
)
def holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sepal length on the other measurements and return each holdout specimen's squared error."""
    df = _split_labelled_plants(spark, data_dir)
    actual = col(PLANT_TARGET)
    prediction = col("prediction")
    model = fit_linear(df.filter(in_split("train")), PLANT_TARGET, PLANT_NUMBERS)
    return model.transform(df.filter(in_split("test"))).select(
        KEY,
        "species",
        actual.alias("actual"),
        prediction,
        squared_error(actual, prediction).alias("squared_error"),
    )


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear model's holdout metrics and predicted-vs-actual trend line for each species."""
    return _build_holdout_report(spark, data_dir, by=["species"]).drop("n_judged")


def holdout_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's mean squared error on the full holdout set."""
    return _build_holdout_report(spark, data_dir).select("n_rows", "mse")


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares fit of predicted vs. actual on the full holdout set; a perfect model has slope 1."""
    return _build_holdout_report(spark, data_dir).select("n_rows", "slope", "intercept")


def _build_holdout_report(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    return metrics.regression_report(
        holdout_errors(spark, data_dir), col("actual"), col("prediction"), by
    )


@inputs.handle_empty_training_data(GCV_SCHEMA)
def model_gcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the linear model's out-of-sample error by generalised cross-validation on the training set."""
    model = fit_linear(
        _split_labelled_plants(spark, data_dir).filter(in_split("train")),
        PLANT_TARGET,
        PLANT_NUMBERS,
    )
    gcv = metrics.generalized_cross_validation(
        model.mse, model.n_rows, len(PLANT_NUMBERS) + 1
    )
    return create_local_dataframe(spark, [(model.n_rows, model.mse, gcv)], GCV_SCHEMA)


@inputs.handle_empty_training_data(FOLD_SCHEMA)
def cross_validated_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation of the least-squares model in a single pass and return each fold's MSE."""
    folds = FoldMoments.of(
        inputs.read_measured_plants(spark, data_dir),
        PLANT_TARGET,
        PLANT_NUMBERS,
        col(KEY),
    )
    (least_squares,) = folds.candidates([0.0])
    return create_local_dataframe(spark, least_squares.errors, FOLD_SCHEMA)


@inputs.handle_empty_training_data(
    "specimen_id bigint, split string, actual double, lower double, median double, upper double"
)
def prediction_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each specimen's median sepal length and an 80% prediction interval using quantile regression.

    The three models share the same passes over the data. Predictions are sorted to correct quantile crossing.
    """
    output = resolve_output_folder(spark, output_dir, "plant-intervals")
    df = _split_labelled_plants(spark, data_dir)
    fit_results = fit_robust_linear(
        df.filter(in_split("train")),
        PLANT_TARGET,
        PLANT_FEATURES,
        list(INTERVAL.values()),
    )
    fits = dict(zip(INTERVAL, fit_results))
    report = {
        name: {"converged": fit.converged, "passes": fit.passes}
        for name, fit in fits.items()
    }
    output.write_json("fit.json", report)
    predictions = array(
        *[
            save_and_reload(fit.model, output, name).form.value()
            for name, fit in fits.items()
        ]
    )
    quantile_columns = [
        col("ordered")[index].alias(name) for index, name in enumerate(INTERVAL)
    ]
    scored = df.withColumn("ordered", sort_array(predictions))
    return scored.select(
        KEY, "split", col(PLANT_TARGET).alias("actual"), *quantile_columns
    )


def multiclass_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the species of every measured specimen, including unlabelled ones."""
    df = weighted_split(inputs.read_measured_plants(spark, data_dir), KEY, TRAIN_TEST)
    try:
        model = fit_logistic(
            df.filter(in_split("train")), "species", MEASUREMENTS, SPECIES_PENALTY
        )
        scored = save_and_reload(
            model, resolve_output_folder(spark, output_dir, "species-model")
        ).transform(df)
    except NoRowsError:
        scored = df.withColumns(
            {
                "predicted": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    return scored.select(
        KEY, "split", "species", "predicted", col("confidence").alias("probability")
    )


def _read_plants_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.plants(spark, data_dir).filter(is_finite(col(PLANT_TARGET)))


@inputs.handle_empty_training_data(
    "specimen_id bigint, split string, actual double, prediction double",
    _read_plants_with_target,
)
def boosted_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict sepal length with boosted trees, using early stopping on the validation split."""
    output = resolve_output_folder(spark, output_dir, "plant-boosting")
    df = weighted_split(
        _read_plants_with_target(spark, data_dir), KEY, TRAIN_VALIDATION_TEST
    )
    train = df.filter(in_split("train"))
    validation = df.filter(in_split("validation"))
    model = fit_boosted_trees(
        train, validation, col(PLANT_TARGET), PLANT_FEATURES, col(KEY), BOOSTING
    )
    output.write_json("progress.json", [asdict(progress) for progress in model.history])
    scored = save_and_reload(model, output).transform(df)
    return scored.select(KEY, "split", col(PLANT_TARGET).alias("actual"), "prediction")


@inputs.handle_empty_training_data(
    "specimen_id bigint, nearest_id bigint, last_distance double, predicted_species string, predicted_length double"
)
def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test specimen's species and sepal length from its five nearest neighbours in the training set."""
    df = _split_labelled_plants(spark, data_dir)
    train = df.filter(in_split("train"))
    test = df.filter(in_split("test")).select(KEY, *PLANT_NUMBERS)
    return predict_by_neighbors(
        train, test, KEY, PLANT_NUMBERS, 5, vote_on="species", average=PLANT_TARGET
    ).select(
        KEY,
        col("neighbors")[0][KEY].alias("nearest_id"),
        array_max("neighbors.distance").alias("last_distance"),
        col("vote").alias("predicted_species"),
        col("mean").alias("predicted_length"),
    )


@inputs.handle_empty_training_data(
    "specimen_id bigint, pc1 double, pc2 double, explained_share double"
)
def principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project every measured specimen onto the first two principal components."""
    df = inputs.read_measured_plants(spark, data_dir).withColumn(
        "vector", array(*MEASUREMENTS)
    )
    fitted = fit_principal_axes(df, len(MEASUREMENTS), n_axes=2)
    model = save_and_reload(
        fitted, resolve_output_folder(spark, output_dir, "plant-axes")
    )
    return model.transform(df).select(
        KEY,
        col("components")[0].alias("pc1"),
        col("components")[1].alias("pc2"),
        lit(model.explained_share).cast("double").alias("explained_share"),
    )


@inputs.handle_empty_training_data("specimen_id bigint, anomaly_score double")
def random_cut_anomaly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each measured specimen using a random cut forest of 100 trees."""
    df = inputs.read_measured_plants(spark, data_dir)
    fitted = fit_cut_forest(df, KEY, list(MEASUREMENTS))
    forest = save_and_reload(
        fitted, resolve_output_folder(spark, output_dir, "cut-forest")
    )
    return forest.transform(repartition_if_small(df, KEY)).select(KEY, "anomaly_score")


def chained_model_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw specimens with a saved pipeline: imputer, scaler and ridge model with one-hot encoded species."""
    df = weighted_split(inputs.plants(spark, data_dir), KEY, TRAIN_TEST)
    stages = [
        partial(fit_imputer, columns=PLANT_NUMBERS),
        partial(fit_standardizer, columns=PLANT_NUMBERS),
        partial(
            fit_linear,
            target=PLANT_TARGET,
            features=PLANT_FEATURES,
            penalty=CHAIN_PENALTY,
        ),
    ]
    try:
        chain = fit_chain(
            df.filter(in_split("train") & is_finite(col(PLANT_TARGET))), *stages
        )
        scored = save_and_reload(
            chain, resolve_output_folder(spark, output_dir, "plant-chain")
        ).transform(df)
    except NoRowsError:
        scored = df.withColumn("prediction", lit(None).cast("double"))
    return scored.select(KEY, "split", "prediction")


def route_by_species(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one sepal length model per species, then score each specimen with the model for its species.

    Species are sorted by name and assigned boosted trees, ridge regression or splines round-robin. A specimen whose
    species is null or has no training rows gets no prediction.
    """
    df = weighted_split(inputs.read_measured_plants(spark, data_dir), KEY, TRAIN_TEST)
    # Sort by species so each fit can skip Parquet row groups that contain only other species.
    train = materialize_as_parquet(
        df.filter(in_split("train")).sortWithinPartitions("species")
    )
    trainers = cycle(
        [
            lambda segment: fit_boosted_trees(
                segment,
                None,
                col(PLANT_TARGET),
                PLANT_NUMBERS,
                col(KEY),
                SEGMENT_BOOSTING,
            ),
            lambda segment: fit_linear(
                segment, PLANT_TARGET, PLANT_NUMBERS, SEGMENT_PENALTY
            ),
            lambda segment: fit_splines(segment, PLANT_TARGET, PLANT_NUMBERS, degree=2),
        ]
    )
    species_trainers = dict(zip(find_levels(train, ["species"])["species"], trainers))

    def fit(species: str) -> FittedModel:
        return species_trainers[species](train.filter(col("species") == species))

    models = dict(
        zip(
            species_trainers,
            parallel_map(spark, fit, species_trainers, MAX_CONCURRENT_SEGMENTS),
        )
    )
    discard(train)
    store = ModelStore(
        resolve_output_folder(spark, output_dir, "species-models") / "models"
    ).write(models)
    scored = store.score(df.drop(PLANT_TARGET), "species", KEY)
    return scored.select(KEY, "split", "species", "model_kind", "prediction")
