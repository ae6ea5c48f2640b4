"""Hyperparameter tuning and model selection jobs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from modelyard import deployment
from modelyard.jobs import inputs
from modelyard.jobs.inputs import MEASUREMENTS, PLANT_FEATURES, PLANT_TARGET
from modelyard.models.base import NoRowsError
from modelyard.models.cell_means import predict_cell_means, train_cell_means
from modelyard.models.chain import Chain
from modelyard.models.custom import CustomEstimator
from modelyard.models.features import MissingTextNormalizer
from modelyard.models.linear import LinearModel, PolynomialRidge
from modelyard.operators.splits import TRAIN_TEST, exact_split, in_split, weighted_split
from modelyard.plans.folders import Folder
from modelyard.plans.parallel import parallel_map
from modelyard.plans.workspace import materialize_as_parquet, resolve_output_folder
from modelyard.sources.tables import PLANT_FEATURE_SCHEMA
from modelyard.tuning import auto
from modelyard.tuning.logged import LogTuner
from modelyard.tuning.ranges import (
    Categorical,
    Continuous,
    Integer,
    Settings,
    grid_search,
    random_search,
)
from modelyard.tuning.tuner import Tuner

MAX_DEGREE = 3
RIDGE_SPACE = {
    "penalty": Continuous(1e-4, 1, logarithmic=True),
    "degree": Integer(1, MAX_DEGREE),
    "species": Categorical([True, False]),
}
N_RIDGE_TRIALS = 9
PARENT_GRID = {"degree": [1, 2], "log_penalty": [-3, -1, 1]}
WIDER_GRID = {"degree": [1, 2, 3], "log_penalty": [-3, -2, -1, 0, 1]}
CELL_GRID = {"resolution": [0.5, 1.0, 2.0], "smoothing": [0.01, 0.1, 1.0]}
# Regexes the tuner uses to extract error metrics from each trial's log.
ERROR_METRIC_PATTERNS = {"mse": r"mse: ([0-9\.]+)", "mae": r"mae: ([0-9\.]+)"}


def _make_ridge_fitter(
    spark: SparkSession, data_dir: str
) -> Callable[..., tuple[LinearModel | None, float | None]]:
    """Return ``PolynomialRidge.fit`` for sepal length, or a no-op if the training or validation set is empty."""
    split_df = weighted_split(
        inputs.read_measured_plants(spark, data_dir), "specimen_id", TRAIN_TEST
    )
    train_df = split_df.filter(in_split("train"))
    validation_df = split_df.filter(in_split("test"))
    try:
        return PolynomialRidge(
            train_df, validation_df, PLANT_TARGET, PLANT_FEATURES, MAX_DEGREE
        ).fit
    except NoRowsError:
        return lambda *_, **__: (None, None)


def ridge_tune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a random search over a ridge model's penalty, degree and use of the species feature."""
    fit = _make_ridge_fitter(spark, data_dir)
    tuner = Tuner(
        resolve_output_folder(spark, output_dir, "ridge-search"), minimize=True
    )
    tuner.run(
        random_search(RIDGE_SPACE, N_RIDGE_TRIALS),
        lambda settings: fit(
            settings["penalty"], settings["degree"], use_text=settings["species"]
        ),
    )
    trials = tuner.write_table("penalty double, degree int, species boolean")
    renamed = trials.withColumnsRenamed(
        {"species": "use_species", "objective": "validation_mse"}
    )
    return renamed.select(
        "trial", "penalty", "degree", "use_species", "validation_mse", "is_best"
    )


def warm_start_tune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a small ridge grid search, then warm-start a wider search that skips completed trials."""
    output = resolve_output_folder(spark, output_dir, "warm-start")
    fit_ridge = _make_ridge_fitter(spark, data_dir)

    def fit(settings: Settings) -> tuple[LinearModel | None, float | None]:
        return fit_ridge(
            10.0 ** settings["log_penalty"], settings["degree"], use_text=False
        )

    Tuner(output / "parent", minimize=True).run(grid_search(PARENT_GRID), fit)
    tuner = Tuner(output / "continued", minimize=True)
    tuner.inherit(output / "parent")
    tuner.run(grid_search(WIDER_GRID), fit)
    trials = tuner.write_table(
        "log_penalty int, degree int", tie_break=["degree", "log_penalty"]
    )
    return trials.select(
        "log_penalty",
        "degree",
        "origin",
        col("objective").alias("validation_mse"),
        "is_best",
    )


def _tune_cell_means(
    spark: SparkSession, data_dir: str, folder: Folder
) -> tuple[LogTuner, DataFrame]:
    split_df = materialize_as_parquet(
        exact_split(
            inputs.read_labelled_plants(spark, data_dir), "specimen_id", 0.7, seed=None
        )
    )
    estimator = CustomEstimator(
        train_cell_means,
        predict_cell_means,
        target=PLANT_TARGET,
        features=PLANT_FEATURES,
    )
    tuner = LogTuner(folder, ERROR_METRIC_PATTERNS, objective="mse", minimize=True)
    tuner.tune(estimator, split_df, grid_search(CELL_GRID))
    return tuner, tuner.write_table("resolution double, smoothing double")


def custom_estimator_tune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a custom estimator for sepal length using each trial's last logged validation errors."""
    _, trials = _tune_cell_means(
        spark, data_dir, resolve_output_folder(spark, output_dir, "custom-search")
    )
    return trials.select("trial", *CELL_GRID, *ERROR_METRIC_PATTERNS, "is_best")


def tune_and_deploy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the custom estimator, deploy the best model and score the stream of raw CSV and JSON requests."""
    output = resolve_output_folder(spark, output_dir, "custom-deployment")
    tuner, _ = _tune_cell_means(spark, data_dir, output / "search")
    best_pipeline = Chain([MissingTextNormalizer(["species"]), tuner.best_model()])
    deployment.publish(best_pipeline, StructType.fromDDL(PLANT_FEATURE_SCHEMA), output)
    responses = deployment.serve(
        output, inputs.stream_plant_requests(spark, data_dir)
    ).catch_up()
    setting_columns = [
        lit(value).alias(name) for name, value in tuner.best().settings.items()
    ]
    return responses.select("invocation_id", "row_no", *setting_columns, "prediction")


def auto_ml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank candidate models for three targets: offer acceptance, sepal length and species."""
    output = resolve_output_folder(spark, output_dir, "auto-ml")
    plants = inputs.plants(spark, data_dir)
    problems = {
        "y": (
            inputs.labelled_contacts(spark, data_dir),
            "contact_id",
            inputs.CONTACT_FEATURES,
        ),
        PLANT_TARGET: (plants, "specimen_id", PLANT_FEATURES),
        "species": (plants, "specimen_id", MEASUREMENTS),
    }

    def rank_models(target: str) -> DataFrame:
        df, id_column, features = problems[target]
        return auto.auto_ml(df, id_column, target, features, output / target)

    return reduce(
        DataFrame.unionByName, parallel_map(spark, rank_models, problems, len(problems))
    )
