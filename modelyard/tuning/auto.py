"""Automatic model selection: infer the task from the target, then rank a few model families on a validation set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    count_distinct,
    count_if,
    element_at,
    lit,
)

from modelyard.functions.columns import col, complex_literal, split_numeric_columns
from modelyard.functions.numbers import is_finite
from modelyard.models.chain import Chain
from modelyard.models.features import (
    FeatureSpace,
    Vectorizer,
    find_levels,
    fit_imputer,
    level_index,
)
from modelyard.models.linear import fit_linear
from modelyard.models.logistic import fit_logistic
from modelyard.operators.metrics import area_under_roc, mean_squared_error
from modelyard.operators.splits import TRAIN_TEST, in_split, weighted_split
from modelyard.plans.folders import Folder
from modelyard.plans.sizing import in_fixed_layout, create_local_dataframe
from modelyard.plans.workspace import materialize
from modelyard.tuning.ranges import Settings, grid_search
from modelyard.tuning.tuner import Tuner

METRICS = {"regression": "mse", "binary": "auc", "multiclass": "accuracy"}
LINEAR = "linear model, L2 penalty 0.0001"
LINEAR_PENALTY = 0.0001
# Tree-based candidates as (regressor, classifier, hyperparameters).
TREES = {
    "decision tree, depth 8": (
        DecisionTreeRegressor,
        DecisionTreeClassifier,
        dict(maxDepth=8, minInstancesPerNode=5),
    ),
    "random forest, 20 trees, depth 7": (
        RandomForestRegressor,
        RandomForestClassifier,
        dict(maxDepth=7, numTrees=20),
    ),
}
# A random forest caches several hundred bytes per training row, so cap rows per task at this multiple of the default.
TASK_GROWTH = 10
RANKING_SCHEMA = """
    target string, candidate_rank int, task string, metric string, n_validation bigint,
    candidate string, objective double
"""


@dataclass(eq=False)
class AutoModel(Chain):
    """A pipeline of preprocessing stages and a fitted model that scores raw rows.

    Adds ``prediction``: a number for regression, or the most probable of ``classes`` for classification, in which
    case ``probabilities`` is added too.
    """

    classes: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        scored = super()._transform(df)
        if not self.classes:
            return scored.select(*map(col, df.columns), "prediction")
        if "probabilities" not in scored.columns:
            scored = scored.withColumn("probabilities", vector_to_array("probability"))
        argmax = array_position("probabilities", array_max("probabilities")).cast("int")
        predicted_class = element_at(
            complex_literal(self.classes, "array<string>"), argmax
        )
        return scored.select(
            *map(col, df.columns), "probabilities", predicted_class.alias("prediction")
        )


def auto_ml(
    df: DataFrame, key: str, target: str, features: Sequence[str], folder: Folder
) -> DataFrame:
    """Train the candidates on 70% of the rows, validate on the rest and return their ranking (``RANKING_SCHEMA``).

    Rows with a null or non-finite target are dropped; rows with missing features are kept. The ranking and the best
    model, including its preprocessing, are saved to ``folder``. Use ``load_best_model`` to load the model.
    """
    is_regression = bool(split_numeric_columns(df, [target])[0])
    numeric_cols, categorical_cols = split_numeric_columns(df, features)
    valid_df = df.filter(
        is_finite(col(target)) if is_regression else col(target).isNotNull()
    )
    split_df = weighted_split(
        valid_df.select(key, *map(col, [target, *features])), key, TRAIN_TEST
    )
    n_classes = lit(0) if is_regression else count_distinct(col(target))
    split_counts = [count_if(in_split(name)) for name in TRAIN_TEST]
    n_train, n_validation, n_classes = split_df.agg(*split_counts, n_classes).first()
    task = (
        "regression" if is_regression else "binary" if n_classes == 2 else "multiclass"
    )

    split_df = materialize(in_fixed_layout(split_df, n_train, key, growth=TASK_GROWTH))
    train_df = split_df.filter(in_split("train"))
    validation_df = split_df.filter(in_split("test"))
    imputer = fit_imputer(train_df, numeric_cols)
    levels = find_levels(
        train_df, categorical_cols if is_regression else [target, *categorical_cols]
    )
    classes = levels.pop(target, [])
    vectorizer = Vectorizer(FeatureSpace(numeric_cols, levels))
    imputed_df = imputer.transform(train_df)
    label = col(target) if is_regression else level_index(target, classes) - 1
    label_metadata = (
        {}
        if is_regression
        else {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    )
    label = label.cast("double").alias("label", metadata=label_metadata)
    vectors = materialize(vectorizer.transform(imputed_df).select("features", label))

    def fit_candidate(settings: Settings) -> tuple[AutoModel | None, float | None]:
        if n_train == 0:
            return None, None
        if settings["candidate"] == LINEAR:
            stages = [
                (fit_linear if is_regression else fit_logistic)(
                    imputed_df, target, features, LINEAR_PENALTY
                )
            ]
        else:
            regressor, classifier, tree_params = TREES[settings["candidate"]]
            stages = [
                vectorizer,
                (regressor if is_regression else classifier)(seed=0, **tree_params).fit(
                    vectors
                ),
            ]
        model = AutoModel([imputer, *stages], classes)
        return model, _objective(task, model.transform(validation_df), target, classes)

    tuner = Tuner(folder / "search", minimize=is_regression)
    tuner.run(grid_search({"candidate": [LINEAR, *TREES]}), fit_candidate)
    ranked = tuner.ranked(tie_break=["candidate"])
    folder.write_json(
        "winner.json",
        {
            "candidate": ranked[0].settings["candidate"],
            "model_path": ranked[0].model_path,
        },
    )
    ranking = [
        (
            target,
            rank,
            task,
            METRICS[task],
            n_validation,
            trial.settings["candidate"],
            trial.objective,
        )
        for rank, trial in enumerate(ranked, start=1)
    ]
    return folder.write_table(
        "ranking",
        create_local_dataframe(df.sparkSession, ranking, RANKING_SCHEMA).coalesce(1),
    )


def load_best_model(folder: Folder) -> AutoModel:
    return AutoModel.load(folder.read_json("winner.json")["model_path"])


def _objective(
    task: str, scored: DataFrame, target: str, classes: Sequence[str]
) -> float | None:
    if task == "regression":
        return mean_squared_error(scored, col(target), F.col("prediction"))
    actual = col(target).cast("string")
    if task == "binary":
        return area_under_roc(
            scored,
            (actual == classes[-1]).cast("int"),
            F.col("probabilities")[len(classes) - 1],
        )
    return scored.agg(avg((actual == F.col("prediction")).cast("int"))).first()[0]
