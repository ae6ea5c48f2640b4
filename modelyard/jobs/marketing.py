"""Marketing jobs that predict which campaign contacts accept the offer."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat_ws, count_if, lit, struct, when

from modelyard.functions.columns import split_numeric_columns
from modelyard.functions.flags import flag_equals, threshold_label
from modelyard.functions.text import format_csv_number
from modelyard.jobs import inputs
from modelyard.jobs.preparation import profile_table
from modelyard.models.base import NoRowsError, save_and_reload
from modelyard.models.boosting import BoostedTrees, BoostingData, BoostingSettings
from modelyard.models.chain import Chain
from modelyard.models.custom import CustomEstimator
from modelyard.models.elastic_net import FoldMoments, select_by_standard_error_rule
from modelyard.models.features import (
    DummyEncoder,
    FeatureSpace,
    fit_dummy_encoder,
    fit_imputer,
)
from modelyard.models.group_rates import predict_group_rates, train_group_rates
from modelyard.models.logistic import LogisticModel, fit_logistic
from modelyard.models.wide_logistic import WideLogisticModel, fit_wide_logistic
from modelyard.operators.metrics import binary_quality, confusion_matrix, roc_curve
from modelyard.operators.splits import TRAIN_VALIDATION_TEST, in_split, weighted_split
from modelyard.plans.copies import with_duplicate_index
from modelyard.plans.folders import Folder
from modelyard.plans.parallel import run_concurrently
from modelyard.plans.sizing import (
    TooLargeError,
    create_local_dataframe,
    repartition_if_few_files,
)
from modelyard.plans.workspace import resolve_output_folder
from modelyard.sources.channels import (
    read_label_first,
    split_off_label,
    write_label_first,
)
from modelyard.tuning.logged import recorded_log
from modelyard.tuning.ranges import Continuous, Integer, Settings, random_search
from modelyard.tuning.tuner import Tuner

CHANNELS = ("train", "validation")
# Default hyperparameters for the acceptance model, and the search space for tuning them.
BOOSTING = BoostingSettings(
    "logistic",
    num_round=100,
    max_depth=5,
    eta=0.2,
    gamma=4,
    min_child_weight=6,
    subsample=0.8,
)
SEARCH_SPACE = {
    "eta": Continuous(0, 1),
    "min_child_weight": Continuous(1, 10),
    "alpha": Continuous(0, 2),
    "max_depth": Integer(1, 10),
}
TUNED_SETTINGS = "eta double, min_child_weight double, alpha double, max_depth int"
N_TRIALS = 20
# Training and each tuning trial stop after this many rounds without an improvement in validation AUC.
EARLY_STOPPING = {"metric": "binned_auc", "patience": 5}
HISTORY_SCHEMA = "round_no int, n_train bigint, n_validation bigint, train_auc double, validation_auc double"
LOGISTIC_FEATURES = (
    "age",
    "campaign",
    "previous",
    "no_previous_contact",
    *inputs.CONTACT_TEXTS,
)
LOGISTIC_PENALTY = 0.0005
ECONOMIC_COLUMNS = (
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
)
# A small L2 component spreads the weight across correlated features.
SELECTION_L1_SHARE = 0.9
SELECTION_SCHEMA = (
    "penalty double, n_rows bigint, terms string, train_mse double, cv_mse double, cv_standard_error double, "
    "is_chosen boolean"
)


def _split_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = inputs.with_contact_flags(
        repartition_if_few_files(
            inputs.labelled_contacts(spark, data_dir), "contact_id"
        )
    )
    return weighted_split(labelled, "contact_id", TRAIN_VALIDATION_TEST)


def prepare_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the labelled contacts as label-first, headerless CSV lines and write the train and validation channels.

    Call duration is excluded because it leaks the target, and the economic columns because they are unavailable
    at prediction time. The ``rows`` table contains every split, including test, along with the contact ids.
    """
    encoder = fit_dummy_encoder(inputs.contacts(spark, data_dir), inputs.CONTACT_TEXTS)
    return _write_channels(
        _split_contacts(spark, data_dir),
        encoder,
        resolve_output_folder(spark, output_dir, "channels"),
    )


def _write_channels(
    contacts: DataFrame, encoder: DummyEncoder, output: Folder
) -> DataFrame:
    numeric_cols = [*inputs.CONTACT_NUMBERS, *inputs.CONTACT_FLAGS]
    flags = [encoder.flag_text(",")] if encoder.flag_names else []
    line = concat_ws(
        ",",
        *[format_csv_number(col(name)) for name in ["label", *numeric_cols]],
        *flags,
    )
    lines = contacts.select("contact_id", "split", "label", line.alias("line"))
    encoded_df = output.write_table("rows", lines, partition_by=["split"])
    write_label_first(
        encoded_df, output, CHANNELS, [*numeric_cols, *encoder.flag_names]
    )
    output.save_model("coder", encoder)
    return encoded_df


def _to_boosting_data(channels: Folder) -> BoostingData:
    """Load the train and validation channels. They have no ids, so rows are keyed by line and duplicate index."""
    lines = (
        with_duplicate_index(read_label_first(channels, name).select("line"), "copy_no")
        for name in CHANNELS
    )
    train_df, validation_df = map(split_off_label, lines)
    return BoostingData(
        train_df, validation_df, col("label"), key=struct("line", "copy_no")
    )


@inputs.handle_empty_training_data(
    "contact_id bigint, split string, label int, score double, predicted int",
    answers_for=inputs.labelled_contacts,
)
def train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the contacts, fit boosted trees on the channels, score every split and evaluate on the test split."""
    output = resolve_output_folder(spark, output_dir, "marketing-model")

    def fit_and_score() -> DataFrame:
        encoded_df = prepare_channels(spark, data_dir, output.path_of("channels"))
        with _to_boosting_data(output / "channels") as data:
            fitted = data.fit(
                replace(BOOSTING, **EARLY_STOPPING),
                output / "rounds" if output_dir else None,
            )
        model = save_and_reload(fitted, output)
        output.write_json(
            "progress.json", [asdict(progress) for progress in model.history]
        )
        score = col("prediction")
        scored = model.transform(split_off_label(encoded_df))
        columns = (
            "contact_id",
            "split",
            "label",
            score.alias("score"),
            threshold_label(score).alias("predicted"),
        )
        return output.write_table(
            "scores",
            scored.withColumn("label", col("label").cast("int")).select(*columns),
        )

    def write_profile() -> None:
        output.write_table("profile", profile_table(spark, data_dir))

    scores, _ = run_concurrently(spark, fit_and_score, write_profile)
    test_df = scores.filter(in_split("test"))
    label = col("label")
    score = col("score")
    run_concurrently(
        spark,
        lambda: output.write_table(
            "test_confusion", confusion_matrix(test_df, label, col("predicted"))
        ),
        lambda: output.write_table("test_roc", roc_curve(test_df, label, score)),
        lambda: output.write_json(
            "test_quality.json", binary_quality(test_df, label, score).first().asDict()
        ),
    )
    return scores


def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trials: int = N_TRIALS,
) -> DataFrame:
    """Search boosted-tree settings for the best validation AUC, three trials at a time in shared passes."""
    output = resolve_output_folder(spark, output_dir, "marketing-tuning")
    contacts = _split_contacts(spark, data_dir).filter(~in_split("test"))
    encoder = fit_dummy_encoder(
        contacts.filter(in_split("train")), inputs.CONTACT_TEXTS
    )
    encoded_df = _write_channels(contacts, encoder, output / "channels")
    n_train, n_validation = encoded_df.agg(
        *[count_if(in_split(name)) for name in CHANNELS]
    ).first()
    tuner = Tuner(output / "search", minimize=False)
    candidates = random_search(SEARCH_SPACE, n_trials)

    def run_trial(settings: Settings) -> tuple[BoostedTrees, float | None]:
        model = data.fit(
            BoostingSettings("logistic", num_round=100, **EARLY_STOPPING, **settings)
        )
        return model, data.validation_auc(model)

    if n_train:
        with _to_boosting_data(output / "channels") as data:
            tuner.run(
                candidates,
                run_trial,
                cost=lambda trial: trial["max_depth"] / trial["eta"],
            )
    else:
        tuner.run(candidates, lambda _: (None, None))
    return tuner.write_table(TUNED_SETTINGS).select(
        "trial",
        *SEARCH_SPACE,
        lit(n_train).cast("bigint").alias("n_train"),
        lit(n_validation).cast("bigint").alias("n_validation"),
        col("objective").alias("validation_auc"),
        "is_best",
    )


def auc_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all 100 boosting rounds, save the best model and return the exact training and validation AUC per round.

    The AUCs are null unless the training data contains both classes, since the model could not rank rows otherwise.
    """
    output = resolve_output_folder(spark, output_dir, "marketing-history")
    contacts = _split_contacts(spark, data_dir)
    train_df, validation_df = (contacts.filter(in_split(name)) for name in CHANNELS)
    split_counts = [count_if(in_split(name)) for name in CHANNELS]
    *split_counts, positive_rate = contacts.agg(
        *split_counts, avg(when(in_split("train"), col("label")))
    ).first()
    round_aucs, best_round = [(None, None)] * BOOSTING.num_round, None
    if positive_rate not in (None, 0, 1):
        feature_space = FeatureSpace.of(
            train_df, [*inputs.CONTACT_FEATURES, *inputs.CONTACT_FLAGS]
        )
        data = BoostingData(
            train_df, validation_df, col("label"), col("contact_id"), feature_space
        )
        with data, recorded_log(output, "training.log"):
            fitted = data.fit(
                replace(BOOSTING, metric="auc"),
                output / "rounds" if output_dir else None,
            )
        model = save_and_reload(fitted, output)
        round_aucs = [
            (progress.train.auc, progress.validation and progress.validation.auc)
            for progress in model.history[1:]
        ]
        best_round = len(model.trees)
    history = create_local_dataframe(
        spark,
        [
            (round_no, *split_counts, *aucs)
            for round_no, aucs in enumerate(round_aucs, 1)
        ],
        HISTORY_SCHEMA,
    )
    return history.withColumn(
        "is_best",
        col("round_no").eqNullSafe(best_round) & col("validation_auc").isNotNull(),
    )


def logistic_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a regularised logistic regression to convergence and return each contact's acceptance probability."""
    output = resolve_output_folder(spark, output_dir, "marketing-logistic")
    contacts = inputs.with_label(inputs.contacts(spark, data_dir))
    contacts = contacts.withColumn(
        "no_previous_contact", flag_equals(col("pdays"), inputs.NEVER_CONTACTED)
    )
    unscored = contacts.select(
        "contact_id", lit(None).cast("double").alias("probability")
    )
    try:
        model = save_and_reload(_fit_acceptance_model(contacts), output)
    except NoRowsError:
        return unscored
    output.write_json(
        "fit.json",
        {
            "classes": model.classes,
            "converged": model.converged,
            "passes": model.passes,
        },
    )
    probability = col("probabilities")[1].alias("probability")
    return (
        model.transform(contacts).select("contact_id", probability)
        if model.forms
        else unscored
    )


def _fit_acceptance_model(contacts: DataFrame) -> LogisticModel | WideLogisticModel:
    """Fit a logistic regression, falling back to the wide implementation for high-cardinality features.

    Both have the same optimum. The wide model stores category levels in a table, so their number is unbounded.
    """
    try:
        return fit_logistic(contacts, "label", LOGISTIC_FEATURES, LOGISTIC_PENALTY)
    except TooLargeError:
        numeric_cols, categorical_cols = split_numeric_columns(
            contacts, LOGISTIC_FEATURES
        )
        return fit_wide_logistic(
            contacts,
            "label",
            numeric_cols,
            categorical_cols,
            LOGISTIC_PENALTY,
            per_row=True,
            tolerance=1e-13,
        )


@inputs.handle_empty_training_data(SELECTION_SCHEMA)
def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the numeric contact and economic features that predict acceptance, using a cross-validated elastic net.

    Returns one row for each of 20 penalties and saves the most regularised model within one standard error of the
    best. Missing values are imputed first; a single additional pass covers all folds and penalties.
    """
    contacts = inputs.with_contact_flags(inputs.labelled_contacts(spark, data_dir))
    features = [*inputs.CONTACT_NUMBERS, *inputs.CONTACT_FLAGS, *ECONOMIC_COLUMNS]
    imputer = fit_imputer(contacts, features)
    folds = FoldMoments.of(
        imputer.transform(contacts), "label", features, col("contact_id")
    )
    candidates = folds.candidates(
        folds.penalties(SELECTION_L1_SHARE), SELECTION_L1_SHARE
    )
    selected = select_by_standard_error_rule(candidates)
    resolve_output_folder(spark, output_dir, "feature-selection").save_model(
        "model", Chain([imputer, selected.model])
    )
    rows = [
        (
            fit.penalty,
            fit.model.n_rows,
            ",".join(fit.terms),
            fit.model.mse,
            fit.mse,
            fit.standard_error,
            fit is selected,
        )
        for fit in candidates
    ]
    return create_local_dataframe(spark, rows, SELECTION_SCHEMA)


def custom_estimator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a custom estimator, then score each contact with its group's acceptance rate."""
    contacts = _split_contacts(spark, data_dir)
    group_cols = [*inputs.CONTACT_FLAGS, "poutcome"]
    estimator = CustomEstimator(
        train_group_rates,
        predict_group_rates,
        key="contact_id",
        label="label",
        groups=group_cols,
    )
    fitted = estimator.fit(contacts.filter(in_split("train")))
    model = save_and_reload(
        fitted, resolve_output_folder(spark, output_dir, "group-rates")
    )
    predicted = threshold_label(col("score")).alias("predicted")
    return model.transform(contacts).select(
        "contact_id", "split", "label", "score", predicted
    )
