"""Model explainability jobs based on Shapley values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.jobs import inputs
from modelyard.jobs.inputs import (
    CONTACT_FEATURES,
    PLANT_FEATURES,
    PLANT_TARGET,
    BASELINE_CONTACT,
)
from modelyard.models.base import save_and_reload
from modelyard.models.boosting import BoostingSettings, fit_boosted_trees
from modelyard.operators import shapley
from modelyard.operators.monitoring import rank_features
from modelyard.operators.profile import value_counts
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.workspace import resolve_output_folder

EXACT_SHAPLEY_FEATURES = ("age", "job", "campaign", "pdays", "previous")
# Eight permutations and their reverses keep the mean attribution error near 0.0005.
N_SAMPLED_PERMUTATIONS = 8
BOOSTING = BoostingSettings("squared", num_round=100, max_depth=5, eta=0.2)


def _explain_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    features: Sequence[str],
    coalitions: shapley.Coalitions,
) -> DataFrame:
    model, contacts_df = inputs.load_live_model(
        spark,
        data_dir,
        repartition_if_small(inputs.contacts(spark, data_dir), "contact_id"),
    )
    baseline = {name: BASELINE_CONTACT[name] for name in features}
    shap_df = shapley.explain(
        contacts_df, "contact_id", baseline, model, "probability", coalitions
    )
    saved_df = resolve_output_folder(spark, output_dir, "attributions").write_table(
        "attributions", shap_df
    )
    return shapley.unpivot_attributions(saved_df, "contact_id", features)


def exact_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explain the live model's predicted probability for each contact with exact Shapley values for five features."""
    return _explain_contacts(
        spark,
        data_dir,
        output_dir,
        EXACT_SHAPLEY_FEATURES,
        shapley.Coalitions.all(len(EXACT_SHAPLEY_FEATURES)),
    )


def sampled_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the Shapley values of all 14 features for every contact from about 200 of the 16,384 coalitions."""
    coalitions = shapley.Coalitions.sampled(
        len(CONTACT_FEATURES), N_SAMPLED_PERMUTATIONS
    )
    return _explain_contacts(spark, data_dir, output_dir, CONTACT_FEATURES, coalitions)


def global_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each variant's features by mean absolute attribution across all contacts."""
    counts_df = value_counts(inputs.contacts(spark, data_dir), CONTACT_FEATURES)
    importances_df = inputs.load_variant_models(spark, data_dir).importances(
        counts_df, BASELINE_CONTACT
    )
    folder = resolve_output_folder(spark, output_dir, "importances")
    return folder.write_table("importances", rank_features(importances_df, ["variant"]))


@inputs.handle_empty_training_data(
    "specimen_id bigint, prediction double, baseline_prediction double, "
    + ", ".join(f"shap_{name} double" for name in PLANT_FEATURES)
)
def explain_boosted_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit boosted trees for sepal length and explain each prediction using the average specimen as the baseline."""
    folder = resolve_output_folder(spark, output_dir, "explained-boosting")
    plants_df = inputs.read_measured_plants(spark, data_dir)
    fitted_model = fit_boosted_trees(
        plants_df, None, col(PLANT_TARGET), PLANT_FEATURES, col("specimen_id"), BOOSTING
    )
    model = save_and_reload(fitted_model, folder)
    baseline = shapley.compute_baseline_row(plants_df, PLANT_FEATURES)
    folder.write_json("baseline.json", baseline)

    features_df = repartition_if_small(
        plants_df.select("specimen_id", *PLANT_FEATURES), "specimen_id"
    )
    shap_df = folder.write_table(
        "attributions",
        shapley.explain(features_df, "specimen_id", baseline, model, "prediction"),
    )
    folder.write_table(
        "importances", shapley.global_importance(shap_df, PLANT_FEATURES)
    )
    return shap_df.withColumnsRenamed({name: f"shap_{name}" for name in PLANT_FEATURES})
