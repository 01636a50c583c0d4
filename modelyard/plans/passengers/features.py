"""Feature engineering for the passenger dataset.

Encoders and scalers are fitted on the training set. Medians and means used for imputation or centering are
computed separately for the train and test splits.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
)

from modelyard.functions.categories import (
    encode_fixed,
    indicator,
    one_hot_columns,
    fill_unknown,
    presence_flag,
)
from modelyard.functions.numbers import floor_bin, row_sum
from modelyard.functions.strings import name_parts
from modelyard.models.forests import Forest, fit_imputer, impute_by_model
from modelyard.models.learners import Task, assemble_features
from modelyard.models.selection import fit_folds
from modelyard.models.stages import (
    DictionaryEncoder,
    DictionaryModel,
    LearnerEstimator,
    Standardizer,
    StatelessStage,
    fit_transform_stages,
)
from modelyard.operators.distributions import Distribution
from modelyard.operators.sampling import assign_folds
from modelyard.operators.scaling import Scaler, center, impute_median
from modelyard.session import run_concurrently
from modelyard.sources.tables import read_table, train_rows
from modelyard.storage import Folder, materialize, materialize_with_metric

# Fixed category encodings. A missing embarkation port defaults to Q.
SEX_CODES = {"male": 1, "female": 0}
PORT_CODES = {"S": 0, "C": 1, "Q": 2}
PASSENGER_CLASSES = (1, 2, 3)

FARE_BIN_WIDTH = 5
AGE_BIN_WIDTH = 10
NUM_FOLDS = 5

BASE_FEATURES = (
    "pclass",
    "sex_code",
    "sibsp",
    "parch",
    "fare",
    "has_cabin",
    "port_code",
    "cabin_code",
    "family",
    "title_code",
    "name_len",
    "fare_bias",
    "fare_level",
)
TREE_FEATURES = (*BASE_FEATURES, "age_filled", "age_level", "age_bias")
_BINARY_FEATURES = ("sex_code", "has_cabin")
_CATEGORY_LEVELS = {
    "port_code": tuple(PORT_CODES.values()),
    "pclass": PASSENGER_CLASSES,
}
_ONE_HOT_FEATURES = tuple(
    f"{name}_{level}" for name, levels in _CATEGORY_LEVELS.items() for level in levels
)
_NUMERIC_FEATURES = tuple(
    name for name in TREE_FEATURES if name not in (*_BINARY_FEATURES, *_CATEGORY_LEVELS)
)
KERNEL_FEATURES = (
    *(f"{name}_scaled" for name in _NUMERIC_FEATURES),
    *_BINARY_FEATURES,
    *_ONE_HOT_FEATURES,
)

AGE_TASK = Task("passenger_id", BASE_FEATURES, "age")
AGE_FOREST = Forest(trees=750, depth=16, min_split=16, classifies=False)


def read_passengers(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "passengers", spread)


def filter_labelled_rows(passengers: DataFrame) -> DataFrame:
    return train_rows(passengers).filter(col("survived").isNotNull())


class NameFeatures(StatelessStage):
    """Extracts the ``title`` and surname length from each passenger's name."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parsed_name = name_parts("full_name")
        return dataset.withColumns(
            {"title": parsed_name.title, "name_len": parsed_name.surname_length}
        )


class AgeModelInputs(StatelessStage):
    """Replaces the raw columns with the full ``BASE_FEATURES``, fills nulls with -1 and materializes the result."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = [fill_unknown(name).alias(name) for name in BASE_FEATURES]
        return materialize(
            _add_stateless_features(dataset).select(
                "passenger_id", "is_test", "survived", "age", *features
            )
        )


class AgeFeatures(StatelessStage):
    """Imputes missing ages with ``model_age``, then adds the age-derived and one-hot features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_age = coalesce("age", "model_age")
        df = dataset.withColumns(
            {
                "age_filled": imputed_age,
                "age_level": floor_bin(imputed_age, AGE_BIN_WIDTH),
            }
        )
        return materialize(
            _add_one_hot_features(center(df, {"age_bias": "age_filled"}, ["is_test"]))
        )


def build_preprocessing_stages(
    age_forest: Forest = AGE_FOREST,
) -> list[Estimator | Transformer]:
    """Build the pipeline stages that derive ``TREE_FEATURES`` and ``KERNEL_FEATURES`` from raw passenger data."""
    age_estimator = LearnerEstimator(
        **LearnerEstimator.describing(age_forest, AGE_TASK), predictionCol="model_age"
    )
    scaler = Standardizer(
        inputCols=list(_NUMERIC_FEATURES),
        outputCols=[f"{name}_scaled" for name in _NUMERIC_FEATURES],
    )
    return [
        NameFeatures(),
        _build_dictionary_encoder(),
        AgeModelInputs(),
        age_estimator,
        AgeFeatures(),
        scaler,
    ]


def fit_dictionaries(passengers: DataFrame) -> DictionaryModel:
    """Fit dictionary encodings for cabin and title on the training set. A null cabin is its own category."""
    return _build_dictionary_encoder().fit(
        NameFeatures().transform(train_rows(passengers))
    )


def add_base_features(passengers: DataFrame) -> DataFrame:
    """Add the 13 features that do not depend on age."""
    tasks = [
        lambda: fit_dictionaries(passengers),
        lambda: _add_stateless_features(passengers),
    ]
    encoder_model, df = run_concurrently(passengers.sparkSession, tasks)
    return encoder_model.transform(NameFeatures().transform(df))


def build_model_features(passengers: DataFrame, age_forest: Forest) -> DataFrame:
    """Fit a new preprocessing pipeline and return ``TREE_FEATURES`` and ``KERNEL_FEATURES`` for every passenger."""
    return fit_transform_stages(
        build_preprocessing_stages(age_forest), passengers, ~col("is_test")
    )[1]


def _build_dictionary_encoder() -> DictionaryEncoder:
    output_columns = ["cabin_code", "title_code"]
    return DictionaryEncoder(
        inputCols=["cabin", "title"], outputCols=output_columns, nullIsValue=["cabin"]
    )


def _build_age_inputs(passengers: DataFrame) -> DataFrame:
    return fit_transform_stages(
        [NameFeatures(), _build_dictionary_encoder(), AgeModelInputs()],
        passengers,
        ~col("is_test"),
    )[1]


def _add_stateless_features(passengers: DataFrame) -> DataFrame:
    """Add the features that require no fitting on the training set."""
    return _add_simple_features(
        impute_median(passengers, ["fare"], ["is_test"], centred={"fare_bias": "fare"})
    )


def _add_simple_features(passengers: DataFrame) -> DataFrame:
    return passengers.withColumns(
        {
            "sex_code": encode_fixed("sex", SEX_CODES),
            "port_code": encode_fixed(
                "embarked", PORT_CODES, null_code=PORT_CODES["Q"]
            ),
            "has_cabin": presence_flag("cabin"),
            "family": row_sum("sibsp", "parch"),
            "fare_level": floor_bin("fare", FARE_BIN_WIDTH),
        }
    )


def _add_one_hot_features(df: DataFrame) -> DataFrame:
    for name, levels in _CATEGORY_LEVELS.items():
        df = df.withColumns(one_hot_columns(name, levels))
    return df


def passenger_dictionaries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write deterministic encodings, ordered by value, for the cabins and titles in the training set."""
    encodings = fit_dictionaries(read_passengers(spark, data_dir)).state.table
    return Folder.for_job(spark, "passenger_dictionaries", out_dir).write(
        "dictionaries", encodings
    )


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 numeric features shared by the age and survival models for every passenger."""
    return add_base_features(read_passengers(spark, data_dir)).select(
        "passenger_id", *BASE_FEATURES
    )


def passenger_age_imputation(
    spark: SparkSession, data_dir: str, *, age_forest: Forest = AGE_FOREST
) -> DataFrame:
    """Impute missing ages with a random forest fitted on training rows with a known age."""
    inputs = _build_age_inputs(read_passengers(spark, data_dir, spread=True))
    imputed = impute_by_model(
        inputs,
        fit_imputer(train_rows(inputs), AGE_TASK, age_forest),
        "model_age",
        "age_filled",
    )
    return imputed.select(
        "passenger_id",
        col("age").isNull().alias("was_missing"),
        "model_age",
        "age_filled",
    )


def passenger_age_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    age_forest: Forest = AGE_FOREST,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate the age model against a median baseline to check whether it justifies its cost.

    Returns out-of-fold ``model_age`` and ``median_age`` for each training row with a known age, plus the per-fold
    MAE of both, which is also written to ``fold_errors``. With only one such row, these values are null.
    """
    labelled = train_rows(
        _build_age_inputs(read_passengers(spark, data_dir, spread=True))
    ).filter(col("age").isNotNull())
    df, row_count = materialize_with_metric(
        assign_folds(labelled, folds, "passenger_id")
    )
    train_ages = df.select(
        "age", explode(array_remove(lit(list(range(folds))), col("fold"))).alias("fold")
    )
    medians = (
        Distribution.of(train_ages, ["age"], ["fold"])
        .summary({"median_age": 0.5})
        .select("fold", "median_age")
    )
    if row_count > 1:
        df = fit_folds(df, AGE_TASK, age_forest, folds).predict(
            df, "model_age", col("fold")
        )
    else:
        df = df.withColumn("model_age", lit(None).cast("double"))
    columns = ["passenger_id", "fold", "age", "model_age", "median_age"]
    df = df.join(broadcast(medians), "fold", "left").select(columns)
    mae_exprs = [
        avg(F.abs(col(f"{method}_age") - col("age"))).alias(f"{method}_mae")
        for method in ("model", "median")
    ]
    out = Folder.for_job(spark, "passenger_age_cross_validation", out_dir)
    fold_errors = out.write("fold_errors", df.groupBy("fold").agg(*mae_exprs))
    return df.join(broadcast(fold_errors), "fold").select(
        *columns, "model_mae", "median_mae"
    )


def passenger_median_age_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with each split's median in whole years, a cheaper alternative to the random forest."""
    passengers = read_passengers(spark, data_dir)
    imputed = impute_median(
        passengers, ["age"], ["is_test"], whole=True, centred={"age_bias": "age"}
    )
    age_bin = floor_bin("age", AGE_BIN_WIDTH)
    return imputed.select(
        "passenger_id",
        col("age").alias("age_filled"),
        age_bin.alias("age_level"),
        "age_bias",
    )


def passenger_scaled_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assemble seven standardized features and eight indicators into a vector, and save the scaler statistics."""
    numeric_columns = [
        "age",
        "fare",
        "sibsp",
        "parch",
        "family",
        "age_level",
        "fare_level",
    ]
    imputed = impute_median(
        read_passengers(spark, data_dir), ["age", "fare"], ["is_test"]
    )
    df = _add_one_hot_features(_add_simple_features(imputed))
    df = df.withColumns(
        {
            "age_level": floor_bin("age", AGE_BIN_WIDTH),
            "is_male": indicator("sex", "male"),
        }
    )
    scaler = Scaler.fit(train_rows(df), numeric_columns)
    Folder.for_job(spark, "passenger_scaled_features", out_dir).write(
        "scaler", scaler.to_table(spark)
    )
    vector = assemble_features(
        [*numeric_columns, "is_male", "has_cabin", *_ONE_HOT_FEATURES]
    )
    return scaler.standardize(df).select("passenger_id", vector.alias("features"))


def passenger_model_matrices(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    age_forest: Forest = AGE_FOREST,
) -> DataFrame:
    """Export every passenger's 16 tree features and 20 kernel features, using model-imputed ages."""
    matrices = build_model_features(
        read_passengers(spark, data_dir, spread=True), age_forest
    ).select(
        "passenger_id",
        "is_test",
        "survived",
        assemble_features(TREE_FEATURES).alias(
            "tree_features", metadata={"features": list(TREE_FEATURES)}
        ),
        assemble_features(KERNEL_FEATURES).alias(
            "kernel_features", metadata={"features": list(KERNEL_FEATURES)}
        ),
    )
    return Folder.for_job(spark, "passenger_model_matrices", out_dir).write(
        "matrices", matrices
    )


def passenger_stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign labelled passengers to unshuffled folds, stratified by survival."""
    labelled = filter_labelled_rows(read_passengers(spark, data_dir)).select(
        "passenger_id", "survived"
    )
    return assign_folds(labelled, folds, "passenger_id", ["survived"])
