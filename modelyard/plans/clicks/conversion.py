"""Click conversion (download) models: training, scoring and writing submission files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from modelyard.functions.categories import UNKNOWN, indicator
from modelyard.models.boosting import (
    HISTORY_SCHEMA,
    EarlyStoppingResult,
    fit_with_early_stopping,
)
from modelyard.models.epochs import Schedule
from modelyard.models.learners import Task
from modelyard.models.logistic import fit_logistic
from modelyard.models.network_stages import PIPELINE_DIR, NetworkEstimator
from modelyard.models.persistence import (
    load_model,
    load_pipeline,
    publish_model,
    save_model,
)
from modelyard.models.selection import add_fold_metric, fit_folds
from modelyard.models.stages import LearnerModel, RareCodeModel, StatelessStage
from modelyard.models.trees import BoostedTrees, TreeModelSet, feature_importance
from modelyard.operators.encoding import FrequentCodes
from modelyard.operators.metrics import accuracy, binary_report
from modelyard.operators.partitioning import deal, partitions_for
from modelyard.operators.reshaping import union_rows
from modelyard.operators.sampling import (
    FIT,
    TEST,
    VALID,
    assign_folds,
    random_split_expr,
)
from modelyard.operators.scaling import BATCH_NORM_EPSILON, BATCH_NORM_GAIN
from modelyard.plans.clicks.features import (
    ENGINEERED_FEATURES,
    CODES,
    RAW_FEATURES,
    add_click_context,
    apply_features,
    balance_clicks,
    fit_features,
    build_raw_examples,
    read_clicks,
)
from modelyard.plans.clicks.ingest import (
    HEADER_ALIASES,
    load_deliveries,
    read_stored_lines,
)
from modelyard.sources.csv_files import HeaderMapping
from modelyard.sources.submissions import write_predictions
from modelyard.sources.tables import train_rows, unlabelled_rows
from modelyard.storage import Folder, materialize, create_small_table

RAW_TASK = Task("click_id", RAW_FEATURES, "label")
ENGINEERED_TASK = Task("click_id", ENGINEERED_FEATURES, "label")

NEGATIVES_PER_POSITIVE = 3
# The trees treat categorical codes as numeric. Adjacent codes are unrelated, so they need fine-grained bins.
CODE_BINS = 255
BASELINE = BoostedTrees(rounds=250, depth=3, rate=0.05, min_split=6, bins=CODE_BINS)
BOOSTED = BoostedTrees(rounds=250, depth=5, rate=0.05, bins=CODE_BINS)
# 10 is the maximum depth that keeps a tree within 1,400 leaves.
WEIGHTED = BoostedTrees(
    rounds=200,
    depth=10,
    rate=0.3,
    row_share=0.9,
    feature_share=0.7,
    positive_weight=9,
    bins=CODE_BINS,
)
PATIENCE = 25
ROUNDS_WITHOUT_VALIDATION = 30
MAX_HOLDOUT_ROWS = 10_000
NETWORK_SCHEDULE = Schedule(
    (128, 128),
    epochs=1,
    iterations=20,
    input_gain=BATCH_NORM_GAIN,
    input_epsilon=BATCH_NORM_EPSILON,
)

_SUBMISSION_COLUMNS = {"click_id": "click_id", "is_attributed": "probability"}
_SAVED_TREES_GLOB = "stages/*/fitted"


class ClickContext(StatelessStage):
    """Adds the hour of day and the per-IP click count."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_click_context(dataset)


class MissingCodes(StatelessStage):
    """Fills null categorical codes with -1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.fillna(UNKNOWN, list(RAW_FEATURES))


def click_conversion_boosted(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trees: BoostedTrees = BOOSTED,
) -> DataFrame:
    """Fit boosted trees on a rebalanced sample of the log and predict each test click's download probability."""
    clicks = read_clicks(spark, data_dir)
    out = Folder.for_job(spark, "click_conversion_boosted", out_dir)
    model, codes = _fit_boosted(clicks, trees, out)
    return _write_submission(
        model.probability(_load_test_features(spark, data_dir, codes), "is_attributed"),
        out,
    )


def click_boosted_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score the test clicks with a saved boosted model, without reading training data.

    ``model_dir`` is the ``model`` directory written by any boosted job, weighted or not.
    """
    scored = load_model(Folder(spark, model_dir)).transform(
        unlabelled_rows(read_clicks(spark, data_dir, spread=True))
    )
    return _write_submission(
        scored, Folder.for_job(spark, "click_boosted_scoring", out_dir)
    )


def click_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    trees: BoostedTrees = BOOSTED,
) -> DataFrame:
    """Return split-count feature importances for the boosted click model.

    Fits a new model unless ``model_dir`` points to one saved by ``click_conversion_boosted``.
    """
    if model_dir:
        return feature_importance(
            Folder(spark, model_dir).child(_SAVED_TREES_GLOB), ENGINEERED_FEATURES
        )
    out = Folder.for_job(spark, "click_feature_importance")
    _fit_boosted(read_clicks(spark, data_dir), trees, out)
    return out.read("feature_importance")


def _fit_boosted(
    clicks: DataFrame, trees: BoostedTrees, out: Folder
) -> tuple[TreeModelSet, FrequentCodes]:
    train_df, codes = fit_features(
        balance_clicks(clicks, out, NEGATIVES_PER_POSITIVE, trees.seed)
    )
    model = trees.fit(train_df, ENGINEERED_TASK)
    _save_boosted(trees, model, codes, train_df, out)
    out.write(
        "feature_importance",
        feature_importance(
            out.child(f"model/{_SAVED_TREES_GLOB}"), ENGINEERED_FEATURES
        ),
    )
    return model, codes


def _save_boosted(
    trees: BoostedTrees,
    model: TreeModelSet,
    codes: FrequentCodes,
    train_df: DataFrame,
    out: Folder,
) -> None:
    scorer = LearnerModel(
        model,
        **LearnerModel.describing(trees, ENGINEERED_TASK),
        probabilityCol="is_attributed",
    )
    save_model(
        PipelineModel([ClickContext(), RareCodeModel(codes, inputCols=CODES), scorer]),
        out.child("model"),
        train_df,
    )


def click_conversion_weighted(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trees: BoostedTrees = WEIGHTED,
    patience: int = PATIENCE,
    holdout: bool = True,
) -> DataFrame:
    """Fit deep trees that upweight downloads, with early stopping on a 10% holdout, and score the test clicks.

    The model from the best round is saved. Without ``holdout``, training uses all sampled clicks for up to 30
    rounds, and the validation AUC is null.
    """
    out = Folder.for_job(spark, "click_conversion_weighted", out_dir)
    fit_result, codes, _ = _fit_weighted(
        read_clicks(spark, data_dir), trees, patience if holdout else None, out
    )
    scores = _write_submission(
        fit_result.model.probability(
            _load_test_features(spark, data_dir, codes), "is_attributed"
        ),
        out,
    )
    valid_auc = lit(fit_result.valid_auc).cast("double")
    return scores.withColumns(
        {"best_round": lit(fit_result.best_round), "valid_auc": valid_auc}
    )


def click_files_to_submission(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_ALIASES,
    trees: BoostedTrees = WEIGHTED,
    patience: int = PATIENCE,
) -> DataFrame:
    """Ingest click CSV files, fit and save the weighted model, and write a submission using the saved model.

    Returns the outcome of every input line: ``split`` is ``rejected``, ``unused`` (not sampled), ``fit``, ``valid``
    or ``test``, and the last three have a ``probability``. Rejected test lines remain in the submission with a null
    probability.
    """
    out = Folder.for_job(spark, "click_files_to_submission", out_dir)
    load_deliveries(out, train_path, test_path, headings)
    fit_result, _, sampled_clicks = _fit_weighted(
        read_clicks(spark, out.root), trees, patience, out
    )
    test_scores = click_boosted_scoring(
        spark, out.root, out.path("model"), out_dir=out.path("scoring")
    )
    scored = union_rows(
        [
            fit_result.model.probability(sampled_clicks, "is_attributed"),
            test_scores.withColumn("split", lit(TEST)),
        ]
    )
    scores = scored.select(
        "click_id", "split", col("is_attributed").cast("float").alias("probability")
    )
    split = coalesce(
        "split", when(col("reason").isNull(), "unused").otherwise("rejected")
    ).alias("split")
    lines = read_stored_lines(out).join(scores, "click_id", "left")
    predictions = out.write(
        "predictions",
        lines.select("is_test", "row_no", "click_id", split, "probability"),
    )
    write_predictions(
        unlabelled_rows(predictions), out.path("submission"), _SUBMISSION_COLUMNS
    )
    return predictions


def _fit_weighted(
    clicks: DataFrame, trees: BoostedTrees, patience: int | None, out: Folder
) -> tuple[EarlyStoppingResult, FrequentCodes, DataFrame]:
    """Downsample negatives, then fit and save the weighted model.

    Returns the fit result, the frequent codes, and the sampled clicks with their features and ``split``.
    """
    balanced = balance_clicks(clicks, out, NEGATIVES_PER_POSITIVE, trees.seed)
    features_df, codes = fit_features(balanced)
    if patience is None:
        split = lit(FIT)
        trees = replace(trees, rounds=min(trees.rounds, ROUNDS_WITHOUT_VALIDATION))
    else:
        split = random_split_expr(balanced, 0.9, "click_id", trees.seed)
    features_df = materialize(features_df.withColumn("split", split))
    fit_result = fit_with_early_stopping(features_df, ENGINEERED_TASK, trees, patience)
    _save_boosted(trees, fit_result.model, codes, features_df, out)
    out.write(
        "auc_by_round",
        create_small_table(out.spark, fit_result.history, HISTORY_SCHEMA),
    )
    return fit_result, codes, features_df


def click_baseline_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: BoostedTrees = BASELINE,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate a baseline of shallow boosted trees on the raw codes, without class balancing."""
    examples = build_raw_examples(train_rows(read_clicks(spark, data_dir)))
    with_folds = materialize(assign_folds(examples, folds, "click_id", ["label"]))
    scored = fit_folds(with_folds, RAW_TASK, trees, folds).probability(
        with_folds, "probability", col("fold")
    )
    evaluated = add_fold_metric(
        scored, accuracy(col("label") == 1, col("probability") > 0.5), "fold_accuracy"
    )
    return evaluated.select("click_id", "label", "fold", "probability", "fold_accuracy")


def click_logistic_fit(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.0001
) -> DataFrame:
    """Fit a logistic regression on downloads to convergence. Incremental training should approach this solution."""
    return fit_logistic(
        build_raw_examples(train_rows(read_clicks(spark, data_dir))), RAW_TASK, penalty
    )


def click_conversion_network(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    rate: float | None = None,
    batch_size: int = NETWORK_SCHEDULE.batch_size,
    iterations: int = NETWORK_SCHEDULE.iterations,
    score_only: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Train a neural network with two hidden layers on the five raw features, save it, and score with the saved model.

    Each of the ``iterations`` is a full pass over the fit split, ``batch_size`` rows at a time. The optimizer is
    gradient descent if a learning ``rate`` is given, and L-BFGS otherwise. With so few steps, use a rate of about
    0.3; a rate of 0.001 needs thousands of steps. With ``score_only``, the network in ``model_dir`` scores the test
    clicks without reading training data.
    """
    out = Folder.for_job(spark, "click_conversion_network", out_dir)
    model_folder = out.child("model", instead=model_dir)
    examples = build_raw_examples(read_clicks(spark, data_dir))
    if score_only:
        df = unlabelled_rows(examples).withColumn("split", lit(TEST))
    else:
        n_train = train_rows(examples).count()
        n_fit = n_train - min(MAX_HOLDOUT_ROWS, n_train // 10)
        split = random_split_expr(
            train_rows(examples), lambda _: n_fit, "click_id", seed
        )
        df = examples.withColumn("split", when(col("is_test"), TEST).otherwise(split))
        schedule = replace(
            NETWORK_SCHEDULE,
            iterations=iterations,
            rate=rate,
            batch_size=batch_size,
            seed=seed,
        )
        _fit_network(df, schedule, model_folder)

    df = load_model(model_folder.child(PIPELINE_DIR)).transform(df)
    probability = col("probability")[1].cast("float")
    scored = out.write(
        "predictions",
        df.select("click_id", "is_test", "split", probability.alias("probability")),
    )
    if not score_only:
        valid_scores = df.filter(col("split") == VALID).select(
            "label", probability.alias("probability")
        )
        out.write(
            "held_out_metrics",
            binary_report(materialize(valid_scores), "label", "probability"),
        )
    write_predictions(
        unlabelled_rows(scored), out.path("submission"), _SUBMISSION_COLUMNS
    )
    return scored


def _fit_network(df: DataFrame, schedule: Schedule, model_folder: Folder) -> None:
    column_params = {
        "keyCol": "click_id",
        "inputCols": list(RAW_FEATURES),
        "labelCols": ["label"],
    }
    network = NetworkEstimator(
        schedule=schedule, checkpointDir=model_folder.root, **column_params
    ).fit(df)
    fit_df = df.filter(col("split") == FIT).select("click_id", *RAW_FEATURES, "label")
    publish_model(
        PipelineModel([MissingCodes(), network]),
        model_folder.child(PIPELINE_DIR),
        fit_df,
    )


def fit_click_scorer(clicks: DataFrame, with_hour: bool = False) -> PipelineModel:
    """Fit a decision tree pipeline that includes its preprocessing, so it can score a single raw click."""
    feature_exprs = {
        f"{name}_input": f"coalesce({name}, {UNKNOWN})" for name in RAW_FEATURES
    }
    if with_hour:
        feature_exprs["hour_input"] = "hour(click_time)"
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in feature_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        # A regression tree on 0/1 labels predicts each leaf's download rate. A classification tree would be pruned
        # to a stump, since downloads are the minority class in nearly every leaf.
        DecisionTreeRegressor(
            maxDepth=8, maxBins=CODE_BINS, minInstancesPerNode=50, seed=0
        ),
    ]
    train_df = clicks.select(
        "click_id",
        *RAW_FEATURES,
        "click_time",
        indicator("is_attributed", 1).alias("label"),
    )
    cell_count = train_df.count() * len(train_df.columns)
    return Pipeline(stages=stages).fit(
        materialize(
            deal(train_df, "click_id", partitions_for(16 * cell_count, held=cell_count))
        )
    )


def score_clicks(scorer: PipelineModel, clicks: DataFrame) -> DataFrame:
    """Score a batch or stream of raw clicks, returning ``click_id`` and the probability ``is_attributed``."""
    scored = scorer.transform(clicks)
    return scored.select(
        "click_id", col("prediction").cast("float").alias("is_attributed")
    )


def click_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score the test clicks with a saved scorer, without reading training data. Fails if the model is missing."""
    scores = score_clicks(
        load_pipeline(Folder(spark, model_dir)),
        unlabelled_rows(read_clicks(spark, data_dir)),
    )
    return _write_submission(scores, Folder.for_job(spark, "click_scoring", out_dir))


def click_saved_model_scoring(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a scorer, run ``click_scoring`` with it, and join the result to the in-memory model's scores."""
    clicks = read_clicks(spark, data_dir)
    out = Folder.for_job(spark, "click_saved_model_scoring", out_dir)
    scorer = fit_click_scorer(train_rows(clicks))
    scorer.save(out.path("model"))
    scores_before_save = score_clicks(
        scorer, unlabelled_rows(clicks)
    ).withColumnRenamed("is_attributed", "before_save")
    return scores_before_save.join(
        click_scoring(spark, data_dir, out.path("model"), out_dir=out.root), "click_id"
    )


def _load_test_features(
    spark: SparkSession, data_dir: str, codes: FrequentCodes
) -> DataFrame:
    return apply_features(
        unlabelled_rows(read_clicks(spark, data_dir, spread=True)), codes
    )


def _write_submission(scored: DataFrame, out: Folder) -> DataFrame:
    scores = out.write(
        "predictions", scored.select("click_id", col("is_attributed").cast("float"))
    )
    write_predictions(scores, out.path("submission"), scores.columns)
    return scores
