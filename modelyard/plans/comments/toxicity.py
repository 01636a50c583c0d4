"""Multi-label toxicity classifier: one perceptron for each of six labels, trained on pooled word embeddings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    inline,
    lit,
    size,
    when,
)

from modelyard.functions.arrays import pad_sequences
from modelyard.functions.strings import text_length
from modelyard.models.epochs import Schedule, read_history, train_network
from modelyard.models.text_networks import RecurrentStack
from modelyard.operators.joins import update_columns_by_key
from modelyard.operators.metrics import binary_report
from modelyard.operators.sampling import TEST, VALID, random_split_expr
from modelyard.plans.comments.features import (
    COMMENTS,
    FIT_FRACTION,
    LABELS,
    read_comments,
)
from modelyard.plans.comments.ingest import HEADER_ALIASES
from modelyard.plans.texts import TextEncoder, load_text_model, load_text_network
from modelyard.session import run_concurrently
from modelyard.sources.csv_files import HeaderMapping
from modelyard.sources.submissions import Template, write_predictions
from modelyard.sources.tables import train_rows, unlabelled_rows
from modelyard.storage import Folder, materialize

# The 600 inputs are correlated. Scaling them down lets the biases, which matter most for rare labels,
# learn as fast as the weights.
SCHEDULE = Schedule(
    (),
    epochs=100,
    iterations=10,
    patience=2,
    checkpoint_every=20,
    track_auc=True,
    input_gain=0.04,
)


def comment_toxicity_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    schedule: Schedule = SCHEDULE,
) -> DataFrame:
    """Predict six independent toxicity probabilities per comment, training each label on the rows where it is known.

    To resume an interrupted run from its last checkpoint, pass its ``model`` folder as ``model_dir``. A resumed run
    reuses the original vocabulary and fails if the comments in the fit split have changed.
    """
    out = Folder.for_job(spark, "comment_toxicity_scoring", out_dir)
    scored = _train_and_score(
        data_dir, lit(True), schedule, out, out.child("model", instead=model_dir)
    )
    _write_submission(
        unlabelled_rows(read_comments(spark, data_dir, spread=False)),
        unlabelled_rows(scored),
        out,
    )
    return scored


def comment_model_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    schedule: Schedule = SCHEDULE,
) -> DataFrame:
    """Fit the toxicity model and vocabulary on the training comments only, and save both for later inference."""
    out = Folder.for_job(spark, "comment_model_fit", out_dir)
    return _train_and_score(
        data_dir, ~col("is_test"), schedule, out, out.child("model", instead=model_dir)
    )


def comment_scoring(
    spark: SparkSession, data_dir: str, model_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score the test comments with a saved ``model`` folder. Fails if an artifact is missing or from another fit."""
    comments = unlabelled_rows(read_comments(spark, data_dir))
    out = Folder.for_job(spark, "comment_scoring", out_dir)
    scored = out.write(
        "predictions",
        _score(comments, Folder(spark, model_dir)).select("comment_id", *LABELS),
    )
    _write_submission(comments, scored, out)
    return scored


def comment_template_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    template_path: str,
    *,
    out_dir: str | None = None,
    headings: HeaderMapping = HEADER_ALIASES,
) -> DataFrame:
    """Score the test comments with a saved ``model`` folder, and fill the caller's template by id.

    Returns each comment's token ``ids``, the number of out-of-vocabulary words dropped, and its ``row_no`` and
    probabilities in the written submission. The submission columns are null for comments missing from the template.
    """
    predictions = _score(
        unlabelled_rows(read_comments(spark, data_dir)), Folder(spark, model_dir)
    )
    template = Template.read(spark, template_path, ["comment_id", *LABELS], headings)
    out = Folder.for_job(spark, "comment_template_scoring", out_dir)
    n_dropped = text_length(
        coalesce("comment_text", lit(COMMENTS.filler)), "words"
    ) - size("ids")
    token_columns = [
        n_dropped.alias("n_dropped"),
        pad_sequences("ids", COMMENTS.length).alias("ids"),
    ]
    scored = out.write(
        "predictions", predictions.select("comment_id", *token_columns, *LABELS)
    )
    joined = scored.drop(*LABELS).join(
        template.submit(scored, out.path("submission")), "comment_id", "left"
    )
    return joined.select("comment_id", "row_no", "n_dropped", "ids", *LABELS)


def comment_network_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    *,
    out_dir: str | None = None,
    template_path: str | None = None,
    headings: HeaderMapping = HEADER_ALIASES,
) -> DataFrame:
    """Predict six toxicity probabilities per test comment with an externally trained recurrent network.

    ``model_dir`` holds the ``tensors`` of a ``RecurrentStack``, whose input is the pretrained embeddings of a
    comment's 200 token ids. The submission fills the caller's template if one is given.
    """
    network = load_text_network(
        Folder(spark, model_dir), RecurrentStack, COMMENTS, outputs=len(LABELS)
    )
    comments = read_comments(spark, data_dir)
    out = Folder.for_job(spark, "comment_network_scoring", out_dir)
    predictions = TextEncoder.pretrained(comments, COMMENTS, data_dir).score(
        unlabelled_rows(comments), network
    )
    predictions = predictions.withColumn("scores", col("scores").cast("array<float>"))
    scored = out.write(
        "predictions",
        predictions.select("comment_id", *_unpack_label_columns("scores")),
    )
    if template_path:
        Template.read(spark, template_path, ["comment_id", *LABELS], headings).submit(
            scored, out.path("submission")
        )
    else:
        _write_submission(unlabelled_rows(comments), scored, out)
    return scored


def _train_and_score(
    data_dir: str,
    row_filter: Column,
    schedule: Schedule,
    out: Folder,
    model_folder: Folder,
) -> DataFrame:
    """Build the vocabulary from comments matching ``row_filter``, train on their fit split, and score them all."""
    spark = out.spark
    comments, id_source = (
        read_comments(spark, data_dir, spread).filter(row_filter)
        for spread in (True, False)
    )
    setup_tasks = [
        lambda: TextEncoder.resume(model_folder)
        or TextEncoder.pretrained(comments, COMMENTS, data_dir),
        lambda: random_split_expr(
            train_rows(id_source), FIT_FRACTION, "comment_id", schedule.seed
        ),
    ]
    encoder, split = run_concurrently(spark, setup_tasks)
    encoded = encoder.vocabulary.encode(comments).withColumn(
        "split", when(col("is_test"), TEST).otherwise(split)
    )
    persist_tasks = [
        partial(encoder.save, model_folder, id_source),
        partial(materialize, encoded.drop("comment_text")),
    ]
    encoder, encoded = run_concurrently(spark, persist_tasks)
    df, pooled = encoder.pool(encoded)
    training = train_network(
        df, "comment_id", pooled, LABELS, schedule, model_folder, encoder.fit_id
    )

    df = df.withColumns(
        {
            "truths": array(*LABELS),
            "scores": training.network.probabilities(pooled).to_column(),
        }
    )
    scored = out.write(
        "predictions",
        df.select(
            "comment_id", "is_test", "split", *_unpack_label_columns("scores"), "truths"
        ),
    )
    held_out = scored.filter(col("split") == VALID)
    out.write_all(
        {
            "epochs": partial(read_history, model_folder),
            "held_out_metrics": partial(_label_report, held_out),
        }
    )
    return scored.drop("truths")


def _score(comments: DataFrame, model_folder: Folder) -> DataFrame:
    """Return each comment's id, text, token ids and predicted probability for each label."""
    encoder, network = load_text_model(model_folder)
    df, pooled = encoder.pool(encoder.vocabulary.encode(comments))
    df = df.withColumn("scores", network.probabilities(pooled).to_column())
    return df.select(
        "comment_id", "comment_text", "ids", *_unpack_label_columns("scores")
    )


def _unpack_label_columns(array_column: str) -> list[Column]:
    return [col(array_column)[index].alias(label) for index, label in enumerate(LABELS)]


def _label_report(scored: DataFrame) -> DataFrame:
    """Compute loss, accuracy and exact AUC per label, plus the mean AUC across labels."""
    label_structs = arrays_zip(
        lit(list(LABELS)).alias("label"), "truths", array(*LABELS).alias("scores")
    )
    report = materialize(
        binary_report(
            scored.select(inline(label_structs)), "truths", "scores", ["label"]
        )
    )
    return report.withColumn("mean_auc", report.agg(avg("auc")).scalar())


def _write_submission(test_comments: DataFrame, scored: DataFrame, out: Folder) -> None:
    template = test_comments.select("comment_id")
    submission = update_columns_by_key(
        template, scored.select("comment_id", *LABELS), ["comment_id"]
    )
    write_predictions(submission, out.path("submission"), submission.columns)
