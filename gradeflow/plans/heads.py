"""Jobs that fit or fine-tune linear models on feature vectors."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import (
    DATASET_A,
    DATASET_B,
    FEATURE_WIDTH,
    IMAGE_KEY,
    SEED,
    THRESHOLDS,
    WEIGHT_DECAY,
)
from gradeflow.functions.grades import is_valid_grade
from gradeflow.operators.balance import threshold_weights
from gradeflow.operators.confusion import in_dataset
from gradeflow.operators.distributions import roc_summary
from gradeflow.operators.heads import (
    Head,
    attach_vectors,
    iter_head_pages,
    get_latest_vectors,
    filter_valid_vectors,
)
from gradeflow.operators.labels import B_SPLITS
from gradeflow.operators.sampling import TRAIN, VAL, separate_quotas, stratified_split
from gradeflow.plans.inputs import accepted, read_labels_b, validate_labels
from gradeflow.sources.models import NEW_MODEL_ID, read_ordinal_models, save_model
from gradeflow.sources.output import OutputFolder, create_small_dataframe
from gradeflow.sources.tables import read_table
from gradeflow.storage import materialize
from gradeflow.training.blocks import Blocks
from gradeflow.training.heads import adapt_heads, fit_to_convergence
from gradeflow.training.losses import OrdinalLoss

_FIT_SCHEMA = "threshold int, n bigint, pos_weight double, objective double, weights array<double>, bias double"
_ADAPTATION_SCHEMA = (
    "model_id bigint, epoch int, train_loss double, test_loss double, test_qwk double"
)
_HEAD_SCHEMA = (
    "model_id bigint, head_weights array<array<float>>, head_bias array<float>"
)


def fit_ordinal_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weight_decay: float = WEIGHT_DECAY,
    feature_width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Fit the stage-weighted ordinal head to convergence on all of dataset A's graded feature vectors.

    Writes one row per threshold to `fit`, and the head to a `saved_models` table for the scoring jobs.
    """
    output = OutputFolder(spark, output_dir, "fit_ordinal_head")
    vectors = filter_valid_vectors(
        read_table(spark, data_dir, "image_features"), feature_width
    )
    examples = vectors.filter(
        in_dataset(DATASET_A) & is_valid_grade(F.col("true_grade"))
    ).select(
        "feature_id",
        F.lit(TRAIN).alias("split"),
        F.col("true_grade").alias("grade"),
        "features",
    )
    blocks = Blocks(examples, "feature_id", feature_width)
    grade_counts = blocks.census.grade_counts(TRAIN)
    if not grade_counts:
        return output.save("fit", create_small_dataframe(spark, [], _FIT_SCHEMA))

    positive_weights = threshold_weights(grade_counts)
    coefficients, objectives = fit_to_convergence(
        blocks, OrdinalLoss(positive_weights), weight_decay
    )
    save_model(output, Head(NEW_MODEL_ID, coefficients))
    fit_records = [
        {
            "threshold": threshold,
            "n": sum(grade_counts.values()),
            "pos_weight": positive_weights[index],
            "objective": objectives[index],
            "weights": coefficients[index, :-1],
            "bias": coefficients[index, -1],
        }
        for index, threshold in enumerate(THRESHOLDS)
    ]
    return output.save("fit", create_small_dataframe(spark, fit_records, _FIT_SCHEMA))


def adapt_heads_to_external(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    epochs: int = 15,
    step_size: float = 1.0,
    feature_width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Fine-tune each saved ordinal head on B's training split and track its improvement on B's test split.

    Epoch 0 is the saved head before fine-tuning. Writes `epoch_log`, `checkpoints`, and `adapted_models`
    (same schema as `saved_models`). Rerunning with the same output directory resumes training.
    """
    output = OutputFolder(spark, output_dir, "adapt_heads_to_external")
    models = read_ordinal_models(spark, models_dir or data_dir, feature_width)
    features = read_table(spark, data_dir, "image_features").filter(
        in_dataset(DATASET_B)
    )
    joined = attach_vectors(
        accepted(validate_labels(read_labels_b(spark, data_dir, B_SPLITS))),
        features,
        feature_width,
    )
    examples = joined.dropna(subset="features").select(
        "row_no", "split", F.col("diagnosis").alias("grade"), "features"
    )
    blocks = Blocks(materialize(examples), "row_no", feature_width)

    log_dfs = [create_small_dataframe(spark, [], _ADAPTATION_SCHEMA)]
    head_dfs = [create_small_dataframe(spark, [], _HEAD_SCHEMA)]
    if blocks.census.grade_counts(TRAIN):
        for page in iter_head_pages(models):
            adapted_heads, history = adapt_heads(
                blocks, page, epochs, step_size, output
            )
            log_dfs.append(create_small_dataframe(spark, history, _ADAPTATION_SCHEMA))
            head_dfs.append(
                create_small_dataframe(
                    spark, [head.to_record() for head in adapted_heads], _HEAD_SCHEMA
                )
            )
    adapted_models = (
        models.drop("head_weights", "head_bias")
        .join(reduce(DataFrame.unionByName, head_dfs), "model_id")
        .withColumn("saved_at", F.current_timestamp())
        .select(*models.columns)
    )
    return output.save(
        "epoch_log",
        reduce(DataFrame.unionByName, log_dfs),
        adapted_models=adapted_models,
    )


def domain_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    regularization: float = 0.03,
    seed: int = SEED,
    feature_width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Train a classifier to predict the dataset from image features, measuring domain shift and scoring each image.

    Fits a logistic regression with 20% of each dataset held out. Writes `scores` and `held_out_auc`:
    an AUC of 0.5 means no detectable shift, and 1 means the datasets are perfectly separable.
    """
    features = read_table(spark, data_dir, "image_features").filter(
        F.col("dataset").isin(DATASET_A, DATASET_B)
    )
    vectors = get_latest_vectors(features, feature_width)
    images = stratified_split(
        vectors, "dataset", "feature_id", seed=seed, quotas=separate_quotas
    )
    images = images.withColumns(
        {
            "features": array_to_vector("features"),
            "label": in_dataset(DATASET_B).cast("int"),
        }
    )
    train_images = images.filter(F.col("split") == TRAIN)
    if train_images.select("dataset").distinct().count() == 2:
        model = LogisticRegression(regParam=regularization, family="binomial").fit(
            train_images
        )
        # Score with column expressions: the model references its SparkSession, which cannot be serialized
        # to tasks once any query in that session has used observed metrics.
        products = F.zip_with(
            vector_to_array("features"),
            F.lit(model.coefficients.toArray()),
            lambda x, w: x * w,
        )
        margin = (
            F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
            + model.intercept
        )
        images = images.withColumn("prob_b", 1 - 1 / (1 + F.exp(margin)))
    else:
        images = images.withColumn("prob_b", F.lit(None).cast("double"))

    output = OutputFolder(spark, output_dir, "domain_classifier")
    scores = output.save(
        "scores", images.select(*IMAGE_KEY, "feature_id", "split", "prob_b")
    )
    val_scores = (
        scores.filter(F.col("split") == VAL)
        .dropna()
        .withColumn("score", (F.col("prob_b") - 0.5).cast("float"))
    )
    output.save(
        "held_out_auc",
        roc_summary(val_scores, ["split"], "score", in_dataset(DATASET_B)),
    )
    return scores
