"""Tests for evaluating a model head saved by a training job."""

from gradeflow.plans.evaluation import evaluate_cross_domain
from gradeflow.plans.graders import train_and_test_across_domains


def test_evaluation_reports_overlap_with_training_set(spark, sample_dir, tmp_path):
    # Training with a different seed changes the split, so most evaluation rows are also in the training set.
    training_result = train_and_test_across_domains(
        spark, sample_dir, f"{tmp_path}/model", epochs=1, seed=1
    )
    evaluate_cross_domain(
        spark, sample_dir, f"{tmp_path}/report", models_dir=f"{tmp_path}/model"
    )
    predictions = spark.read.parquet(f"{tmp_path}/report/predictions")
    scored_ids = {row.row_no for row in predictions.filter("dataset = 'A'").collect()}
    overlap = scored_ids & {
        row.row_no for row in training_result.filter("split = 'train'").collect()
    }
    assert overlap
    assert spark.read.parquet(f"{tmp_path}/report/training_overlap").collect() == [
        (len(scored_ids), len(overlap))
    ]
