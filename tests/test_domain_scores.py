"""Tests that domain classifier scores are independent of earlier queries in the Spark session."""

import numpy as np
from numpy.testing import assert_allclose
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gradeflow.plans.heads import domain_classifier
from tests.compare import index_by_key
from tests.tables import START_TIME, write_tables


def test_scores_match_model_probabilities_after_query_with_observation(spark, tmp_path):
    observation = Observation()
    spark.range(1).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 1}

    vectors = (
        (np.random.default_rng(0).normal(size=(60, 3)) + np.arange(60)[:, None] % 2)
        .astype(np.float32)
        .tolist()
    )
    features = [
        (key, "AB"[key % 2], f"eye{key}", None, vector, START_TIME)
        for key, vector in enumerate(vectors)
    ]
    data_dir = write_tables(tmp_path, image_features=features)
    scores = index_by_key(
        domain_classifier(spark, data_dir, feature_width=3), "feature_id"
    )

    train_rows = [
        (key % 2, Vectors.dense(vectors[key]))
        for key, row in scores.items()
        if row["split"] == "train"
    ]
    model = LogisticRegression(regParam=0.03).fit(
        spark.createDataFrame(train_rows, ["label", "features"])
    )
    expected = [
        model.predictProbability(Vectors.dense(vector))[1] for vector in vectors
    ]
    assert_allclose([scores[key]["prob_b"] for key in range(60)], expected, atol=1e-6)
