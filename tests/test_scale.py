"""Scalability tests for large, skewed inputs: partition balance, broadcast limits and scan pruning."""

import re
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.jobs import JOBS
from gradeflow.operators import arrow, heads, joins, outputs
from gradeflow.operators.confusion import kappa
from gradeflow.operators.ranking import top_n_per_group, number_rows
from gradeflow.plans import shift
from gradeflow.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql, get_job_sql
from tests.tables import START_TIME, write_tables


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    with settings(
        spark, autoBroadcastJoinThreshold=-1, adaptive_coalescePartitions_enabled=False
    ):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which half the rows share one hot key."""
    return spark.range(40_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, like_a_cluster, skewed, how
):
    lookup_df = spark.range(600).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(
    ("n_rows", "n_keys"), [(0, 1), (56, 50), (400_000, 400_000), (400_000, 5000)]
)
def test_uniform_keys_are_not_salted(spark, like_a_cluster, capsys, n_rows, n_keys):
    df = spark.range(n_rows).withColumn("key", F.col("id") % n_keys)
    with settings(spark, shuffle_partitions=200):
        assert joins.estimate_salt_counts(df, ["key"]) == {}
        joined_df = joins.salted_join(
            df, spark.range(n_keys).toDF("key"), ["key"], spread_by=["id"]
        )
    assert "Generate" not in get_query_plan(joined_df, capsys)


def test_salt_count_scales_with_hot_key_frequency(spark):
    key = (
        F.when(F.col("id") % 2 == 0, -1)
        .when(F.col("id") % 8 == 1, -2)
        .when(F.col("id") % 64 == 3, -3)
    )
    df = spark.range(320_000).select(key.otherwise(F.col("id")).alias("key"))
    hashes = dict(
        df.filter("key < 0").distinct().select("key", F.xxhash64("key")).collect()
    )
    salt_counts = joins.estimate_salt_counts(df, ["key"])
    assert salt_counts == {
        hashes[-1]: pytest.approx(16.5, abs=0.5),
        hashes[-2]: pytest.approx(4.5, abs=0.5),
    }


def test_gradcam_overlays_do_not_salt_photos(spark, sample_dir, like_a_cluster, capsys):
    with settings(spark, shuffle_partitions=200):
        assert "_salt" not in get_query_plan(
            JOBS["gradcam_overlays"](spark, sample_dir), capsys
        )


def test_number_rows_distributes_hot_key_and_matches_window_functions(
    like_a_cluster, skewed
):
    numbered_df = number_rows(skewed, ["key"], [F.desc("id")]).rows
    window = Window.partitionBy("key")
    position = (F.row_number().over(window.orderBy(F.desc("id"))) - 1).alias("position")
    assert_same_rows(
        numbered_df,
        skewed.select("*", position, F.count("*").over(window).alias("group_size")),
    )
    assert get_max_partition_fraction(numbered_df) < 0.25


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    top_n_df = top_n_per_group(skewed, ["key"], ["id"], 3)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert "Partial" in get_query_plan(top_n_df, capsys)
    assert_same_rows(
        top_n_df, skewed.withColumn("place", row_number).filter("place <= 3")
    )


def test_kappa_is_accurate_for_trillions_of_rows(spark):
    cells = [
        (0, 0, 1),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 1),
        (2, 2, 2),
        (2, 3, 1),
        (3, 2, 1),
        (4, 2, 1),
        (4, 4, 1),
    ]
    confusion_df = spark.createDataFrame(
        cells, "true_grade int, prediction int, n bigint"
    ).withColumn("n", F.col("n") * 10**12)
    assert confusion_df.agg(kappa()).first()[0] == pytest.approx(0.760479, abs=1e-6)
    assert confusion_df.withColumn("prediction", F.lit(3)).agg(kappa()).first()[0] == 0


@pytest.mark.parametrize(
    "name",
    [
        "prepare_training_set",
        "build_external_set",
        "assign_batches",
        "confidence_histogram",
        "quick_shift_check",
        "shift_distances",
        "score_features",
        "model_agreement",
        "running_best",
        "learning_rate_history",
        "background_attention",
    ],
)
def test_large_input_code_paths_match_reference_sql(
    spark, awkward_dir, like_a_cluster, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(heads, "HEADS_PER_PASS", 2)
    with settings(spark, execution_arrow_maxRecordsPerBatch=3):
        assert_same_rows(
            JOBS[name](spark, awkward_dir), run_sql(get_job_sql(name), awkward_dir)
        )


def test_metrics_prune_columns_and_push_down_grade_filter(spark, sample_dir, capsys):
    plan = get_query_plan(JOBS["overall_metrics"](spark, sample_dir), capsys)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "output_id",
        "model_id",
        "dataset",
        "true_grade",
        "logits",
    ]
    assert "LessThanOrEqual(true_grade,4)" in plan


@pytest.mark.parametrize(
    "name", ["model_agreement", "threshold_auc", "confusion_matrix", "hardest_images"]
)
def test_pairwise_and_ranking_metrics_avoid_joins_and_single_partition(
    spark, sample_dir, capsys, name
):
    assert not re.search(
        "Join|Cartesian|SinglePartition",
        get_query_plan(JOBS[name](spark, sample_dir), capsys),
    )


def test_label_join_shuffles_outputs_once(spark, sample_dir, like_a_cluster, capsys):
    plan = get_query_plan(JOBS["match_outputs_to_labels"](spark, sample_dir), capsys)
    nodes = re.findall(r"\) (Exchange|Sort)\nInput(.*)", plan)
    assert [
        node
        for node, columns in nodes
        if "model_id" in columns and "id_code" in columns
    ] == ["Exchange", "Sort"]
    assert "Broadcast" not in plan


@pytest.mark.parametrize("hot_id", ["testcard", None])
def test_hot_image_id_does_not_skew_partitions(like_a_cluster, skewed, hot_id):
    id_code = F.when(F.col("key") == 0, hot_id).otherwise(F.col("key").cast("string"))
    outputs_df = skewed.selectExpr(
        "key", "id AS output_id", "1 AS model_id", "'A' AS dataset", "2 AS true_grade"
    )
    partitioned_df = outputs._partition_outputs_by_image(
        outputs_df.withColumn("id_code", id_code)
    )
    assert (
        get_max_partition_fraction(partitioned_df) < 0.25
        and partitioned_df.agg(F.sum("n")).first()[0] == 40_000
    )


@pytest.mark.parametrize("copies", [1, 2, 2 * joins.MIN_PIECE_ROWS + 1])
def test_label_matching_handles_null_keys_and_duplicates_regardless_of_skew(
    spark, tmp_path, copies
):
    output_rows = [
        (1, 1, "A", "twice", 0),
        (1, 1, "A", "twice", 2),
        (2, 1, "A", "twice", 1),
        (3, 1, "A", "twice", 1),
        (None, 1, "A", "twice", None),
        (1, 1, "A", "once", 7),
        (4, 1, "A", None, 3),
        (5, 1, "A", None, 3),
        (6, 1, "A", "", 3),
        (7, None, "A", "once", 4),
        (8, 1, None, "once", 4),
    ]
    labels = [
        ("twice", 0),
        ("twice", 1),
        ("once", 4),
        ("once", None),
        ("unscored", 2),
        (None, 3),
        ("", 3),
    ]
    data_dir = write_tables(
        tmp_path,
        model_outputs=[
            (*key, "pad", grade, None, START_TIME) for *key, grade in output_rows
        ]
        * copies,
        labels_a=[(row_no, *label) for row_no, label in enumerate(labels)],
    )
    assert set(JOBS["match_outputs_to_labels"](spark, data_dir).collect()) == {
        (1, "A", 9, 4, 2, 2, 1, 1, 3),
        (None, "A", 1, 1, 0, 0, 0, 2, 0),
        (1, None, 1, 1, 0, 1, 0, 0, 0),
    }


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 512)
    keys_df = spark.range(0, 40_000, 40)
    candidate_ids = {
        row.id for row in joins.prefilter_by_keys(skewed, keys_df, ["id"]).collect()
    }
    assert candidate_ids >= set(range(0, 40_000, 40)) and len(candidate_ids) < 2500
    flagged_rows = joins.flag_probable_matches(
        skewed, keys_df, ["id"], "maybe"
    ).collect()
    assert (
        len(flagged_rows) == 40_000
        and {row.id for row in flagged_rows if row.maybe} == candidate_ids
    )


def get_python_input_plan(df: DataFrame, column: str) -> str:
    """Return the physical plan between the column's first FileScan and the nearest preceding MapInArrow node."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if "FileScan" in line and f"{column}#" in line
    )
    python_index = max(
        i for i, line in enumerate(lines[:scan_index]) if "MapInArrow" in line
    )
    return "\n".join(lines[python_index:scan_index])


@pytest.mark.parametrize("name", ["gradcam_overlays", "background_attention"])
def test_photos_without_captures_are_filtered_before_udf_or_shuffle(
    spark, sample_dir, name
):
    plan = get_python_input_plan(JOBS[name](spark, sample_dir), "pixels")
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "Exchange" not in plan


def test_preview_pushes_down_path_upper_bound_to_pixel_scan(spark, sample_dir, capsys):
    plan = get_query_plan(
        shift._compute_first_photo_stats(read_table(spark, sample_dir, "photos"), 5),
        capsys,
    )
    assert plan.count("pixels:binary") == 1 and "LessThanOrEqual(file_path," in plan


def test_learning_rate_history_uses_no_python_udfs(spark, sample_dir, capsys):
    assert not re.search(
        "Arrow|Python",
        get_query_plan(JOBS["learning_rate_history"](spark, sample_dir), capsys),
    )


def test_map_rows_splits_large_results_into_batches(spark, monkeypatch):
    monkeypatch.setattr(arrow, "RESULT_BATCH_BYTES", 2500)
    monkeypatch.setattr(
        type(spark.range(1)), "mapInArrow", lambda df, func, schema: func
    )
    map_partition = arrow.map_rows(
        spark.range(7),
        lambda row_id: {"rgb": bytes([row_id]) * 1000},
        ["id"],
        "rgb binary",
        ["id"],
    )
    batches = [
        batch.to_pylist()
        for batch in map_partition([pa.record_batch({"id": range(7), "_0": range(7)})])
    ]
    assert list(map(len, batches)) == [3, 3, 1]
    assert sum(batches, []) == [
        {"id": row_id, "rgb": bytes([row_id]) * 1000} for row_id in range(7)
    ]
