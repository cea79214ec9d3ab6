"""Tests for the job registry and the CLI."""

import pytest

from gradeflow.cli import build_parser, main
from gradeflow.jobs import JOBS
from tests.compare import get_job_sql

JOBS_WITH_OTHER_INPUTS = ("import_store", "grade_photos_with_network")


@pytest.mark.parametrize("name", JOBS)
def test_job_help_uses_docstring(capsys, name):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if not get_job_sql(name) and name not in JOBS_WITH_OTHER_INPUTS
    ],
)
def test_jobs_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()


def test_top_level_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_report_is_written_under_job_name(spark, awkward_dir, tmp_path):
    main(
        [
            "pick_by_position",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--positions",
            "3",
            "5",
        ]
    )
    assert sorted(
        row.set_index
        for row in spark.read.parquet(str(tmp_path / "pick_by_position")).collect()
    ) == [3, 5]


def test_options_are_passed_to_job_that_writes_its_own_outputs(
    spark, awkward_dir, tmp_path
):
    main(
        [
            "prepare_training_set",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--held-out-percent",
            "100",
        ]
    )
    assert [path.name for path in (tmp_path / "training_set").glob("split=*")] == [
        "split=val"
    ]


def test_stream_options_are_exposed_as_separate_flags(spark, awkward_dir, tmp_path):
    main(
        [
            "stream_best_checkpoint",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert list((tmp_path / "best_checkpoints/commits").glob("0*.json"))


def test_network_inference_requires_backbone_path(capsys):
    with pytest.raises(SystemExit):
        main(["grade_photos_with_network", "--input", "in", "--output", "out"])
    assert "--backbone-path" in capsys.readouterr().err
