"""Shared pytest fixtures."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from gradeflow.storage import Journal
from tests.tables import START_TIME, generate_dirty_tables, make_photo_row, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny plans, so fast JIT compilation and codegen caching outweigh peak performance.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to catch jobs that derive dates from the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated sample tables (about 1,000 labels)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the generated tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables with dirty data and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[pytest.param("sample_dir", marks=pytest.mark.exhaustive), "awkward_dir"]
)
def data_dir(request) -> str:
    """Parametrize a test over the sample and dirty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at_third_checkpoint(monkeypatch):
    """Interrupt a training job once, just before it checkpoints its third epoch."""
    original_append = Journal.append
    interrupted_epochs = []

    def fail_once(journal, epoch, record):
        if epoch == 3 and not interrupted_epochs:
            interrupted_epochs.append(epoch)
            raise InterruptedError
        original_append(journal, epoch, record)

    monkeypatch.setattr(Journal, "append", fail_once)


@pytest.fixture
def tinted_dir(tmp_path) -> str:
    """Write noisy synthetic photos for both datasets, with red intensity increasing by grade."""
    rng = np.random.default_rng(0)
    labels_a = [(key, f"eye{key}", key % 5) for key in range(100)]
    labels_b = [(key, "test", f"eye{key}", key % 5) for key in range(20)]
    files = [("A", f"a/images/{name}.png", grade) for _, name, grade in labels_a]
    files += [("B", f"b/test/{name}.jpg", grade) for _, _, name, grade in labels_b]
    photos = [
        make_photo_row(
            path,
            rng.normal([60, 90, 40 + 45 * grade], 8, (12, 12, 3)).clip(0, 255),
            dataset,
        )
        for dataset, path, grade in files[1:]
    ]
    listing = [(path, 1, START_TIME) for _, path, _ in files]
    labels_a.append((400, "eye1", None))
    return write_tables(
        tmp_path / "in",
        labels_a=labels_a,
        labels_b=labels_b,
        photos=photos,
        file_listing=listing,
    )
