"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage checkpoints its output as Parquet in a shared directory and the next stage reads it back, so losing
an executor does not recompute earlier stages. All stages but the last return the `documents` schema and drop
any extra columns. Every stage processes text of any length without truncation and returns an empty DataFrame
for empty input.
"""

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm import line_dedup, mixing, packing, quality, queries, simhash, topics
from gradeflow.llm.stages import run_stages
from gradeflow.llm.tables import new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier fitted on the labelled documents in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows get the same score. With no positive labels the
    classifier would reject everything, so the filter is skipped with a warning.
    """
    classifier = queries.fit_quality_classifier(spark, sf_dir)
    if not classifier.labels.any():
        warnings.warn(
            f"no document in {sf_dir} is labelled as good, so none is dropped for its quality",
            stacklevel=2,
        )
        return docs.select(*DOCUMENT_COLUMNS)
    return (
        quality.score_documents(docs, classifier)
        .filter(F.col("score") >= queries.MIN_QUALITY)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and recompute `n_chars`.

    Each such line is kept in one document. No rows are dropped. Null text becomes an empty string, and rows
    with the same doc_id count as one document.
    """
    return (
        line_dedup.dedup_lines(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, Hamming distance <= 2).

    Null and empty texts form one cluster. A duplicate doc_id is represented by its maximum text value, and rows
    with a null doc_id are dropped.
    """
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions.

    A null source or language is its own category, null text has zero tokens, and duplicate rows get the same
    random draw.
    """
    topics_df = topics.assign_document_topics(docs.select(*DOCUMENT_COLUMNS))
    mixed_df = mixing.mix_documents(
        topics_df, queries.MIX_TARGETS, keep_share=queries.MIX_KEEP_SHARE
    )
    return mixed_df.filter("selected").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a 1,024-token sequence.

    Null or empty text yields only the EOS token, long text is split into chunks, and duplicate rows are each packed.
    """
    return queries.pack_documents(docs, keep_ids=True)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Pass the `work_dir` of an interrupted run to resume after its last completed stage.
    """
    return run_stages(
        spark, PIPELINE_STAGES, sf_dir, work_dir or new_scratch_path(spark, "pipeline")
    )


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the new Parquet table of sequences"
    )
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages; name it again to resume a stopped run",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("gradeflow corpus pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.input, args.work_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
