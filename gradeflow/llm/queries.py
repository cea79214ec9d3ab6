"""Queries that run each corpus operator on a full table with production settings and report output digests."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm import (
    collocations,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    packing,
    prefix_trie,
    quality,
    simhash,
    syncmers,
    token_files,
    topics,
)
from gradeflow.llm.chat import ChatTemplate, format_chats
from gradeflow.llm.digests import digest_members, digest_parts
from gradeflow.llm.license_templates import NAME_TEMPLATES, TEMPLATES
from gradeflow.llm.ranges import with_next_document
from gradeflow.llm.tables import read_corpus_table, new_scratch_path, stored
from gradeflow.llm.tokenizing import vocabulary_path
from gradeflow.llm.url_filters import ALLOW, BLOCK, UrlRules
from gradeflow.sources.output import create_small_dataframe

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
MIN_QUALITY = 0.7

# Sources are smoothed more than languages and their topics. Keeping half of the tokens leaves room to rebalance.
MIX_TARGETS = {
    "source": mixing.SmoothedTarget(0.5),
    "lang": mixing.SmoothedTarget(0.7),
    "topic": mixing.SmoothedTarget(0.7, "lang"),
}
MIX_KEEP_SHARE = 0.5

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate boilerplate lines dropped per document and a digest of the remaining text."""
    deduplicated = line_dedup.dedup_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def token_export_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the corpus to token files, then read them back to report each document's offset, length and checksum."""
    export_dir = output_dir or new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        _read_texts(spark, data_dir),
        export_dir,
        vocabulary_path(TOKENIZER_FILE),
        end_id=EOS_TOKEN_ID,
    )
    exported = token_files.read_token_files(spark, export_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _round_trip_chats(parts: DataFrame) -> DataFrame:
    """Format chat records, then recover their turns and training text from only the formatted text and loss mask."""
    template = ChatTemplate()
    formatted = format_chats(parts, template).withColumn(
        "turns", template.parse(F.col("text"))
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(serialized_turns, "").alias("turns"),
        F.array_join(
            template.trained_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    ).withColumn("loss_chars", F.length("loss").cast("long"))


def chat_report(parts: DataFrame) -> DataFrame:
    """Report digests of each conversation's turns and training text after a format/parse round trip.

    `parts` is the output of `chat_turns.group_turns`, optionally converted to any schema `format_chats` supports.
    """
    text_cols = ("turns", "loss")
    sum_cols = ("n_turns", "loss_chars", "formatted_chars")
    is_split = F.col("n_parts") > 1
    unsplit = (
        _round_trip_chats(parts.filter(~is_split))
        .withColumns({name: F.sha2(name, 256) for name in text_cols})
        .drop("part")
    )
    combined = unsplit.unionByName(
        digest_parts(
            _round_trip_chats(parts.filter(is_split)),
            "conv_id",
            "part",
            text_cols,
            sum_cols,
        )
    )
    digests = combined.withColumnsRenamed(
        {name: f"{name}_sha256" for name in text_cols}
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> quality.KnnClassifier:
    """Fit the quality classifier on the labelled documents, holding out a quarter for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality.fit_classifier(
        _read_texts(spark, data_dir), labels.filter(~_is_holdout())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and flag whether it meets the quality threshold and whether it is in the holdout set."""
    scored = quality.score_documents(
        _read_texts(spark, data_dir), fit_quality_classifier(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document. The `base` columns cover only plain name matches for MIT, Apache and GPL."""
    template_ids = [TEMPLATES.index(template) for template in NAME_TEMPLATES]
    scanned = licenses.scan_licenses(_read_texts(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(template_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(licenses.distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def fingerprint_report(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Report each document's fingerprint and its Jaccard similarity to an edited copy and to the next document.

    `edit_fn` builds the edited copy from the current and next texts. A good fingerprint has high similarity to
    the edited copy and low similarity to the next document, so the two columns help calibrate a threshold.
    """
    fingerprinter = syncmers.Syncmers()
    derived_cols = {
        "codes": fingerprinter.fingerprint(F.col("text")),
        "placed": syncmers.positional_anchors(F.col("codes")),
    }
    return (
        with_next_document(docs, derived_cols)
        .withColumn("edited", edit_fn(F.col("text"), F.col("next_text")))
        .withColumn("edited_codes", fingerprinter.fingerprint(F.col("edited")))
        .withColumn("edited_placed", syncmers.positional_anchors(F.col("edited_codes")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            syncmers.to_hex(F.col("codes")).alias("fingerprint"),
            syncmers.to_hex(F.col("edited_codes")).alias("edited_fingerprint"),
            syncmers.jaccard_similarity(F.col("placed"), F.col("edited_placed")).alias(
                "near_edited"
            ),
            syncmers.jaccard_similarity(F.col("placed"), F.col("next_placed")).alias(
                "near_next"
            ),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.group_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", simhash.to_hex(F.col("fingerprint")))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw for a sample balanced by source, language and topic.

    Uses the table's `topic` column if present; otherwise topics are assigned by clustering.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    keep_cols = ["doc_id", "source", "lang"]
    enriched = (
        topics.count_words(docs)
        if "topic" in docs.columns
        else topics.assign_document_topics(docs, keep=keep_cols)
    )
    metadata = stored(
        enriched.select("doc_id", *MIX_TARGETS, "n_tokens"), "described-documents"
    )
    return mixing.mix_documents(metadata, MIX_TARGETS, keep_share=MIX_KEEP_SHARE)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, among all embeddings, for each one whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20
    )


def pack_documents(docs: DataFrame, *, keep_ids: bool) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum.

    The `ids` column is dropped before the shuffle unless `keep_ids` is set.
    """
    capacity = packing.SequenceCapacity()
    pieces = packing.tokenize_and_split(
        docs,
        vocabulary_path(TOKENIZER_FILE),
        end_id=EOS_TOKEN_ID,
        max_tokens=capacity.longest_piece,
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    n_pools = packing.estimate_pool_count(
        *docs.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))).first()
    )
    return packing.pack_pieces(
        pieces if keep_ids else pieces.drop("ids"), n_pools, capacity
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences using best-fit bin packing."""
    return pack_documents(_read_texts(spark, data_dir), keep_ids=False)


def trie_report(steps: DataFrame) -> DataFrame:
    """Report each trie node for `prefix_trie.encode_turns` steps, with a digest of the conversations ending at it."""
    trie = prefix_trie.build_trie(steps)
    nodes = trie.nodes.join(
        digest_members(trie.ends, "node_id", "conv_id"), "node_id", "left"
    )
    ends_sha256 = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return nodes.withColumn("ends_sha256", ends_sha256).drop(
        "node_id", "parent_id", "sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in `URL_RULES` and verdict. Unmatched pages are allowed."""
    records = [dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES]
    rules = UrlRules(
        create_small_dataframe(
            spark, records, "verdict string, host string, path string"
        )
    )
    return rules.judge(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    ).drop("url")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among 2- to 4-word phrases that occur at least 30 times."""
    return collocations.mine_collocations(
        read_corpus_table(spark, data_dir, "documents")
    )
