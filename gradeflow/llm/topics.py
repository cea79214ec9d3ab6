"""Topic clustering for an unlabeled corpus: spherical k-means on hashed TF-IDF vectors, using Spark built-ins.

Vocabulary differs far more by language than by subject, so each language is clustered separately. All distinct texts
and all their words are used, without sampling. Centroids are a table with one row per language and term. The vectors
are shuffled only once: each iteration scores them all and updates the centroids incrementally from reassigned texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.functions.numeric import ratio_or_zero
from gradeflow.llm.columns import or_empty, unpack_result
from gradeflow.llm.tables import LookupTable, repartition_if_small, stored
from gradeflow.operators.joins import salted_join

_TERM_BITS = 15
TERMS = 1 << _TERM_BITS

# The L2 norm that vectors are scaled to. Weights are integers, so their sums do not depend on row order.
_UNIT = 1 << 16

# Vectors are sorted by this key, so a task processes the terms of one language at a time.
_TEXT_KEY = ["lang_bits", "text_hash", "text_bytes"]

# Each task emits a partial sum per distinct term, so it should process far more words than there are terms.
_WORDS_PER_TASK = 1 << 25


def _split_words() -> Column:
    return F.array_remove(F.split(or_empty("text"), r"\s"), "")


def count_words(docs: DataFrame) -> DataFrame:
    """Add `n_tokens`, the word count of the full `text`, or 0 if it is null."""
    return docs.withColumn("n_tokens", F.size(_split_words()).cast("long"))


def _build_term_vectors(docs: DataFrame, *keep: Column) -> DataFrame:
    """Compute each text's word count (`n_tokens`), `term_set_hash` and sparse term frequency `vector`.

    Each vector entry packs a distinct term into its low bits and the term's count into the bits above.
    """
    terms = F.col("terms")
    run_last_terms = F.col("lasts")
    ends = F.col("ends")
    # Marks repeated terms. All its bits are set, so a bitwise OR with a position leaves it unchanged.
    sentinel = F.lit(-1).cast("long")

    def mask_repeated_term(term: Column, next_term: Column) -> Column:
        return F.call_function("if", term == next_term, sentinel, term)

    def pack_entry(end: Column, previous_end: Column) -> Column:
        return end - previous_end.bitwiseAND(F.lit(-TERMS).cast("long"))

    # Spark interprets lambdas, and element lookups inside them are slow, so zip adjacent elements instead.
    hashed = F.sort_array(
        F.transform(_split_words(), lambda word: F.hash(word).bitwiseAND(TERMS - 1))
    )
    positions = F.sequence(F.lit(0), F.col("n_tokens") * TERMS, F.lit(TERMS))
    terms_with_positions = F.zip_with(
        run_last_terms, positions, lambda term, position: term.bitwiseOR(position)
    )
    return (
        docs.select(*keep, hashed.cast("array<long>").alias("terms"))
        .withColumn("n_tokens", F.size(terms).cast("long"))
        .withColumn(
            "lasts",
            F.zip_with(F.concat(F.array(sentinel), terms), terms, mask_repeated_term),
        )
        .withColumn(
            "term_set_hash",
            F.hash(F.array_remove(run_last_terms, sentinel).cast("array<int>")),
        )
        .withColumn("ends", F.array_remove(terms_with_positions, sentinel))
        .withColumn(
            "vector",
            F.slice(
                F.zip_with(ends, F.concat(F.array(F.lit(0)), ends), pack_entry),
                1,
                F.size(ends),
            ),
        )
        .drop("terms", "lasts", "ends")
    )


def _explode_features(texts: DataFrame, *keep: str) -> DataFrame:
    """Explode vectors into one row per entry, with `feature` (packed language and term) and `weight`.

    The weight is the scaled square root of the relative term frequency, so long and short texts have the same norm.
    """
    feature = F.col("lang_bits").bitwiseOR(F.col("entry").bitwiseAND(TERMS - 1))
    weight = F.ceil(
        _UNIT * F.sqrt(F.shiftright("entry", _TERM_BITS) / F.col("n_tokens"))
    )
    entries = texts.withColumn("entry", F.explode("vector"))
    return entries.select(
        *keep,
        feature.alias("feature"),
        F.zeroifnull(weight).cast("double").alias("weight"),
    )


def _update_term_sums(
    moved: DataFrame, n_topics: int, before: DataFrame | None = None
) -> DataFrame:
    """Return each `feature`'s document frequency (`n_texts`) and per-topic weight sums (`of_<topic>`).

    Updates the sums in `before` by subtracting each moved text from its `last_topic`, if any, and adding it to `topic`.
    """

    def topic_indicator(column: str, topic: int) -> Column:
        return F.col(column).eqNullSafe(topic).cast("double")

    signs = {
        f"of_{i}": topic_indicator("topic", i) - topic_indicator("last_topic", i)
        for i in range(n_topics)
    }
    deltas = _explode_features(moved.withColumns(signs), "last_topic", *signs).select(
        "feature",
        F.col("last_topic").isNull().cast("long").alias("n_texts"),
        *((F.col(name) * F.col("weight")).alias(name) for name in signs),
    )
    combined = deltas if before is None else deltas.unionByName(before)
    return combined.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ["n_texts", *signs])
    )


def _compute_centroids(sums: DataFrame, n_topics: int) -> DataFrame:
    """Return each `feature`'s component of every L2-normalized centroid, multiplied by its IDF, as `of_<topic>`."""
    names = [f"of_{topic}" for topic in range(n_topics)]
    by_lang = Window.partitionBy("lang_no")
    # Drop terms that occur in only one text, since they would only bias it towards its current topic.
    shared_terms = sums.filter("n_texts > 1").withColumn(
        "lang_no", F.shiftright("feature", _TERM_BITS)
    )
    # Approximate each language's text count by its highest document frequency.
    idf = F.log((1 + F.max("n_texts").over(by_lang)) / F.col("n_texts"))
    norms = {
        name: F.sqrt(F.sum((F.col(name) * F.col("idf")) ** 2).over(by_lang))
        for name in names
    }
    scaled = [
        ratio_or_zero(F.col(name) * F.col("idf") ** 2, norms[name])
        .cast("float")
        .alias(name)
        for name in names
    ]
    return shared_terms.withColumn("idf", idf).select("feature", *scaled)


def _assign_nearest_topics(
    texts: DataFrame, centroids: LookupTable, n_topics: int
) -> DataFrame:
    """Assign each text the `topic` with the highest cosine similarity, breaking ties by lowest topic number.

    Texts that share no term with another text are omitted.
    """
    matched = centroids.match(_explode_features(texts, *_TEXT_KEY), _TEXT_KEY)
    cosines = F.array(
        *(F.sum(F.col(f"of_{topic}") * F.col("weight")) for topic in range(n_topics))
    )
    return matched.groupBy(*_TEXT_KEY).agg(
        (F.array_position(cosines, F.array_max(cosines)) - 1).alias("topic")
    )


def _cluster_texts(texts: DataFrame, n_topics: int, steps: int) -> DataFrame:
    """Run k-means and return the key, `n_tokens` and `topic` of each text.

    Expects `texts` to be deduplicated, partitioned and sorted by `_TEXT_KEY`.
    """
    (n_words,) = texts.agg(F.zeroifnull(F.sum("n_tokens"))).first()
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism, n_words // _WORDS_PER_TASK
    )
    moved = texts.withColumns(
        {
            "topic": F.pmod("term_set_hash", F.lit(n_topics)),
            "last_topic": F.lit(None).cast("int"),
        }
    )
    assignments = moved.select(*_TEXT_KEY, "n_tokens", "topic")
    sums = None
    for _ in range(steps):
        sums = stored(
            _update_term_sums(moved.coalesce(n_partitions), n_topics, sums), "term-sums"
        )
        nearest = _assign_nearest_topics(
            texts, LookupTable(_compute_centroids(sums, n_topics), "feature"), n_topics
        )
        joined = assignments.withColumnRenamed("topic", "last_topic").join(
            nearest, _TEXT_KEY, "left"
        )
        # A text with no shared terms is equidistant from all centroids, so it defaults to topic 0.
        topic = F.when(F.col("n_tokens") > 0, F.zeroifnull("topic"))
        updated = stored(joined.withColumn("topic", topic), "topics")
        moved = texts.join(
            updated.filter("topic != last_topic").drop("n_tokens"), _TEXT_KEY
        )
        assignments = updated.drop("last_topic")
    return assignments


def assign_document_topics(
    docs: DataFrame, n_topics: int = 8, steps: int = 4, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Add `n_tokens` (the word count) and `topic` (a cluster within the row's `lang`, such as 'en:3') to each row.

    Texts may be any length, and are scanned twice and tokenized once. Clusters are initialized pseudo-randomly and
    refined over `steps` iterations. Word order does not affect the result. A null or empty text gets zero tokens and
    a null topic, and a null lang is treated as empty. Duplicate texts count once. The `keep` columns (all by default)
    are passed through unless an output column has the same name. Empty input produces empty output.
    """
    lang = or_empty(F.col("lang").cast("string"))
    text = or_empty("text")
    key_exprs = (
        F.shiftleft(F.xxhash64(lang), _TERM_BITS),
        F.xxhash64(lang, text),
        F.octet_length(text),
    )
    key_cols = [expr.alias(name) for expr, name in zip(key_exprs, _TEXT_KEY)]
    keyed_docs = stored(
        docs.select(F.struct(*keep).alias("row"), lang.alias("lang"), *key_cols),
        "keyed-documents",
    )
    # Unlike `stored`, caching preserves partitioning and sort order, so no iteration shuffles or sorts the vectors.
    texts = (
        _build_term_vectors(repartition_if_small(docs), *key_cols)
        .dropDuplicates(_TEXT_KEY)
        .persist()
    )
    try:
        assignments = _cluster_texts(texts, n_topics, steps)
    finally:
        texts.unpersist()
    result = F.struct(
        "n_tokens", F.concat("lang", F.lit(":"), "topic").alias("topic")
    ).alias("result")
    salted_docs = keyed_docs.withColumn("split_no", F.spark_partition_id())
    return unpack_result(
        salted_join(salted_docs, assignments, _TEXT_KEY, spread_by=["split_no"]).select(
            "row", result
        )
    )
