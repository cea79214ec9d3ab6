"""Stratified splits, balanced resampling, batching and mixup. All are deterministic and produce exact sizes."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import (
    BATCH_SIZE,
    GRADES,
    HOLDOUT_PERCENT,
    MIXUP_ALPHA,
    MIXUP_PROBABILITY,
    SEED,
)
from gradeflow.functions.draws import KeyedRandom
from gradeflow.operators.joins import salted_join
from gradeflow.operators.ranking import number_rows

# Split names. External rows are not used for training.
TRAIN, VAL, EXTERNAL = "train", "val", "external"


def _held_out_count(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def proportional_quotas(sizes: Mapping, percent: int = HOLDOUT_PERCENT) -> dict:
    """Allocate `percent` of all rows, rounded up, across strata by largest remainder; ties go to the lower stratum."""
    n_rows = sum(sizes.values())
    n_held_out = _held_out_count(n_rows, percent)
    quotas = {stratum: size * n_held_out // n_rows for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sizes[stratum] * n_held_out % n_rows), stratum)
    )
    for stratum in by_remainder[: n_held_out - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def separate_quotas(sizes: Mapping, percent: int = HOLDOUT_PERCENT) -> dict:
    """Return `percent` of each stratum's size, rounded up."""
    return {stratum: _held_out_count(size, percent) for stratum, size in sizes.items()}


def _lookup_literal(key_col: str, mapping: Mapping) -> Column:
    """Look up `key_col` in a small literal map of integers. Return 0 if the map is empty."""
    return (
        F.create_map(*map(F.lit, chain(*mapping.items())))[F.col(key_col)]
        if mapping
        else F.lit(0)
    )


def stratified_split(
    df: DataFrame,
    stratum_col: str = "diagnosis",
    tiebreak_col: str = "row_no",
    *,
    percent: int = HOLDOUT_PERCENT,
    seed: int = SEED,
    quotas: Callable[[Mapping, int], dict] = proportional_quotas,
) -> DataFrame:
    """Set `split` to 'val' for an exact fraction of each stratum and to 'train' for the rest.

    Each stratum holds out the rows with the lowest MD5 of '<seed>:<id_code>', so downstream jobs in any
    engine can reproduce the split from the ids. Also adds `split_size`, the row count for the row's
    stratum and split.
    """
    hashed = df.withColumn("_digest", F.md5(F.concat(F.lit(f"{seed}:"), "id_code")))
    numbering = number_rows(hashed, [stratum_col], ["_digest", tiebreak_col])
    quota = _lookup_literal(stratum_col, quotas(numbering.group_sizes(), percent))
    is_held_out = F.col("position") < quota
    return numbering.rows.withColumns(
        {
            "split": F.when(is_held_out, VAL).otherwise(TRAIN),
            "split_size": F.when(is_held_out, quota).otherwise(
                F.col("group_size") - quota
            ),
        }
    ).drop("_digest", "position", "group_size")


def sample_balanced(labels: DataFrame, epochs: int, *, seed: int = SEED) -> DataFrame:
    """Sample with replacement, with all grades equally likely. Each `epoch` has as many rows as `labels`.

    Inverse class frequency weighting is equivalent to sampling a grade and then a row position within
    it. Each draw is therefore an equi-join and needs no cumulative sum of weights. The join is salted
    to handle skew, because the few rows of a rare grade receive a fifth of all draws.
    """
    numbering = number_rows(labels, ["diagnosis"], ["row_no"])
    sizes = numbering.group_sizes()
    epoch_size = sum(sizes.values())
    rng = KeyedRandom(seed, "draw")

    def generate_draws(count: int) -> DataFrame:
        draw_ids = labels.sparkSession.range(count).toDF("draw")
        grades = draw_ids.withColumn(
            "diagnosis", rng.choice("grade", list(sizes or GRADES))
        )
        return grades.withColumn(
            "position", rng.index("place", _lookup_literal("diagnosis", sizes))
        )

    draws = generate_draws(epochs * epoch_size)
    first_epoch = generate_draws(epoch_size)
    return salted_join(
        draws,
        numbering.rows,
        ["diagnosis", "position"],
        "left",
        spread_by=["draw"],
        keys_like=first_epoch,
    ).select(
        (batch_index(F.col("draw"), epoch_size) + 1).cast("int").alias("epoch"),
        (F.col("draw") % epoch_size).alias("draw_no"),
        *labels.columns,
    )


def batch_index(position: Column, batch_size: int) -> Column:
    """Return the 0-based batch index for a 0-based row position."""
    return F.floor(position / batch_size)


def split_into_batches(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Batch each group's rows in order, adding `batch_no`, `slot` and `batch_size`. The last batch may be partial."""
    position = F.col("position")
    remaining_rows = F.col("group_size") - (position - position % batch_size)
    return number_rows(df, partition_by, order_by).rows.select(
        *df.columns,
        batch_index(position, batch_size).alias("batch_no"),
        (position % batch_size).cast("int").alias("slot"),
        F.least(remaining_rows, F.lit(batch_size)).cast("int").alias("batch_size"),
    )


def mixup_arrays(source_col: str, partner_col: str) -> Column:
    """Compute `lam * source + (1 - lam) * partner` element-wise, using the `lam` column."""
    return F.zip_with(
        source_col, partner_col, lambda x, y: F.col("lam") * x + (1 - F.col("lam")) * y
    )


def mixup(
    batched: DataFrame,
    key_col: str,
    vector_cols: Sequence[str],
    *,
    batch: Sequence[str] = ("batch_no",),
    carry: Sequence[str] = (),
    alpha: float = MIXUP_ALPHA,
    probability: float = MIXUP_PROBABILITY,
    seed: int = SEED,
) -> DataFrame:
    """Apply mixup (Zhang et al., 2018) to the `vector_cols` of `split_into_batches` output.

    Each batch is `mixed` with the given probability. A mixed batch samples one coefficient `lam` from
    Beta(alpha, alpha) and a uniform permutation of its rows, whose keys become `partner_id`. In other
    batches `lam` is 1 and each row is paired with itself. Rows are collected per batch, so groups stay small.

    `batch` lists the columns that identify a batch. Each `carry` column is passed through, with the
    partner's value in `partner_<name>`.
    """
    rng = KeyedRandom(seed, *batch)
    mixed = F.col("mixed")
    lam = F.col("lam")
    members = F.col("members")

    def with_sort_key(member: Column) -> Column:
        return F.struct(
            KeyedRandom(seed, *batch, member[key_col]).order("partner").alias("luck"),
            member.alias("row"),
        )

    keyed_members = F.transform(members, with_sort_key)
    pairs = (
        batched.groupBy(*batch)
        .agg(
            F.sort_array(F.collect_list(F.struct(key_col, *carry, *vector_cols))).alias(
                "members"
            )
        )
        .withColumn("mixed", rng.chance("mixed", probability))
        .withColumn(
            "lam", F.when(mixed, rng.symmetric_beta("lam", alpha)).otherwise(1.0)
        )
        .withColumn(
            "partners",
            F.when(mixed, F.sort_array(keyed_members)["row"]).otherwise(members),
        )
        .select(
            *batch,
            "mixed",
            "lam",
            F.inline(F.arrays_zip("members", "partners")).alias("own", "partner"),
        )
    )
    return pairs.select(
        F.col("own")[key_col].alias(key_col),
        *batch,
        "mixed",
        "lam",
        F.col("partner")[key_col].alias("partner_id"),
        *[F.col("own")[column].alias(column) for column in carry],
        *[F.col("partner")[column].alias(f"partner_{column}") for column in carry],
        *[
            mixup_arrays(f"own.{vector}", f"partner.{vector}").alias(vector)
            for vector in vector_cols
        ],
    )
