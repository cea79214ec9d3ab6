"""Group chat logs with one row per turn into size-limited records for `chat.format_chats`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.columns import or_empty
from gradeflow.operators.joins import join_summary
from gradeflow.operators.ranking import number_rows

_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "content"]


def _turns_to_records(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS)))
    messages = F.transform(
        sorted_turns, lambda turn: turn.dropFields("is_unnumbered", "turn")
    )
    parts = turns.groupBy("conversation", "part", "n_parts").agg(
        F.struct(messages.alias("messages")).alias("record")
    )
    return parts.select("conversation.conv_id", "part", "n_parts", "record")


def group_turns(
    df: DataFrame, turns_per_part: int = 256, bytes_per_part: int = 4 << 20
) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into conversation records.

    Returns `conv_id`, `part` (zero-based), `n_parts` and a `record` of messages. A record has at most
    `turns_per_part` turns and, unless it is a single turn, at most `bytes_per_part` bytes. A conversation over
    either limit is sorted across tasks and split by row position rather than turn number. All other
    conversations are shuffled once.

    Null turn numbers sort last, and ties are broken by role and text. A null role or text is treated as empty.
    Duplicate rows are kept. Rows with a null conv_id form one conversation. Other columns are ignored. Empty
    input produces empty output.
    """
    turns = df.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("content"),
    )
    size = F.octet_length("role") + F.octet_length("content")
    count = F.col("count")
    per_part = F.col("per_part")
    max_turns = F.least(
        F.lit(turns_per_part), F.floor(F.try_divide(F.lit(bytes_per_part), F.max(size)))
    )
    oversized_conversations = (
        turns.groupBy("conversation")
        .agg(
            F.count("*").alias("count"),
            F.sum(size).alias("bytes"),
            F.greatest(max_turns, F.lit(1)).alias("per_part"),
        )
        .filter((count > turns_per_part) | (F.col("bytes") > bytes_per_part))
    )
    joined = join_summary(turns, oversized_conversations, ["conversation"], "left")
    single_part = joined.filter(count.isNull()).withColumns(
        {"part": F.lit(0), "n_parts": F.lit(1)}
    )
    multi_part = number_rows(
        joined.filter(count.isNotNull()), ["conversation"], _SORT_COLUMNS
    ).rows.withColumns(
        {
            "part": F.floor(F.col("position") / per_part),
            "n_parts": F.ceil(count / per_part),
        }
    )
    return _turns_to_records(single_part).unionByName(_turns_to_records(multi_part))
