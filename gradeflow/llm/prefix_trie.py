"""Prefix trie of conversation turns, built as a burst trie (Heinz, Zobel and Williams, 2002).

The trie identifies shared conversation prefixes and how much duplicate storage and encoding can be avoided. Texts
are hashed to turn ids map-side, and identical id sequences are aggregated into one suffix. A container with too
many suffixes bursts: its root becomes an access trie node, and its suffixes are split into one container per next
turn. The remaining containers are sorted and scanned to build subtries, whose totals roll up to their ancestors.

Conversations are split into segments of bounded length, each starting in its own container, so that neither
common prefixes nor very long conversations cause task skew.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeflow.llm.columns import or_empty
from gradeflow.llm.tables import LookupTable, stored
from gradeflow.operators.joins import salted_join, flag_probable_matches
from gradeflow.operators.ranking import number_rows

STRETCH_TURNS = 256
CONTAINER_SUFFIXES = 4096

_NODE_SCHEMA = (
    "node_id binary, parent_id binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
)
_SUBTREE_TOTALS = ("n_leaves", "saved_tokens")
_ID_HALVES = ("high", "low")
_STRETCH = ["conv_id", "start"]
_FIRST_LOOK_AHEAD = 4
_ROWS_AT_ONCE = 2048


def _normalize_turns(df: DataFrame) -> DataFrame:
    role = or_empty("role").alias("role")
    text = or_empty("text").alias("text")
    return df.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", role, text
    )


def _turn_id() -> Column:
    digest = F.sha2(
        F.concat_ws(":", F.octet_length("role").cast("string"), "role", "text"), 256
    )
    return F.unhex(F.substring(digest, 1, 32)).alias("turn_id")


def encode_turns(df: DataFrame) -> DataFrame:
    """Encode turns (`conv_id`, `turn`, `role`, `text`) as trie steps (`conv_id`, `depth`, `turn_id`, `n_tokens`).

    Every conversation starts with the same empty root step at depth 0, followed by its turns from depth 1. `turn_id`
    is the SHA-256 of the role and full text, truncated to 128 bits. `n_tokens` is the text length in UTF-8 bytes.

    Null turn numbers sort first, and ties are broken by role and text; only texts that may tie are shuffled. A null
    role or text is treated as empty. Duplicate rows count as separate turns. Rows with a null conv_id are dropped,
    and other columns are ignored.
    """
    turns = _normalize_turns(df)
    key_cols = ["conv_id", "turn"]
    duplicate_keys = turns.groupBy(*key_cols).count().where("count > 1")
    encoded = flag_probable_matches(turns, duplicate_keys, key_cols, "may_tie").select(
        *key_cols,
        F.when(F.col("may_tie"), F.struct("role", "text")).alias("tie_break"),
        _turn_id(),
        F.octet_length("text").cast("long").alias("n_tokens"),
        # A unique tiebreaker lets large groups of identical rows be split across tasks.
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = number_rows(
        stored(encoded, "turn-ids"), ["conv_id"], ["turn", "tie_break", "serial"]
    ).rows
    turn_step = F.struct((F.col("position") + 1).alias("depth"), "turn_id", "n_tokens")
    root_step = F.struct(
        F.lit(0).alias("depth"), F.lit(b"").alias("turn_id"), F.lit(0).alias("n_tokens")
    )
    steps = F.when(F.col("position") == 0, F.array(root_step, turn_step)).otherwise(
        F.array(turn_step)
    )
    return numbered.select("conv_id", F.inline(steps))


def _segment_start(depth: Column, stretch_turns: int) -> Column:
    return (depth - depth % stretch_turns).alias("start")


def _build_segments(steps: DataFrame, stretch_turns: int) -> DataFrame:
    """Split conversations into segments, returning one row per `conv_id` and `start` depth.

    Each row has the `path` of node ids, their token counts (`tokens`), the id of the preceding node (`anchor`),
    and whether another segment follows (`goes_on`).

    A node id is the XOR of the 128-bit hashes of the (depth, turn id) pairs in its prefix, which distinguishes
    siblings by turn id. Unlike a chained hash, it can be computed for all segments in parallel: a conversation's
    cumulative XOR needs only two values per segment.
    """

    def to_binary_id(halves: Iterable[Column]) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    def compute_node_id(step: Column) -> Column:
        return to_binary_id(
            step[half].bitwiseXOR(F.zeroifnull(half)) for half in _ID_HALVES
        )

    window = (
        Window.partitionBy(*_STRETCH)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segments = (
        steps.select(
            "conv_id",
            "depth",
            "turn_id",
            "n_tokens",
            _segment_start(F.col("depth"), stretch_turns),
        )
        .withColumns(
            {
                half: F.bit_xor(F.xxhash64(F.lit(half), "depth", "turn_id")).over(
                    window
                )
                for half in _ID_HALVES
            }
        )
        .groupBy(*_STRETCH)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("depth", *_ID_HALVES, "n_tokens"))
            ).alias("steps")
        )
    )
    conv_window = Window.partitionBy("conv_id").orderBy("start")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_links = (
        segments.where((F.col("start") > 0) | (F.size("steps") == stretch_turns))
        .select(
            *_STRETCH,
            *(F.element_at("steps", -1)[half].alias(half) for half in _ID_HALVES),
        )
        .select(
            *_STRETCH,
            *(
                F.bit_xor(half).over(preceding_window).alias(half)
                for half in _ID_HALVES
            ),
            F.lead("start").over(conv_window).alias("next_start"),
        )
    )
    return segments.join(segment_links, _STRETCH, "left").select(
        *_STRETCH,
        to_binary_id(map(F.col, _ID_HALVES)).alias("anchor"),
        F.transform("steps", compute_node_id).alias("path"),
        F.col("steps.n_tokens").alias("tokens"),
        F.col("next_start").isNotNull().alias("goes_on"),
    )


def _burst_containers(
    suffixes: DataFrame, container_suffixes: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized containers and return the access trie nodes and the suffixes assigned to containers.

    Each suffix gets its container's root `node_id` and that node's index in `path` (`place`). Only suffixes from
    burst containers enter the next iteration, and the lookahead doubles each time, so long shared prefixes need
    few iterations.
    """
    access_nodes = []
    assigned = []
    level = 0
    lookahead = _FIRST_LOOK_AHEAD
    path_idx = F.col("place")
    while not suffixes.isEmpty() or not access_nodes:
        exploded = (
            suffixes.select(
                "*",
                F.posexplode(F.slice("path", level + 1, lookahead)).alias(
                    "place", "node_id"
                ),
            )
            .withColumn("place", path_idx + level)
            .withColumn("parent_id", F.coalesce(F.get("path", path_idx - 1), "anchor"))
        )
        containers = exploded.groupBy(
            "node_id", "parent_id", (F.col("start") + path_idx).alias("depth")
        ).agg(
            F.count("*").alias("n_suffixes"),
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            ((F.sum("n_convs") - 1) * F.max(F.get("tokens", path_idx))).alias(
                "saved_tokens"
            ),
        )
        burst = LookupTable(
            containers.where(F.col("n_suffixes") > container_suffixes), "node_id"
        )
        access_nodes.append(burst.rows.drop("n_suffixes"))
        joined = burst.attach(
            burst.attach(exploded, "head", _STRETCH),
            "head_above",
            _STRETCH,
            on=["parent_id"],
        )
        assigned.append(
            joined.where(
                F.col("head").isNull()
                & ((path_idx == level) | F.col("head_above").isNotNull())
            )
        )
        level = level + lookahead
        lookahead = 2 * lookahead
        is_pending = (
            F.col("head").isNotNull()
            & (path_idx == level - 1)
            & (F.size("path") > level)
        )
        suffixes = stored(
            joined.where(is_pending).select(*suffixes.columns), "suffixes"
        )
    return reduce(DataFrame.unionByName, access_nodes), reduce(
        DataFrame.unionByName, assigned
    )


def _iter_suffix_nodes(suffixes: Iterable[dict]) -> Iterator[dict]:
    """Yield trie nodes from sorted suffixes. The stack holds the current path; all other visited nodes are complete."""
    stack = []

    def unwind_stack(length: int) -> Iterator[dict]:
        while len(stack) > length:
            node = stack.pop()
            node["n_leaves"] += not (node["n_children"] or node["goes_on"])
            node["saved_tokens"] += (node["n_convs"] - 1) * node["n_tokens"]
            if stack:
                parent = stack[-1]
                parent["n_children"] += 1
                parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
                for metric in ("n_convs", *_SUBTREE_TOTALS):
                    parent[metric] += node[metric]
                parent["children"].append(node)
            else:
                yield node
            yield from (
                child | {"parent_conv_id": node["conv_id"]}
                for child in node.pop("children")
            )

    for suffix in suffixes:
        ids = suffix["path"]
        common_prefix_len = sum(
            node["node_id"] == node_id for node, node_id in zip(stack, ids)
        )
        yield from unwind_stack(common_prefix_len)
        for step in range(common_prefix_len, len(ids)):
            node = dict.fromkeys(
                ["n_convs", "n_children", "goes_on", *_SUBTREE_TOTALS], 0
            )
            node |= {
                "node_id": ids[step],
                "parent_id": ids[step - 1] if step else suffix["parent_id"],
                "children": [],
            }
            node |= {
                "conv_id": suffix["conv_id"],
                "depth": suffix["depth"] + step,
                "n_tokens": suffix["tokens"][step],
            }
            stack.append(node)
        stack[-1] |= {"n_convs": suffix["n_convs"], "goes_on": suffix["goes_on"]}
    yield from unwind_stack(0)


def _sweep(containers: DataFrame, stretch_turns: int) -> DataFrame:
    """Build each container's subtrie, with totals local to the container. Roots have no `parent_conv_id` yet."""
    schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:][:_ROWS_AT_ONCE]
            for batch in batches
            for start in range(0, len(batch), _ROWS_AT_ONCE)
        )
        suffixes = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for nodes in itertools.batched(_iter_suffix_nodes(suffixes), _ROWS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(nodes, schema)

    sliced_cols = (
        F.slice(name, F.col("place") + 1, stretch_turns).alias(name)
        for name in ("path", "tokens")
    )
    depth = (F.col("start") + F.col("place")).alias("depth")
    suffixes = containers.select(
        "node_id", "parent_id", depth, *sliced_cols, "conv_id", "n_convs", "goes_on"
    )
    return (
        suffixes.repartition("node_id")
        .sortWithinPartitions("node_id", "path")
        .mapInArrow(build_nodes, _NODE_SCHEMA)
    )


def _aggregate_subtree_totals(
    subtrie_parents: DataFrame, segments: DataFrame, stretch_turns: int
) -> DataFrame:
    """Compute the child counts and subtree totals that containers and access trie nodes add to their ancestors.

    Any conversation through a subtrie's parent also passes through all its ancestors, so totals are propagated
    along the one with the lowest conv_id: as `marks` within the same segment, and as a running sum to earlier ones.
    """
    segment_ends = segments.where("goes_on").select(
        "conv_id", (F.col("start") + stretch_turns - 1).alias("depth")
    )
    later_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_totals = (
        subtrie_parents.unionByName(segment_ends, allowMissingColumns=True)
        .fillna(0)
        .groupBy("conv_id", _segment_start(F.col("depth"), stretch_turns))
        .agg(
            F.collect_list(F.struct("depth", "n_children", *_SUBTREE_TOTALS)).alias(
                "marks"
            ),
            *(F.sum(metric).alias(metric) for metric in _SUBTREE_TOTALS),
        )
        .withColumns(
            {
                metric: F.zeroifnull(F.sum(metric).over(later_window))
                for metric in _SUBTREE_TOTALS
            }
        )
    )
    depth = F.col("start") + F.col("place")
    zero = F.lit(0).cast("long")

    def sum_metric(marks: Column, metric: str, initial: Column) -> Column:
        return F.sum(
            F.aggregate(marks, initial, lambda acc, mark: acc + mark[metric])
        ).alias(metric)

    at_node = F.filter("marks", lambda mark: mark["depth"] == depth)
    in_subtree = F.filter("marks", lambda mark: mark["depth"] >= depth)
    return (
        segment_totals.join(segments, _STRETCH)
        .select(*segment_totals.columns, F.posexplode("path").alias("place", "node_id"))
        .where(depth <= F.array_max("marks.depth"))
        .groupBy("node_id")
        .agg(
            sum_metric(at_node, "n_children", zero),
            *(sum_metric(in_subtree, c, F.col(c)) for c in _SUBTREE_TOTALS),
        )
    )


def _merge_subtries(
    parts: DataFrame, segments: DataFrame, stretch_turns: int
) -> DataFrame:
    """Merge access trie nodes and container subtries into one trie, filling in totals and `parent_conv_id`."""
    metrics = ("n_children", *_SUBTREE_TOTALS)
    subtrie_roots = parts.where(
        F.col("parent_conv_id").isNull() & F.col("parent_id").isNotNull()
    )
    subtrie_parents = subtrie_roots.groupBy(
        "parent_id", (F.col("depth") - 1).alias("depth")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_children"),
        *(F.sum(metric).alias(metric) for metric in _SUBTREE_TOTALS),
    )
    subtree_totals = _aggregate_subtree_totals(subtrie_parents, segments, stretch_turns)
    ancestors = LookupTable(
        subtree_totals.join(parts.select("node_id", "conv_id"), "node_id"), "node_id"
    )
    joined = ancestors.attach(
        ancestors.attach(parts, "own", ["node_id"]),
        "parent",
        ["node_id"],
        on=["parent_id"],
    )
    updated_cols = {
        metric: F.col(metric) + F.zeroifnull(f"own.{metric}") for metric in metrics
    }
    updated_cols["parent_conv_id"] = F.coalesce("parent_conv_id", "parent.conv_id")
    return joined.withColumns(updated_cols).select(*parts.columns)


@dataclass(frozen=True)
class Trie:
    """A prefix trie: its `nodes`, and `ends`, which maps each `conv_id` to its terminal `node_id`.

    Each node has a `node_id`, `depth`, `parent_id` and `parent_conv_id`; the last two are null for the root.
    `n_convs` counts the conversations that share the node's prefix, and `conv_id` is their lowest id; the node
    represents that conversation's turn at `depth`. `n_leaves` and `saved_tokens` (tokens duplicated beyond the
    first copy) are summed over the node and its descendants. `n_children` counts its direct children.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    steps: DataFrame,
    *,
    stretch_turns: int = STRETCH_TURNS,
    container_suffixes: int = CONTAINER_SUFFIXES,
) -> Trie:
    """Build a trie from the output of `encode_turns`. A conversation may consist of only its root step at depth 0.

    A container holds at most `container_suffixes` distinct suffixes of at most `stretch_turns` turns. Neither
    limit affects the result, and duplicate conversations use no extra capacity. Other columns are ignored.
    Empty input produces an empty trie with no root.
    """
    if min(stretch_turns, container_suffixes) < 1:
        raise ValueError("stretch_turns and container_suffixes must be positive")
    segments = stored(_build_segments(steps, stretch_turns), "stretches")
    suffixes = segments.groupBy("start", "anchor", "path", "tokens").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_or("goes_on").alias("goes_on"),
    )
    access_nodes, containers = _burst_containers(
        stored(suffixes, "suffixes"), container_suffixes
    )
    parts = _sweep(containers, stretch_turns).unionByName(
        access_nodes, allowMissingColumns=True
    )
    parts = stored(parts.fillna(0, ["n_children", "n_leaves"]), "trie-parts")
    terminal_nodes = segments.where(~F.col("goes_on")).select(
        "conv_id", F.element_at("path", -1).alias("node_id")
    )
    return Trie(_merge_subtries(parts, segments, stretch_turns), terminal_nodes)


def deduplicate_prefixes(df: DataFrame) -> Trie:
    """Deduplicate shared prefixes in a chat log, returning a trie whose nodes include `role` and `text`.

    The path from the root (which has no turn) to a terminal node reconstructs a conversation, so the two tables
    can replace the log. Nulls and duplicates are handled as in `encode_turns`. Texts are deduplicated before the
    shuffle, and the join is salted to spread hot keys, such as the text 'ok', across tasks.
    """
    steps = stored(encode_turns(df), "steps")
    trie = build_trie(steps)
    nodes = stored(
        trie.nodes.join(steps.drop("n_tokens"), ["conv_id", "depth"]), "trie-nodes"
    )
    texts = (
        _normalize_turns(df)
        .select("role", "text")
        .distinct()
        .select(_turn_id(), "role", "text")
    )
    with_texts = salted_join(nodes, texts, ["turn_id"], "left", spread_by=["node_id"])
    return Trie(with_texts.select(*trie.nodes.columns, "role", "text"), trie.ends)
