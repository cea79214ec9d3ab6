"""Convert chat records with mixed layouts into training text with a loss mask.

A hash of a record's nested field paths selects the mapping that converts it to canonical turns. A
template then renders the turns. Only the schema string is sent to Python; the text is processed by
Spark's built-in functions, with no shuffle.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from gradeflow.llm.chat_layouts import LAYOUTS, Layout, LayoutSelector
from gradeflow.llm.columns import evaluate_once, or_empty, unpack_result

_ESCAPE = "\\"
_SPANS_TYPE = "array<struct<start: int, length: int>>"

# Spark's limits on the length of a string in `parse_json` (characters) and the size of a variant (bytes).
_MAX_PARSE_LENGTH = 20_000_000
MAX_RECORD_BYTES = 128 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, role, a newline, text, `turn_end` and a newline.

    In a text or role, a backslash is escaped as `\\0` and the two markers as `\\1` and `\\2`; in a role, a newline
    is escaped as `\\3`. This prevents text from injecting a turn and makes `parse` the exact inverse of `render`.
    """

    turn_start: str = "<turn>"
    turn_end: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = (self.turn_start, self.turn_end)
        overlap = any(
            left.endswith(right[:length])
            for left, right in itertools.product(markers, markers)
            for length in range(1, len(right))
        )
        nested = self.turn_start in self.turn_end or self.turn_end in self.turn_start
        if (
            overlap
            or nested
            or any(
                _ESCAPE in marker or "\n" in marker or marker[0].isdigit()
                for marker in markers
            )
        ):
            raise ValueError(
                "markers may not overlap, begin with a digit, or hold a backslash or line break"
            )

    def _codes(self, is_role: bool) -> list[tuple[Column, Column]]:
        reserved_tokens = [_ESCAPE, self.turn_start, self.turn_end, *["\n"] * is_role]
        return [
            (F.lit(token), F.lit(f"{_ESCAPE}{index}"))
            for index, token in enumerate(reserved_tokens)
        ]

    def _escape(self, text: Column, is_role: bool = False) -> Column:
        for token, escape_sequence in self._codes(is_role):
            text = F.replace(text, token, escape_sequence)
        return text

    def _unescape(self, text: Column, is_role: bool = False) -> Column:
        for token, escape_sequence in reversed(self._codes(is_role)):
            text = F.replace(text, escape_sequence, token)
        return text

    def render(self, turns: Column) -> Column:
        """Render canonical turns as `text`, with `loss_spans` locating the trained text in zero-based code points."""
        suffix = f"{self.turn_end}\n"

        def prepare_turn(turn: Column) -> Column:
            return F.struct(
                F.concat(
                    F.lit(self.turn_start),
                    self._escape(turn["role"], is_role=True),
                    F.lit("\n"),
                ).alias("header"),
                self._escape(turn["text"]).alias("body"),
                (turn["role"] == self.trained_role).alias("is_trained"),
            )

        def add_span(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(turn["header"])
            length = F.length(turn["body"])
            extended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), length.alias("length"))
            )
            spans = F.when(turn["is_trained"], extended).otherwise(acc["spans"])
            return F.struct(
                (start + length + len(suffix)).alias("end"), spans.alias("spans")
            )

        def concat_turns(prepared: Column) -> Column:
            rendered = F.transform(
                prepared,
                lambda turn: F.concat(turn["header"], turn["body"], F.lit(suffix)),
            )
            initial_acc = F.struct(
                F.lit(0).alias("end"), F.array().cast(_SPANS_TYPE).alias("spans")
            )
            spans = F.aggregate(prepared, initial_acc, add_span)["spans"]
            return F.struct(
                F.array_join(rendered, "").alias("text"), spans.alias("loss_spans")
            )

        return evaluate_once(F.transform(turns, prepare_turn), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse rendered text back into canonical turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            header_and_body = F.split(
                F.substr(rendered_turn, F.lit(len(self.turn_start) + 1)), "\n", 2
            )
            role = self._unescape(header_and_body[0], is_role=True)
            return F.struct(
                role.alias("role"), self._unescape(header_and_body[1]).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(text, rf"\Q{self.turn_end}\E\n"), ""), parse_turn
        )

    def trained_texts(self, text: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each span of the loss mask."""
        return F.transform(
            loss_spans,
            lambda span: self._unescape(
                F.substr(text, span["start"] + 1, span["length"])
            ),
        )


def _parse_record(records: DataFrame) -> Column:
    (field,) = records.select("record").schema
    if isinstance(field.dataType, VariantType):
        return F.col("record")
    if not isinstance(field.dataType, StringType):
        return F.to_variant_object("record")
    # `from_json` is slower, but its string length limit can be raised.
    options = {
        "maxStringLen": str(2**31 - 1),
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    is_long = F.octet_length("record") > _MAX_PARSE_LENGTH
    return F.when(is_long, F.from_json("record", "variant", options)).otherwise(
        F.try_parse_json("record")
    )


def _record_validation_error(records: DataFrame) -> Column:
    is_json = isinstance(records.schema["record"].dataType, StringType)
    size = F.octet_length("row.record") if is_json else F.lit(0)
    parse_error = F.when(size > MAX_RECORD_BYTES, "too_large").otherwise("unreadable")
    return F.when(F.col("parsed").isNull(), parse_error).when(
        F.col("choice.layout").isNull(), "unknown_layout"
    )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Format each `record`, adding `schema_fingerprint`, `layout`, `turns`, `text`, `loss_spans` and `problem`.

    Records are JSON strings, variants or structs. Rendered records can be concatenated, so a very long
    conversation may span several rows, as in the output of `chat_turns.group_turns`.

    A record that cannot be formatted keeps its row and fingerprint; all other added columns except `problem` are
    null. `problem` is 'unreadable' for null or invalid JSON, 'too_large' for JSON over Spark's 128 MB record limit,
    or 'unknown_layout' if no mapping matches; group those rows by fingerprint to find the missing mappings.
    A null role or text is treated as empty, and unmapped fields are ignored. Duplicate rows are kept. Other
    columns pass through unless an output column has the same name. Empty input produces empty output.
    """
    selector = LayoutSelector(layouts)

    @F.arrow_udf("schema_fingerprint string, layout string")
    def select_layout(schemas: pa.Array) -> pa.Array:
        encoded_schemas = schemas.dictionary_encode()
        choices = [
            selector.select(schema) for schema in encoded_schemas.dictionary.to_pylist()
        ]
        choice_type = pa.struct(
            {"schema_fingerprint": pa.string(), "layout": pa.string()}
        )
        return pa.array(choices, choice_type).take(encoded_schemas.indices)

    conversions = [
        F.when(
            F.col("choice.layout") == name,
            F.concat(*(part.turns(F.col("parsed")) for part in parts)),
        )
        for name, parts in layouts.items()
    ]
    formatted = (
        records.select(
            F.struct("*").alias("row"), _parse_record(records).alias("parsed")
        )
        .withColumn("choice", select_layout(or_empty(F.schema_of_variant("parsed"))))
        .withColumn("turns", F.coalesce(*conversions))
        .withColumn("rendered", template.render(F.col("turns")))
    )
    result = F.struct(
        "choice.*",
        "turns",
        "rendered.*",
        _record_validation_error(records).alias("problem"),
    )
    return unpack_result(formatted.select("row", result.alias("result")))
