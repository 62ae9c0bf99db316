"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Implemented entirely with Spark SQL expressions. Text is escaped to prevent turn injection: a
backslash is inserted after the first character of every special token, and existing backslashes
are doubled.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 256


def _escape_regex(text: str) -> str:
    """Return a regular expression that matches ``text`` literally."""
    return re.sub(r"([^\w\s])", r"\\\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text and ``end``.

    The three delimiters are escaped as special tokens, as are the ``reserved`` tokens used by other
    templates and tokenizers.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        delimiters = (self.start, self.separator, self.end)
        if any(
            len(token) < 2 or "\\" in token for token in (*delimiters, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        non_leading_chars = {char for delimiter in delimiters for char in delimiter[1:]}
        prefix_matches = sum(
            delimiter.startswith(prefix)
            for delimiter in delimiters
            for prefix in delimiters
        )
        if prefix_matches > len(delimiters) or any(
            delimiter[0] in non_leading_chars for delimiter in delimiters
        ):
            raise ValueError(
                "The marks of a turn must differ and must not be able to overlap."
            )

    def escape(self, text: Column) -> Column:
        token_pattern = "|".join(
            map(_escape_regex, (self.start, self.separator, self.end, *self.reserved))
        )
        return F.regexp_replace(text, rf"(?s)(?=\\|{token_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs."""

        def parse_turn(segment: Column) -> Column:
            header = F.substring_index(segment, self.separator, 1)
            role = F.substr(header, F.lit(len(self.start) + 1))
            text = F.substring_index(segment, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.split(formatted, _escape_regex(self.end))
        return F.transform(F.array_remove(segments, ""), parse_turn)

    def read_masked(self, formatted: Column | str, spans: Column | str) -> Column:
        """Extract and unescape the text of each loss mask span."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            ),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, part, formatted, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length`` of each assistant text, in code
    points. A new ``part`` starts every ``turns_per_part`` turn numbers, so a very long conversation
    is split across tasks and training examples. Concatenating the parts in order gives the full
    conversation. Empty input returns no rows.

    Turns are ordered by turn number, then role and text, and are not deduplicated. Turns with a
    null number come last, in a null part. A null role or text is treated as an empty string. Rows
    with a null ``conv_id`` are grouped into one conversation. Other columns are ignored.
    """

    def escape_column(name: str) -> Column:
        return template.escape(F.coalesce(F.col(name).cast("string"), F.lit("")))

    escaped_df = turns_df.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        F.concat(
            F.lit(template.start), escape_column("role"), F.lit(template.separator)
        ).alias("head"),
        escape_column("text").alias("body"),
        (F.col("role") == "assistant").alias("learned"),
    )
    rendered = F.concat("head", "body", F.lit(template.end))
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "head", "body")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_offset = F.coalesce(
        F.sum(F.length(rendered)).over(preceding_window), F.lit(0)
    ).cast("int")
    start = (F.col("before") + F.length("head")).alias("start")
    span = F.when(F.col("learned"), F.struct(start, F.length("body").alias("length")))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("before", rendered.alias("text")))
    )
    return (
        escaped_df.withColumn("before", turn_offset)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(sorted_turns["text"], "").alias("formatted"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )
