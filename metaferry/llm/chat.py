"""Format multimodal conversations as training text, using only built-in Spark expressions.

Each turn is rendered as `<s>ROLE<|content|>PARTS</s>` plus a newline. Text parts are escaped, and
each image, audio or document part becomes a placeholder such as `<|image_1|>`, numbered across the
conversation. Turns are shuffled once, by conversation and turn number range, so that a very long
conversation is distributed across many tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaferry.llm.frames import let

TURN_START = "<s>"
CONTENT_START = "<|content|>"
TURN_END = "</s>\n"

# Strings that must be escaped: this template's delimiters and those that many tokenizers reserve.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "[INST]", "[/INST]")

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}

SEGMENT_TURNS = 1024

# `key` determines `is_whole`. Including it lets filters on it be pushed down below the formatting.
_SEGMENT_KEY = ("key", "is_whole")

_CONTROL_FIRST_CHARS = sorted({control[0] for control in CONTROL_STRINGS})


def escape(text: Column) -> Column:
    """Escape each control string by inserting a backslash after its first character.

    That character is also escaped when a backslash follows it, which keeps escaping reversible, and
    when the text ends in a partial control string that the next part could complete. Null becomes
    an empty string.
    """
    escaped = F.coalesce(text, F.lit(""))
    for first_char in _CONTROL_FIRST_CHARS:
        suffixes = [
            control[1:] for control in CONTROL_STRINGS if control[0] == first_char
        ]
        partials = sorted(
            {suffix[:length] for suffix in suffixes for length in range(len(suffix))}
        )
        lookaheads = [
            r"\\",
            *map(re.escape, suffixes),
            *(re.escape(partial) + r"\z" for partial in partials),
        ]
        escaped = F.regexp_replace(
            escaped, f"{re.escape(first_char)}(?={'|'.join(lookaheads)})", r"$0\\"
        )
    return escaped


def unescape(text: Column) -> Column:
    for first_char in _CONTROL_FIRST_CHARS:
        text = F.replace(text, F.lit(first_char + "\\"), F.lit(first_char))
    return text


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each part type is rendered and how many tokens it expands to.

    Each `visit_TYPE` method maps a part to `(kind, text, n_tokens)`, setting `kind` for attachments
    and `text` otherwise. Subclasses support new types by adding such methods. Missing sizes default
    to one tile, one second or one page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Dispatch on part type (text if null). Unknown types become zero-token attachments."""
        part_type = F.lower(F.coalesce(part["type"], F.lit("text")))
        branches = [
            F.when(part_type == name.removeprefix("visit_"), getattr(self, name)(part))
            for name in dir(self)
            if name.startswith("visit_")
        ]
        return F.coalesce(*branches, self.attachment("attachment", F.lit(0)))

    def visit_text(self, part: Column) -> Column:
        return _make_visit_result(None, escape(part["text"]), F.lit(0))

    def visit_image(self, part: Column) -> Column:
        tiles_x = _ceil_at_least_one(part["width"] / self.tile_pixels)
        tiles_y = _ceil_at_least_one(part["height"] / self.tile_pixels)
        return self.attachment("image", tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", _ceil_at_least_one(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )

    def attachment(self, kind: str, n_tokens: Column) -> Column:
        return _make_visit_result(kind, None, n_tokens)


def _make_visit_result(
    kind: str | None, text: Column | None, n_tokens: Column
) -> Column:
    return F.struct(
        F.lit(kind).cast("string").alias("kind"),
        F.lit(text).cast("string").alias("text"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value).try_cast("int"), F.lit(1)).cast("long")


def with_text_parts(turns: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a `parts` column that wraps each plain-text turn in a single text part."""
    part = F.struct(F.lit("text").alias("type"), F.col(text_col).alias("text"))
    return turns.withColumn("parts", F.array(part))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format `(conv_id, turn, role, parts)` rows into one row per conversation.

    `parts` is an array of structs with any subset of `PART_FIELDS`. The result has `conv_id`,
    `formatted`, `loss_spans` with `(start, length)` for each assistant text part, `attachments`
    with `(start, length, turn, kind, uri, n_tokens)` for each placeholder, and their total
    `attachment_tokens`. Spans are zero-based and measured in UTF-8 bytes.

    Turns are ordered by `turn`, nulls last, with ties broken by role and then content. Duplicate
    rows become duplicate turns. A null role, text, part or parts array is treated as empty, and
    null ids are grouped into one conversation. Other columns are ignored, and empty input yields
    empty output. There is no truncation, so the formatted text must fit in a single row; use
    `format_segments` to split it across rows.
    """
    segments = format_segments(turns, visitor, segment_turns=segment_turns)
    concatenated = _concat_segments(segments.where(~F.col("is_whole")))
    return segments.where("is_whole").select(*concatenated.columns).union(concatenated)


def format_segments(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Like `format_conversations`, but return one row per range of `segment_turns` turn numbers.

    Segments are formatted independently, so conversation length is unbounded. Turns with the same
    `turn` value, including null, always share a segment. Concatenating the texts by `segment`,
    nulls last, gives the full conversation. Placeholders are numbered across the conversation,
    spans are relative to their segment, and `is_whole` flags single-segment conversations.
    """
    if segment_turns < 1:
        raise ValueError("A segment must hold at least one turn.")

    def collect_spans(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", "length", *fields)))
        )

    is_attachment = F.col("kind").isNotNull()
    rendered_parts = _render_parts(
        _assign_segments(turns, visitor, segment_turns), visitor
    )
    segments = rendered_parts.groupBy(*_SEGMENT_KEY).agg(
        F.array_join(collect_spans(F.lit(True), "place", "piece")["piece"], "").alias(
            "formatted"
        ),
        collect_spans(~is_attachment & (F.col("role") == "assistant")).alias(
            "loss_spans"
        ),
        collect_spans(is_attachment, "turn", "kind", "uri", "n_tokens").alias(
            "attachments"
        ),
        F.sum("n_tokens").alias("attachment_tokens"),
    )
    return segments.select("key.*", "*").drop("key")


def _assign_segments(
    turns: DataFrame, visitor: PartVisitor, segment_turns: int
) -> DataFrame:
    """Add each turn's segment `key`, the attachment count of earlier segments, and `is_whole`."""
    input_fields = turns.schema["parts"].dataType.elementType.names

    def conform_to_schema(part: Column) -> Column:
        fields = {
            name: part[name] if name in input_fields else F.lit(None)
            for name in PART_FIELDS
        }
        return F.struct(
            *[col.cast(PART_FIELDS[name]).alias(name) for name, col in fields.items()]
        )

    # A struct join key makes the join null-safe for null ids and turn numbers.
    key = F.struct(
        "conv_id", F.floor(F.col("turn") / segment_turns).alias("segment")
    ).alias("key")
    keyed_turns = turns.select(
        key, "turn", "role", F.transform("parts", conform_to_schema).alias("parts")
    )

    attachments = F.filter(
        "parts", lambda part: visitor.visit(part)["kind"].isNotNull()
    )
    attachment_counts = keyed_turns.groupBy("key").agg(
        F.sum(F.array_size(attachments)).alias("attached")
    )
    conversation_window = Window.partitionBy("key.conv_id")
    ordered_window = conversation_window.orderBy(F.asc_nulls_last("key.segment"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_metadata = attachment_counts.select(
        "key",
        F.zeroifnull(F.sum("attached").over(preceding_window)).alias("attached_before"),
        (F.count("*").over(conversation_window) == 1).alias("is_whole"),
    )
    return keyed_turns.join(segment_metadata, "key")


def _render_parts(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Return one row per part, with its rendered `piece` (delimiters included) and content span."""
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    ordered_window = segment_window.orderBy("turn", "role", "parts")
    parts = (
        turns.withColumns(
            {
                "turn_number": F.row_number().over(ordered_window),
                "count": F.size("parts"),
            }
        )
        .select("*", F.posexplode_outer("parts").alias("place", "part"))
        .withColumns(
            {"visited": visitor.visit(F.col("part")), "place": F.zeroifnull("place")}
        )
        .select("*", "part.uri", "visited.*")
    )

    running_window = segment_window.orderBy("turn_number", "place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(CONTENT_START))
    attachment_number = F.col("attached_before") + F.count("kind").over(running_window)
    delimited_parts = parts.withColumns(
        {
            "opening": F.when(F.col("place") == 0, header).otherwise(""),
            "content": F.coalesce(
                "text", F.format_string("<|%s_%d|>", "kind", attachment_number)
            ),
            "closing": F.when(F.col("place") + 1 < F.col("count"), "").otherwise(
                TURN_END
            ),
        }
    )
    opening_len, content_len, closing_len = map(
        F.octet_length, ("opening", "content", "closing")
    )
    return delimited_parts.select(
        *(*_SEGMENT_KEY, "turn", "role", "place", "kind", "uri", "n_tokens"),
        F.concat("opening", "content", "closing").alias("piece"),
        (
            F.sum(opening_len + content_len + closing_len).over(running_window)
            - content_len
            - closing_len
        ).alias("start"),
        content_len.alias("length"),
    )


def _concat_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each conversation's formatted segments and shift their span offsets to match."""
    running_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("segment"))
    byte_length = F.octet_length("formatted")
    offset = F.col("shift")

    def collect_ordered(value: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct(offset, value.alias("value"))))[
            "value"
        ]

    def concat_spans(spans_col: str) -> Column:
        shifted = F.transform(
            spans_col, lambda span: span.withField("start", span["start"] + offset)
        )
        return F.flatten(collect_ordered(shifted)).alias(spans_col)

    with_offsets = segments.withColumn(
        "shift", F.sum(byte_length).over(running_window) - byte_length
    )
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(collect_ordered(F.col("formatted")), "").alias("formatted"),
        concat_spans("loss_spans"),
        concat_spans("attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of `(role, text)`, keeping placeholders."""

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = F.split(
            F.substr(raw_turn, F.lit(len(TURN_START) + 1)), re.escape(CONTENT_START), 2
        )
        return let(
            F.transform(role_and_text, unescape),
            lambda unescaped: F.struct(
                unescaped[0].alias("role"), unescaped[1].alias("text")
            ),
        )

    raw_turns = F.filter(
        F.split(formatted, re.escape(TURN_END)), lambda turn: turn != ""
    )
    return F.transform(raw_turns, parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span."""

    def extract_span(content: Column, span: Column) -> Column:
        return unescape(
            F.substr(content, span["start"] + 1, span["length"]).cast("string")
        )

    utf8_bytes = formatted.cast("binary")
    return let(
        utf8_bytes,
        lambda content: F.transform(spans, lambda span: extract_span(content, span)),
    )


def compute_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for auditing."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = conversations.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_span_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachments",
        "attachment_tokens",
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("attachments").alias("n_attachments"),
        "attachment_tokens",
    )
