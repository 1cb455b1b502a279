"""Format conversations as training text with a loss mask and parse them back, in native Spark."""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import sanitize_text


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a block of turns by one role: ``[INST]role[/INST]one[SEP]two</s>``.

    Inside roles and texts, a backslash goes behind every backslash and behind the first character
    of every control string. No control string survives that, and it can be undone exactly.
    """

    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    next_turn: str = "[SEP]"
    end_block: str = "</s>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        first_chars = {s[:1] for s in controls}
        suffixes = "".join(s[1:] for s in controls)
        if (
            min(map(len, controls)) < 2
            or "\\" in "".join(controls)
            or first_chars & set(suffixes)
        ):
            raise ValueError(
                "A control string needs two or more characters and no backslash, and must not "
                "continue with a character that one starts with"
            )
        if sum(s.startswith(prefix) for s in controls for prefix in controls) > len(
            controls
        ):
            raise ValueError("No control string may start with another one")

    def escape(self, text: Column) -> Column:
        patterns = (f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in astuple(self))
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn`` (a counter), ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part``, ``n_blocks``, the ``formatted`` text and its ``loss_spans``: the
    zero-based ``start`` and ``length``, in code points, of each ``trained_role`` text. Consecutive
    turns with the same role are merged into a block. Conversations are split into parts of
    ``turns_per_part`` turn numbers, so very long ones are distributed across tasks without
    truncation; most have only part 0.

    A null role or text is treated as empty. Rows with duplicate turn numbers are all kept, ordered
    by role and text, and rows with a null turn number go last in part 0. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives empty output.
    """
    turn_number = F.col("turn").cast("long")
    fields = (sanitize_text(name).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id",
        F.zeroifnull(F.call_function("div", turn_number, F.lit(turns_per_part))).alias(
            "part"
        ),
        F.struct(
            turn_number.isNull().alias("unnumbered"),
            turn_number.alias("number"),
            *fields,
        ).alias("turn"),
    )
    sorted_turns = F.sort_array(F.collect_list("turn"))
    merged = rows.groupBy("conv_id", "part").agg(
        _merge_consecutive_turns(sorted_turns).alias("blocks")
    )
    pieces = F.transform(
        "blocks", lambda block: _render_block(block, template, trained_role)
    )
    return merged.withColumn("pieces", F.flatten(pieces)).select(
        "conv_id",
        "part",
        F.size("blocks").alias("n_blocks"),
        F.array_join("pieces.text", "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into its original turns, an array of ``role`` and ``text`` structs."""

    def parse_block(parts: Column) -> Column:
        role = template.unescape(F.substr(parts[0], F.lit(len(template.open_role) + 1)))
        return F.transform(
            F.split(parts[1], re.escape(template.next_turn)),
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = F.array_remove(F.split(formatted, re.escape(template.end_block)), "")
    block_parts = F.transform(
        blocks, lambda block: F.split(block, re.escape(template.close_role), 2)
    )
    return F.flatten(F.transform(block_parts, parse_block))


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = F.transform(
        spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
    )
    return F.array_join(F.transform(texts, template.unescape), "")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each with a ``role`` and its consecutive ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))

        last_block = F.get(blocks, F.size(blocks) - 1)
        text = F.array(turn["text"])
        earlier_blocks = F.slice(blocks, 1, F.size(blocks) - 1)
        merged = F.concat(
            earlier_blocks, make_block(F.concat(last_block["texts"], text))
        )
        appended = F.concat(blocks, make_block(text))
        return F.when(last_block["role"] == turn["role"], merged).otherwise(appended)

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _render_block(block: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Render a block as ordered ``text`` pieces, with ``trained`` marking those in the loss."""

    def make_piece(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        is_last = index == F.size(block["texts"]) - 1
        delimiter = F.when(is_last, template.end_block).otherwise(template.next_turn)
        return F.array(
            make_piece(template.escape(text), block["role"] == trained_role),
            make_piece(delimiter),
        )

    role = template.escape(block["role"])
    header = make_piece(
        F.concat(F.lit(template.open_role), role, F.lit(template.close_role))
    )
    return F.concat(
        F.array(header), F.flatten(F.transform(block["texts"], render_turn))
    )


def _loss_spans(pieces: Column) -> Column:
    def accumulate(state: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = F.array(F.struct(state["offset"].alias("start"), length.alias("length")))
        spans = F.when(piece["trained"], F.concat(state["spans"], span)).otherwise(
            state["spans"]
        )
        return F.struct(
            (state["offset"] + length).alias("offset"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start:int,length:int>>")
    initial_state = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(pieces, initial_state, accumulate, lambda state: state["spans"])
