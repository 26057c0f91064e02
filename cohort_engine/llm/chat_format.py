"""Format conversations with a chat template treated as a black box.

The template is any function from turns to text. Successive prefixes of a
conversation are rendered and consecutive outputs compared, which locates each
turn's span in the output without knowing the template, and shows when a template
rewrites what it wrote for earlier turns.

A template may depend on all earlier turns, so whole prefixes are rendered, which
takes time with the square of a conversation's length. Only for templates known to
treat each turn alike are long conversations rendered in blocks of turns, each
after the turn before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]

#: Turns rendered together.
BLOCK = 64
START, MIDDLE, END = "<|start|>", "<|text|>", "<|end|>\n"
#: Strings that chat templates use as marks. Inside texts and roles they are escaped.
CONTROL_STRINGS = (
    "<|start|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
_HEADS = "|".join(sorted({re.escape(c[0]) + r"(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL_STRINGS}))
_ESCAPE = re.compile(f"(?:{_HEADS})")
_UNESCAPE = re.compile(f"({_HEADS})" + r"\\")


def escape(text: str) -> str:
    """The text with a backslash after the first character of every control string.

    A control string that already has backslashes there gets one more, so
    :func:`unescape` gives back every text exactly.
    """
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _UNESCAPE.sub(lambda m: m[1], text)


def marked_turns(turns: Turns) -> str:
    """The default template: each turn's role and text between marks."""
    return "".join(f"{START}{escape(role)}{MIDDLE}{escape(text)}{END}" for role, text in turns)


def turn_spans(turns: Turns, template: Callable[[Turns], str], context: int = 0) -> tuple[list[str], bool]:
    """What each turn after the first ``context`` ones adds to the output, and
    whether the template rewrote earlier output on the way.

    A turn's span is what follows the longest common start of the outputs
    without and with it.
    """
    before, spans, rewritten = template(turns[:context]) if context else "", [], False
    for count in range(context + 1, len(turns) + 1):
        now = template(turns[:count])
        common = len(before)
        if not now.startswith(before):
            rewritten = True
            common = next((k for k, (a, b) in enumerate(zip(before, now)) if a != b), min(len(before), len(now)))
        spans.append(now[common:])
        before = now
    return spans, rewritten


def format_conversations(conversations: DataFrame, template: Callable[[Turns], str] = marked_turns, block: int = BLOCK, turns_alike: bool | None = None) -> DataFrame:
    """Render every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a row per turn: ``conv_id``, ``block``, ``place`` (order within the
    block), ``formatted`` (the turn's span of the output), ``in_loss`` (true for
    assistant turns) and ``rewritten`` (true if the template changed earlier
    output in that block). Joined in order, the spans are the formatted
    conversation.

    ``turns_alike`` declares that the template renders a turn the same whatever
    came before the turn ahead of it; conversations are then rendered in blocks of
    ``block`` turn numbers. Otherwise each forms one block. By default only
    :func:`marked_turns` counts as such a template.

    Turns are taken in the order of ``turn``, nulls first, ties by role and
    text. Null texts and roles count as empty; repeated rows are turns of their
    own. A null ``conv_id`` is a conversation like any other.
    """
    if turns_alike is None:
        turns_alike = template is marked_turns
    number = F.floor(F.col("turn") / block) if turns_alike else F.lit(0).cast("long")
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    blocks = (
        turns.groupBy("conv_id", number.alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .withColumn("last_turn", F.element_at("turns", -1))
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("block").asc_nulls_first())
    blocks = blocks.withColumn("previous", F.lag("last_turn").over(order)).drop("last_turn")

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, (own, previous) in enumerate(zip(batch.column("turns").to_pylist(), batch.column("previous").to_pylist())):
                lead = [previous] if previous else []
                pairs = [(t["role"], t["text"]) for t in lead + own]
                spans, rewritten = turn_spans(pairs, template, len(lead))
                rows += [(number, place, span, t["role"] == "assistant", rewritten) for place, (span, t) in enumerate(zip(spans, own))]
            numbers, places, spans, in_loss, rewritten = zip(*rows) if rows else [()] * 5
            at = pa.array(numbers, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(at), batch.column("block").take(at), pa.array(places, pa.int32()), pa.array(spans, pa.string()), pa.array(in_loss, pa.bool_()), pa.array(rewritten, pa.bool_())],
                ["conv_id", "block", "place", "formatted", "in_loss", "rewritten"],
            )

    kind = dict(conversations.dtypes)["conv_id"]
    return blocks.mapInArrow(render, f"conv_id {kind}, block long, place int, formatted string, in_loss boolean, rewritten boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns that the default template's output holds: ``role`` and ``text``
    of every span of :func:`format_conversations`, its other columns kept."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [span[len(START) : -len(END)].split(MIDDLE, 1) for span in batch.column("formatted").to_pylist()]
            new = [pa.array([unescape(p[k]) for p in parts], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "role", "text"])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in formatted.dtypes)
    return formatted.mapInArrow(parse, f"{columns}, role string, text string")


def formatting_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and sum up each for comparison.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text
    and line break of every turn), ``loss_chars`` and ``loss_sha256`` (of all
    assistant texts), ``formatted_chars`` and ``rewritten``.
    """
    turns = read_back(format_conversations(conversations))
    place = F.struct("block", "place")
    joined = lambda part: F.array_join(F.transform(F.sort_array("parts"), lambda p: p[part]), "")
    blocks = turns.groupBy("conv_id", "block").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.max("rewritten").alias("rewritten"),
        F.collect_list(
            F.struct(
                place.alias("at"),
                F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turn"),
                F.when(F.col("in_loss"), F.col("text")).otherwise("").alias("loss"),
            )
        ).alias("parts"),
    ).select("conv_id", "block", "n_turns", "formatted_chars", "rewritten", joined("turn").alias("turn"), joined("loss").alias("loss"))
    return blocks.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.max("rewritten").alias("rewritten"),
        F.collect_list(F.struct("block", "turn", "loss")).alias("parts"),
    ).select(
        "conv_id",
        "n_turns",
        F.sha2(joined("turn").cast("binary"), 256).alias("turns_sha256"),
        F.length(joined("loss")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "rewritten",
    )
