"""Format conversations for training as text segments with a loss mask.

The template's state machine validates each turn's role against the previous turn's role.
Conversations are partitioned into chunks by turn number. Only a chunk's size and final state
carry over to the next, so a conversation of any length can be distributed across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickstar.llm.chat_templates import INSTRUCT, ChatTemplate
from clickstar.llm.workers import (
    prepare_workers,
    iter_records,
    iter_slices,
    sanitize_text,
)

TURNS_PER_CHUNK = 128

_DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema({"conv_id": pa.int64(), "digest": _DIGEST_TYPE})
_TURN_OR_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "position": pa.int64(),
        "in_order": pa.bool_(),
        "segments": pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()})),
        "digest": _DIGEST_TYPE,
    }
)


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Apply a chat template to (`conv_id`, `turn`, `role`, `text`) rows, ignoring other columns.

    Returns one row per turn with `conv_id`, zero-based `position`, `role`, `in_order`, `segments`
    (an array of (`text`, `loss`)) and `is_last`. Concatenate segments by position for the full text.

    No rows are dropped. Turns with an invalid transition or unknown role are formatted with
    `in_order` false. A null text or role is treated as empty. Null turn numbers sort last, and
    ties are broken by role, then text. Rows with a null `conv_id` form one conversation.
    """
    turn = F.col("turn").cast("bigint")
    chunk_index = F.expr(f"CAST(turn AS BIGINT) DIV {int(stretch_turns)}").alias(
        "number"
    )
    chunked_df = turns_df.select(
        F.struct("conv_id", turn.isNull().alias("last"), chunk_index).alias("stretch"),
        turn.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )

    chunk_stats_df = chunked_df.groupBy("stretch").agg(
        F.count("*").alias("size"),
        F.max(F.struct("turn", "role"))["role"].alias("final"),
    )
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy("stretch")
    chunk_context_df = chunk_stats_df.select(
        "stretch",
        F.sum("size")
        .over(conversation_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.lag("final").over(conversation_window).alias("entry"),
        F.lead("size").over(conversation_window).alias("after"),
    ).dropna("all", subset=["before", "after"])

    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    positioned_df = chunked_df.join(chunk_context_df, "stretch", "left").withColumns(
        {
            "position": F.coalesce("before", F.lit(0))
            + F.row_number().over(chunk_window)
            - 1,
            "state": F.coalesce(F.lag("role").over(chunk_window), "entry"),
            "is_last": F.lead("role").over(chunk_window).isNull()
            & F.col("after").isNull(),
        }
    )
    return positioned_df.select(
        "stretch.conv_id",
        "position",
        "role",
        _is_valid_transition(template).alias("in_order"),
        _build_segments(template).alias("segments"),
        "is_last",
    )


def validate(formatted_df: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Return `n_turns`, `first_fault` (first invalid position) and `accepted` per conversation.

    A conversation is accepted if all transitions are valid and it ends with an allowed final role.
    """
    return formatted_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias("first_fault"),
        (F.every("in_order") & F.max_by("role", "position").isin(*template.last)).alias(
            "accepted"
        ),
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Compute checksums of the formatted text for reconciliation against the source.

    For each conversation, `turns_sha256` hashes the role and text of every parsed turn, each
    followed by a newline. `loss_sha256` hashes the unescaped text included in the loss.

    Rows may arrive in any order. Conversations with contiguous, ordered rows (nearly all output
    of `format_turns`) are hashed map-side, so only the remaining text is shuffled. Hashing is
    sequential, so each remaining conversation streams through one task, a slice at a time.
    """
    prepare_workers(formatted_df.sparkSession)
    columns = (
        F.col("conv_id").cast("bigint"),
        "position",
        "in_order",
        "segments",
        "is_last",
    )
    preaggregated_df = formatted_df.select(*columns).mapInArrow(
        partial(_digest_complete_conversations, template=template),
        from_arrow_schema(_TURN_OR_DIGEST_SCHEMA),
    )
    return (
        preaggregated_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(
            partial(_digest_remaining_conversations, template=template),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
        .select("conv_id", "digest.*")
    )


def _is_valid_transition(template: ChatTemplate) -> Column:
    """Check whether the template allows a transition from `state` (initially null) to `role`."""
    role = F.col("role")
    allowed = F.when(F.col("state").isNull(), role.isin(*template.first))
    for name, state in template.roles.items():
        allowed = allowed.when(F.col("state") == name, role.isin(*state.then))
    return allowed.otherwise(role.isin(*template.roles))


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))

    name, text = (_escape_text(F.col(column), template) for column in ("role", "text"))
    before_name, before_text, after_text = template.unknown
    turn_segments = F.array(
        *map(make_segment, (before_name, name, before_text, text, after_text))
    )
    for role_name, role in template.roles.items():
        role_segments = map(
            make_segment,
            (role.open, text, role.close),
            (False, role.loss, role.loss_on_close),
        )
        turn_segments = F.when(
            F.col("role") == role_name, F.array(*role_segments)
        ).otherwise(turn_segments)
    prefix = F.array_repeat(
        make_segment(template.begin), (F.col("position") == 0).cast("int")
    )
    return F.concat(prefix, turn_segments)


def _escape_text(text: Column, template: ChatTemplate) -> Column:
    for control in (template.escape, *template.controls):
        escaped = control[0] + template.escape + control[1:]
        text = F.replace(text, F.lit(control), F.lit(escaped))
    return text


def _digest_complete_conversations(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch_slice in iter_slices(batches):
        rows = []
        for conv_id, group in groupby(batch_slice.to_pylist(), itemgetter("conv_id")):
            turns = list(group)
            if turns[-1]["is_last"] and all(
                turn["position"] == i for i, turn in enumerate(turns)
            ):
                rows.append(
                    {"conv_id": conv_id, "digest": _digest_turns(turns, template)}
                )
            else:
                rows += turns
        yield pa.RecordBatch.from_pylist(rows, _TURN_OR_DIGEST_SCHEMA)


def _digest_remaining_conversations(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    digests = (
        {"conv_id": conv_id, "digest": digest or _digest_turns(turns, template)}
        for (conv_id, digest), turns in groupby(
            iter_records(batches), itemgetter("conv_id", "digest")
        )
    )
    while rows := list(islice(digests, 1_000)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_turns(turns: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
    for turn in turns:
        formatted_text = "".join(segment["text"] for segment in turn["segments"])
        loss_text = "".join(
            segment["text"] for segment in turn["segments"] if segment["loss"]
        )
        for role, text in template.parse(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        target = template.unescape(loss_text)
        loss_hash.update(target.encode())
        totals["loss_chars"] += len(target)
        totals["formatted_chars"] += len(formatted_text)
        totals["in_order"] &= turn["in_order"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
