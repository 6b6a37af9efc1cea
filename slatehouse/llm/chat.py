"""Format logged conversations as training text, keeping only the longest snapshot of each.

A service that logs every request stores a new snapshot of a conversation on each turn, so training
on all snapshots would repeat the early turns many times. A rolling hash over each conversation's
turns identifies all of its prefixes. An anti-join then removes conversations that are a proper
prefix of another.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatehouse.llm.joins import prepare_join_side
from slatehouse.operators.keyed import anti_join, skew_join
from slatehouse.operators.ordering import with_row_number_per_key
from slatehouse.sources.scratch import materialize_as_parquet

TURNS_PER_PART = 1024

# Two differently salted 64-bit hashes give 128 bits, which makes prefix collisions negligible.
_HASH_HALVES = ["high", "low"]
_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline.

    The defaults are the ChatML markers.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the ``start`` and
    ``end`` code point offsets of the trained role's messages, including the closing marker. Each
    conversation is one row with part 0, unless it exceeds ``part_turns`` turns and is split into
    multiple parts.

    A conversation is dropped if its roles and texts are a prefix of a longer one; turn numbers are
    used only for ordering. Among identical conversations, the smallest ``conv_id`` is kept.
    Duplicate rows count once, null turn numbers sort last, and ties are broken by the SHA-256 of
    role and text. Null text is treated as empty, a null role becomes ``missing_role``, and rows
    with a null ``conv_id`` are dropped. Markers inside a role or text are replaced with a space to
    prevent turn injection. Other columns are ignored. No task has to hold more than one part of a
    conversation at a time.
    """
    # A single struct key preserves the partitioning for the join even when the part is constant.
    part_key = F.struct(*_PART_KEYS).alias("place")
    by_part = _assign_parts(_normalize_turns(turns, template), part_turns).groupBy(
        part_key
    )
    turn_keys = by_part.agg(F.sort_array(F.collect_set("turn_key")).alias("keys"))
    hashed_parts = materialize_as_parquet(
        turn_keys.select(
            "place.*", _rolling_hashes("place.part", "keys").alias("rolled")
        )
    )
    turn_struct = F.struct("turn_key.unnumbered", "turn_key.turn", "role", "text")
    parts = by_part.agg(F.collect_set(turn_struct).alias("turns"))
    maximal_parts = parts.join(
        _select_maximal_conversations(hashed_parts, part_turns).select(part_key),
        "place",
        "left_semi",
    )
    return _render_parts(
        maximal_parts.select("place.*", _sort_turns("turns").alias("turns")), template
    )


def _normalize_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Drop null ``conv_id`` rows, fill other nulls and add a ``turn_key`` to sort by turn, then digest."""
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    turn_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.zeroifnull("turn").alias("turn"),
        _turn_digest(role, text).alias("digest"),
    )
    valid_turns = turns.filter(F.col("conv_id").isNotNull())
    return valid_turns.select(
        "conv_id", turn_key.alias("turn_key"), role.alias("role"), text.alias("text")
    )


def _turn_digest(role: Column, text: Column) -> Column:
    return F.unhex(
        F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(32))
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add the ``part`` column. Row numbers are computed only for conversations that exceed one part."""
    turn_counts = turns.groupBy("conv_id").count()
    oversized_ids = prepare_join_side(
        turn_counts.filter(F.col("count") > part_turns).select("conv_id")
    )
    if oversized_ids.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("long"))
    join_keys = ["conv_id", "turn_key"]
    oversized_turns = skew_join(
        turns.select(*join_keys), oversized_ids, ["conv_id"], "left_semi"
    ).distinct()
    numbered_turns = with_row_number_per_key(
        oversized_turns, ["conv_id"], ["turn_key"], "position"
    )
    parts = numbered_turns.select(
        *join_keys, F.floor((F.col("position") - 1) / part_turns).alias("part")
    )
    later_parts = prepare_join_side(parts.filter(F.col("part") > 0))
    return skew_join(turns, later_parts, join_keys, "left").fillna(0, "part")


def _rolling_hashes(part_col: str, keys_col: str) -> Column:
    """Compute the hash of each prefix of a part, as a running XOR of position-salted turn hashes.

    XOR is associative, so it can be accumulated within each part first and then across the part
    totals. No task needs to see a whole conversation.
    """

    def append_prefix_hash(acc: Column, turn_key: Column) -> Column:
        hash_inputs = part_col, F.size(acc), turn_key["digest"]
        turn_hash = F.struct(
            *(
                F.xxhash64(F.lit(half), *hash_inputs).alias(half)
                for half in _HASH_HALVES
            )
        )
        return F.array_append(
            acc, _xor_hashes(F.try_element_at(acc, F.lit(-1)), turn_hash)
        )

    return F.aggregate(
        keys_col,
        F.array().cast("array<struct<high: long, low: long>>"),
        append_prefix_hash,
    )


def _xor_hashes(previous: Column, current: Column) -> Column:
    """XOR two hashes. ``previous`` is null at the start of a conversation and is treated as zero."""
    return F.struct(
        *(
            current[half].bitwiseXOR(F.zeroifnull(previous[half])).alias(half)
            for half in _HASH_HALVES
        )
    )


def _select_maximal_conversations(
    hashed_parts: DataFrame, part_turns: int
) -> DataFrame:
    """Return the part keys of conversations that are not a proper prefix of another.

    Identical conversations are deduplicated to the smallest ``conv_id``.
    """
    part_hash = F.element_at("rolled", -1)
    conversation_hashes = hashed_parts.groupBy("conv_id").agg(
        F.max("part").alias("last"),
        *(F.bit_xor(part_hash[half]).alias(half) for half in _HASH_HALVES)
    )
    deduplicated = conversation_hashes.groupBy(*_HASH_HALVES).agg(
        *(F.min(name).alias(name) for name in ("conv_id", "last"))
    )
    maximal = anti_join(
        deduplicated, _proper_prefix_hashes(hashed_parts, part_turns), _HASH_HALVES
    )
    return maximal.select(
        "conv_id", F.explode(F.sequence(F.lit(0), "last")).alias("part")
    )


def _proper_prefix_hashes(hashed_parts: DataFrame, part_turns: int) -> DataFrame:
    """Return the hash of every non-empty proper prefix of each conversation."""
    part_hash = F.element_at("rolled", -1)
    preceding_hash = F.col("earlier")
    part_window = Window.partitionBy("conv_id").orderBy("part")
    running_xor = (
        F.bit_xor(part_hash[half]).over(part_window).alias(half)
        for half in _HASH_HALVES
    )
    preceding_parts = hashed_parts.filter(F.size("rolled") == part_turns).select(
        "conv_id",
        (F.col("part") + 1).alias("part"),
        F.struct(*running_xor).alias("earlier"),
    )
    part_prefixes = F.transform(
        F.slice("rolled", 1, F.size("rolled") - 1),
        lambda x: _xor_hashes(preceding_hash, x),
    )
    prefixes = F.array_compact(F.array_prepend(part_prefixes, preceding_hash))
    return hashed_parts.join(
        prepare_join_side(preceding_parts), _PART_KEYS, "left"
    ).select(F.inline(prefixes))


def _sort_turns(turns_col: str) -> Column:
    """Sort turns by key. Digests are incompressible, so they are recomputed rather than shuffled."""

    def add_sort_key(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        sort_key = F.struct(turn["unnumbered"], turn["turn"], _turn_digest(role, text))
        return F.struct(sort_key.alias("key"), role.alias("role"), text.alias("text"))

    return F.sort_array(F.transform(turns_col, add_sort_key))


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    marker_pattern = "|".join(map(re.escape, (template.opening, template.closing)))

    def render_turn(turn: Column) -> Column:
        role, text = (
            F.regexp_replace(turn[name], marker_pattern, " ")
            for name in ("role", "text")
        )
        return F.struct(
            F.concat(F.lit(template.opening), role, F.lit("\n")).alias("head"),
            F.concat(text, F.lit(template.closing)).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], appended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return parts.withColumn("turns", F.transform("turns", render_turn)).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
