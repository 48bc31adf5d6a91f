"""Reconstruct conversations from posts without thread headers by matching quoted text.

The input has message_id, sent_at (both of any orderable type), role and text. A line's quote level
is its number of leading ``>`` characters. Passages are sentences, compared by a hash that ignores
case, punctuation and line breaks, so partial and re-wrapped quotes still match.

Messages are ordered by ``sent_at``, nulls first, then by id. Rows with a null id are dropped, and
duplicate ids keep the earliest row. Null text is treated as empty, and a null role as "unknown".
"""

import re
from collections import defaultdict
from functools import reduce
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from glossmill.llm.batches import to_utf8_bytes
from glossmill.llm.frames import with_running_max
from glossmill.operators.joins import join_lookup, semi_join
from glossmill.scratch import checkpoint, materialize_table

MIN_QUOTED_SHARE = 1 / 3

_QUOTE_PREFIX_RE = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION_RE = re.compile(
    r"\b(wrote|writes|said|schrieb|a écrit|escribió)\b.{0,80}:\s*$"
)
_SENTENCE_END_RE = re.compile(r"[.!?。！？]+(?:\s+|$)")
_PUNCTUATION_RE = re.compile(r"[^\w\s]+")
_CHAT_MARKER_PATTERN = r"<\|(im_start|im_end)\|>"
_PASSAGE_TYPE = pa.struct(
    {"hash": pa.int64(), "level": pa.int32(), "share": pa.int32()}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"own_text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)
# Shares are fixed-point integers on this scale, so their sums are exact.
_SHARE_SCALE = 1_000_000


def link_replies(messages: DataFrame) -> DataFrame:
    """Return message_id, parent_id, conversation_id, turn, role and the text with quotes removed.

    The parent is the earlier message that covers the largest share of the outermost matchable quote
    level, so a reply to a missing message links to that message's parent. Exact matches rank above
    messages that only contain the quote, and ties go to the latest message. A message's first reply
    continues its conversation; any other message starts a new one, with its own id as the
    conversation_id and turns numbered from 0.
    """

    @arrow_udf(
        "own_text string, passages array<struct<hash long, level int, share int>>"
    )
    def parse_messages(texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in to_utf8_bytes(texts))
        rows = (
            (body, passages + _build_level_passages(passages))
            for body, passages in map(parse_message, decoded)
        )
        return pa.array(rows, _PARSED_MESSAGE_TYPE, size=len(texts))

    role = coalesce("role", lit("unknown")).alias("role")
    parsed = materialize_table(
        messages.filter(isnotnull("message_id"))
        .select(
            "message_id",
            struct("sent_at", role, parse_messages("text").alias("parsed")).alias(
                "row"
            ),
        )
        .groupBy("message_id")
        .agg(F.min("row").alias("row"))
        .select("message_id", "row.sent_at", "row.role", "row.parsed.*")
    )
    replies = checkpoint(_resolve_parents(parsed))
    first_replies = replies.groupBy("parent_id").agg(
        F.min(struct("sent_at", "message_id"))["message_id"].alias("message_id")
    )
    return (
        parsed.join(replies.drop("sent_at"), "message_id", "left")
        .join(_compute_chain_positions(first_replies), "message_id", "left")
        .select(
            "message_id",
            "parent_id",
            coalesce("opener", "message_id").alias("conversation_id"),
            coalesce("turn", lit(0)).alias("turn"),
            "role",
            col("own_text").alias("text"),
        )
    )


def format_chats(turns: DataFrame, max_turns: int = 64) -> DataFrame:
    """Render ``link_replies`` output as ChatML: conversation_id, part, message_ids, n_turns, text.

    A conversation that branches off another starts with its parent message. Conversations longer
    than ``max_turns`` are split into parts, so no task collects an unbounded thread. Pipes are
    stripped from ChatML markers in the role and text, so a post cannot inject a turn.
    """
    branches = turns.filter("turn = 0 AND parent_id IS NOT NULL").select(
        "conversation_id", col("parent_id").alias("message_id"), lit(-1).alias("turn")
    )
    parent_turns = join_lookup(
        branches, turns.select("message_id", "role", "text"), ["message_id"]
    )
    role, text = (
        regexp_replace(name, _CHAT_MARKER_PATTERN, "<$1>") for name in ("role", "text")
    )
    markup = format_string("<|im_start|>%s\n%s<|im_end|>\n", role, text).alias("markup")
    return (
        parent_turns.unionByName(turns.select(*parent_turns.columns))
        .groupBy(
            "conversation_id", expr(f"greatest(turn, 0) DIV {max_turns}").alias("part")
        )
        .agg(
            sort_array(collect_list(struct("turn", "message_id", markup))).alias(
                "turns"
            )
        )
        .select(
            "conversation_id",
            "part",
            col("turns.message_id").alias("message_ids"),
            size("turns").alias("n_turns"),
            array_join("turns.markup", "").alias("text"),
        )
    )


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted text and its passages as (hash, quote level, share of level).

    Each level also yields a context passage that combines it with the next deeper level, if any.
    This outweighs the sentences, which disambiguates identical answers to different questions.
    """
    lines = []
    for line in text.split("\n"):
        prefix = _QUOTE_PREFIX_RE.match(line).group()
        lines.append((prefix.count(">"), line[len(prefix) :]))
    blocks = [
        (level, [line for _, line in group])
        for level, group in groupby(lines, lambda x: x[0])
    ]
    unquoted_blocks = []
    sentences_by_level = defaultdict(list)
    for (level, block_lines), (next_level, _) in zip(blocks, [*blocks[1:], (0, [])]):
        block = "\n".join(block_lines).strip()
        head, _, last_line = block.rpartition("\n")
        if next_level > level and _ATTRIBUTION_RE.search(last_line):
            block = head.strip()
        if level == 0 and block:
            unquoted_blocks.append(block)
        for sentence in _SENTENCE_END_RE.split(block.casefold()):
            if normalized := " ".join(_PUNCTUATION_RE.sub("", sentence).split()):
                sentences_by_level[level].append(normalized)
    passages = []
    for level, sentences in sentences_by_level.items():
        n_chars = sum(map(len, sentences))
        passages += [
            (_hash(sentence), level, _SHARE_SCALE * len(sentence) // n_chars)
            for sentence in sentences
        ]
        if level + 1 in sentences_by_level:
            context_passage = ".".join(
                [*sentences, ">", *sentences_by_level[level + 1]]
            )
            passages.append((_hash(context_passage), level, 2 * _SHARE_SCALE))
    return "\n".join(unquoted_blocks), passages


def _hash(passage: str) -> int:
    return xxhash.xxh3_64_intdigest(passage.encode()) >> 1


def _build_level_passages(
    passages: list[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    """Return one passage per level, weighted above its sentences and below its context passage."""
    hashes_by_level = defaultdict(list)
    for passage_hash, level, share in passages:
        if share <= _SHARE_SCALE:
            hashes_by_level[level].append(passage_hash)
    return [
        (_hash(str(hashes)), level, _SHARE_SCALE + 1)
        for level, hashes in hashes_by_level.items()
    ]


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Match whole quote levels first, then sentences for levels that could give a better match."""
    passages = parsed.select("message_id", "sent_at", inline("passages"))
    is_sentence = col("share") <= _SHARE_SCALE
    matches = checkpoint(
        _select_best_matches(_with_latest_source(passages.filter(~is_sentence)))
    )
    unresolved_levels = materialize_table(
        parsed.select(
            "message_id", explode(array_distinct("passages.level")).alias("level")
        )
        .join(matches.selectExpr("message_id", "level AS traced"), "message_id", "left")
        .filter("level > 0 AND (traced IS NULL OR level < traced)")
        .drop("traced")
    )
    if not unresolved_levels.isEmpty():
        sentences = passages.filter(is_sentence)
        quoted = materialize_table(
            sentences.join(unresolved_levels, ["message_id", "level"])
            .groupBy("message_id", "sent_at", "level", "hash")
            .agg(F.sum("share").alias("share"))
            .filter("share > 0")
        )
        partial_matches = _find_partial_matches(quoted, sentences.filter("level = 0"))
        matches = _select_best_matches(matches.unionByName(partial_matches))
    return matches.select(
        "message_id", "sent_at", col("source.message_id").alias("parent_id")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = F.max(struct((-col("level")).alias("height"), "share", "source")).alias(
        "best"
    )
    return (
        matches.groupBy("message_id", "sent_at")
        .agg(best)
        .selectExpr(
            "message_id",
            "sent_at",
            "-best.height AS level",
            "best.share",
            "best.source",
        )
    )


def _with_latest_source(passages: DataFrame) -> DataFrame:
    """Add each quoted passage's latest earlier ``source`` message, using a sort-merge as-of join.

    This only breaks ties: all sources of a passage must match the quote equally well.
    """
    is_original = col("level") == 0
    sort_keys = ["hash", "sent_at", "message_id"]
    original = when(is_original, struct(*sort_keys))
    source = struct("original.sent_at", "original.message_id").alias("source")
    return (
        with_running_max(passages, [*sort_keys, is_original], original, "original")
        .filter(~is_original & (col("original.hash") == col("hash")))
        .select("message_id", "sent_at", "level", "share", source)
    )


def _find_partial_matches(quoted: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Return candidate matches for each quote level, including the best among all earlier messages.

    A message's ``tail`` at a sentence hashes that sentence and the message's more frequent ones.
    Its score depends only on its tail at the rarest shared sentence. Sources with the same tail,
    such as thousands sharing a footer, are therefore scored once, and the latest is looked up
    afterwards.

    The sources of a quote's rarest sentence give a lower bound on the score. The sources of any
    other sentence are pruned unless its ``reach``, the share covered by the quote's own tail at
    that sentence, meets the bound.
    """
    quote_key = ["message_id", "level"]
    message_order = struct("sent_at", "message_id")
    min_share = MIN_QUOTED_SHARE * _SHARE_SCALE
    frequency_order = [desc("writers"), "hash"]
    unquoted = semi_join(
        unquoted.select("hash", message_order.alias("source")), quoted, ["hash"]
    )
    unquoted = materialize_table(unquoted.distinct())
    source_counts = unquoted.groupBy("hash").agg(count("*").alias("writers"))
    tail_hash = bit_xor("hash").over(
        Window.partitionBy("source").orderBy(*frequency_order)
    )
    tail_hashes = materialize_table(
        join_lookup(unquoted, source_counts, ["hash"]).select(
            "hash", "source", tail_hash.alias("tail")
        )
    )
    earliest_sources = tail_hashes.groupBy("hash", "tail").agg(
        F.min("source").alias("source")
    )
    quote_window = Window.partitionBy(*quote_key).orderBy(*frequency_order)
    ranked = materialize_table(
        join_lookup(quoted, source_counts, ["hash"])
        .withColumn("reach", F.sum("share").over(quote_window))
        .withColumn("is_rarest", isnull(lead("hash").over(quote_window)))
    )

    def score_sources(sentences: DataFrame) -> DataFrame:
        candidates = (
            join_lookup(
                sentences.filter(col("reach") >= min_share), earliest_sources, ["hash"]
            )
            .filter(col("source") < message_order)
            .select(*quote_key, "source")
            .distinct()
        )
        return materialize_table(
            join_lookup(
                join_lookup(candidates, ranked, quote_key),
                tail_hashes,
                ["source", "hash"],
            )
            .groupBy(*quote_key, "sent_at", "source")
            .agg(F.sum("share").alias("share"), max_by("tail", "reach").alias("hash"))
            .filter(col("share") >= min_share)
            .withColumn("best", F.max("share").over(Window.partitionBy(*quote_key)))
            .filter("share = best")
            .drop("source", "best")
        )

    rarest_matches = score_sources(ranked.filter("is_rarest"))
    lower_bounds = rarest_matches.groupBy(*quote_key).agg(
        F.max("share").alias("to_match")
    )
    other_sentences = ranked.filter("NOT is_rarest").join(
        lower_bounds, quote_key, "left"
    )
    other_matches = score_sources(
        other_sentences.filter("reach >= coalesce(to_match, 0)")
    )
    originals = tail_hashes.selectExpr(
        "source.*", "0 AS level", "0L AS share", "tail AS hash"
    )
    return _with_latest_source(
        originals.unionByName(rarest_matches).unionByName(other_matches)
    )


def _compute_chain_positions(links: DataFrame) -> DataFrame:
    """Resolve each (message_id, parent_id) link to its chain's root and depth by pointer jumping.

    Each iteration reads only the unresolved messages and the messages they may point to.
    """
    pending = checkpoint(
        links.selectExpr(
            "message_id", "parent_id AS opener", "1L AS turn", "false AS arrived"
        )
    )
    targets, resolved = pending, []
    while True:
        next_hops = targets.toDF("opener", "next_opener", "next_turn", "next_arrived")
        joined = checkpoint(pending.join(next_hops, "opener", "left"))
        updated = joined.selectExpr(
            "message_id",
            "coalesce(next_opener, opener) AS opener",
            "turn + coalesce(next_turn, 0) AS turn",
            "coalesce(next_arrived, true) AS arrived",
        )
        resolved.append(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
        if not pending.count():
            return reduce(DataFrame.union, resolved).drop("arrived")
        targets = updated.union(
            joined.filter("next_arrived").select(*next_hops.columns)
        )
