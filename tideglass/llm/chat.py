"""Conversation tokenization and loss masking for supervised fine-tuning.

Each role and text is encoded separately, with special token ids inserted between them. This ensures
that no token crosses a loss mask boundary and that message content can't inject special tokens.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import batched, groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tideglass.llm.kernels.arrays import split_by_weight
from tideglass.llm.kernels.chat_tokens import ChatTokenizer
from tideglass.operators.core.arrow import (
    group_starts,
    values,
    rebatch_by_group,
    append_columns,
)
from tideglass.operators.core.joins import lookup_join, size_aware_join
from tideglass.operators.core.ranking import with_exclusive_running_sum
from tideglass.operators.core.staging import materialize_with_size

PART_BYTES = 1 << 20

_PART_SCHEMA = "conv_id bigint, part bigint, whole boolean"
_PART_KEY = ["unnamed", "known_id", "part"]
_TURN_BYTES = 16
_POSITION_CHARS = 32
_BATCH_BYTES = 1 << 20
_BATCH_TOKENS = 1 << 18
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DIGEST_FIELDS = ("turns", "loss")


@dataclass(frozen=True)
class SpecialTokens:
    """Special token strings used to render a chat as text, in token id order."""

    begin_chat: str = "<chat>"
    begin_turn: str = "<turn>"
    begin_text: str = "<says>"
    end_turn: str = "</turn>"
    end_chat: str = "</chat>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        if any(len(token) < 2 or "\\" in token for token in tokens):
            raise ValueError("A marker needs at least two characters, and no backslash")
        if any(token in other for token, other in permutations(tokens, 2)):
            raise ValueError("No marker may contain another")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for chats formatted as ``<chat><turn>role<says>text</turn>...</chat>``.

    The loss mask includes the text of turns from ``trained_roles``. With ``train_on_end``, it also
    includes their end-of-turn tokens, so the model learns when to stop.
    """

    markers: SpecialTokens = SpecialTokens()
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each special token."""
        token_pattern = "|".join(rf"\Q{token}\E" for token in astuple(self.markers))
        return regexp_replace(text, rf"(?s)\\|(?={token_pattern}).", r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse :meth:`escape`. Also works on concatenated escaped strings."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    rank_file: str,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) rows into (conv_id, part, whole, ids, loss_mask) rows.

    A conversation of up to ``part_bytes`` produces one row with ``whole`` set. Longer ones are split
    at turn boundaries into rows of about that size, distributed across tasks and sequenced by
    ``part``. A single turn is never split. Special token ids start after the highest BPE rank.

    Turns are ordered by ``turn`` (nulls last), then role, then text. Duplicate rows are kept as
    separate turns. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form
    one conversation. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    tokenizer = ChatTokenizer(rank_file, astuple(template.markers))
    train_on_end = template.train_on_end

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _PART_KEY):
            part_starts = np.flatnonzero(group_starts(batch, _PART_KEY))
            part_sizes = np.add.reduceat(*values(batch, "bytes"), part_starts)
            offsets = np.append(part_starts, batch.num_rows)
            for start, stop in split_by_weight(part_sizes, _BATCH_BYTES):
                chunk = batch[offsets[start] : offsets[stop]]
                local_starts = part_starts[start:stop] - offsets[start]
                parts = chunk.select(["conv_id", "part", "whole"]).take(local_starts)
                yield append_columns(
                    parts, **tokenizer.assemble(chunk, local_starts, train_on_end)
                )

    prepared_turns = _partition_and_sort_turns(turns, part_bytes).select(
        "key.conv_id",
        isnull("key.conv_id").alias("unnamed"),
        zeroifnull("key.conv_id").alias("known_id"),
        expr(f"before div {part_bytes}").alias("part"),
        (col("total") <= part_bytes).alias("whole"),
        (col("before") == 0).alias("opens"),
        (col("before") + col("bytes") == col("total")).alias("closes"),
        col("place.role").isin(*template.trained_roles).alias("trained"),
        template.escape(col("place.role")).alias("role"),
        template.escape(concat("place.opening", "rest")).alias("text"),
        "bytes",
    )
    return prepared_turns.mapInArrow(
        encode_batches, f"{_PART_SCHEMA}, ids array<int>, loss_mask array<boolean>"
    )


def _partition_and_sort_turns(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Sort turns within partitions, adding byte offset ``before`` and conversation size ``total``.

    The full text is shuffled only once. For long conversations, a running sum over just the turn
    sizes first assigns each turn to a slice.
    """
    role, text = (make_valid_utf8(coalesce(name, lit(""))) for name in ("role", "text"))
    text_prefix = substring(text, 1, _POSITION_CHARS).alias("opening")
    sort_key = struct(
        isnull("turn").alias("last"), "turn", role.alias("role"), text_prefix
    )
    sized_turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        sort_key.alias("place"),
        substr(text, lit(_POSITION_CHARS + 1)).alias("rest"),
        (octet_length(role).cast("bigint") + octet_length(text) + _TURN_BYTES).alias(
            "bytes"
        ),
    )
    chat_sizes = sized_turns.groupBy("key").agg(F.sum("bytes").alias("total"))
    long_chats, lookup_size = materialize_with_size(
        chat_sizes.filter(col("total") > part_bytes)
    )
    turns_with_offsets = sized_turns.withColumns(
        {"total": lit(None).cast("bigint"), "base": lit(0)}
    )
    if lookup_size:
        long_chat_turns = size_aware_join(sized_turns, long_chats, lookup_size, ["key"])
        bytes_by_sort_key = long_chat_turns.groupBy("key", "place").agg(
            F.sum("bytes").alias("bytes")
        )
        base_offsets = with_exclusive_running_sum(
            bytes_by_sort_key, ["key"], ["place"], "bytes", "base"
        ).drop("bytes")
        short_chat_turns = size_aware_join(
            turns_with_offsets, long_chats.select("key"), lookup_size, ["key"], "anti"
        )
        turns_with_offsets = short_chat_turns.unionByName(
            lookup_join(long_chat_turns, base_offsets, ["key", "place"])
        )

    slice_window = Window.partitionBy("key", "slice").orderBy("place", "rest")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "before": F.min("base").over(running_window)
        + F.sum("bytes").over(running_window)
        - col("bytes"),
        "total": coalesce("total", F.sum("bytes").over(full_window)),
    }
    sliced_turns = turns_with_offsets.withColumn(
        "slice", expr(f"base div {part_bytes}")
    )
    return sliced_turns.withColumns(window_columns).sortWithinPartitions(
        "key", "slice", "place", "rest"
    )


def decode_chats(
    chats: DataFrame, rank_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each row from :func:`format_chats` using only its token ids and loss mask.

    Returns ``conv_id``, ``part``, ``whole`` and ``n_tokens``, along with ``turns`` (unescaped roles
    and texts), ``loss_text`` (unescaped text selected by the loss mask) and ``formatted`` (the text
    including special tokens).
    """
    tokenizer = ChatTokenizer(rank_file, astuple(template.markers))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_weight(
                *values(batch, "n_tokens"), _BATCH_TOKENS
            ):
                chunk = batch[start:stop]
                yield append_columns(
                    chunk.drop_columns(["ids", "loss_mask"]), **tokenizer.parse(chunk)
                )

    def unescape_turn(role: Column, text: Column) -> Column:
        role, text = map(template.unescape, (role, text))
        return struct(role.alias("role"), text.alias("text"))

    part_columns = ["conv_id", "part", "whole"]
    text_schema = (
        "roles array<string>, texts array<string>, loss_text string, formatted string"
    )
    chats_with_counts = chats.select(
        *part_columns, size("ids").cast("long").alias("n_tokens"), "ids", "loss_mask"
    )
    return chats_with_counts.mapInArrow(
        decode_batches, f"{_PART_SCHEMA}, n_tokens bigint, {text_schema}"
    ).select(
        *part_columns,
        "n_tokens",
        zip_with("roles", "texts", unescape_turn).alias("turns"),
        template.unescape(col("loss_text")).alias("loss_text"),
        "formatted",
    )


def chat_digests(decoded_chats: DataFrame) -> DataFrame:
    """Summarize each conversation from :func:`decode_chats` for validation against its source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a line feed, and
    ``loss_sha256`` hashes the text selected by the loss mask. ``loss_chars`` and ``formatted_chars``
    count code points. Rows marked ``whole`` are hashed before the shuffle. Partial SHA-256 digests
    can't be merged, so the parts of a long conversation stream through one hasher, batch by batch.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    hash_inputs = dict(zip(_DIGEST_FIELDS, (array_join(lines, ""), col("loss_text"))))
    counts = size("turns"), length("loss_text"), length("formatted"), col("n_tokens")
    parts = decoded_chats.select(
        "conv_id",
        "part",
        "whole",
        *[count.alias(name) for name, count in zip(_COUNT_COLUMNS, counts)],
        *[
            when(col("whole"), sha2(content, 256)).otherwise(content).alias(name)
            for name, content in hash_inputs.items()
        ],
    )
    arrow_schema = pa.schema(
        dict.fromkeys(("conv_id", *_COUNT_COLUMNS), pa.int64())
        | dict.fromkeys(_DIGEST_FIELDS, pa.string())
    )

    def hash_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _compute_digest(chat_parts)
            for _, chat_parts in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    numeric_schema = ", ".join(
        f"{name} bigint" for name in ("conv_id", *_COUNT_COLUMNS)
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        hash_conversations, f"{numeric_schema}, turns string, loss string"
    ).select(
        "conv_id",
        "n_turns",
        col("turns").alias("turns_sha256"),
        "loss_chars",
        col("loss").alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
    )


def _compute_digest(parts: Iterable[dict]) -> dict:
    totals = dict.fromkeys(_COUNT_COLUMNS, 0)
    hashers = {name: hashlib.sha256() for name in _DIGEST_FIELDS}
    for part in parts:
        if part["whole"]:
            return part
        for name in totals:
            totals[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return (
        part | totals | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )
