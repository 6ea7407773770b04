"""Per-shard model operations: aggregate block counts, compute backoff weights and serve lookups."""

import numpy as np
import pyarrow as pa

from tideglass.llm.katz.orders import NgramOrder, count_of_counts, backoff_mass
from tideglass.llm.kernels.arrays import (
    find,
    factorize_keys,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    argsort_rows,
    run_offsets,
    run_starts,
)
from tideglass.llm.kernels.varints import (
    PACKED_INTEGERS_TYPE,
    pack_integers,
    pack_sorted,
    pack_words,
    unpack_integers,
    unpack_runs,
    unpack_sorted,
    unpack_words,
)
from tideglass.operators.core.arrow import pack_lists, values

_ADDRESS_SCHEMA = "shard bigint, block bigint"
_FREQUENCIES_SCHEMA = "frequencies array<bigint>"
WORD_PACKETS_SCHEMA = f"{_ADDRESS_SCHEMA}, hashes binary, counts {PACKED_INTEGERS_TYPE}"
WORDS_SCHEMA = f"shard bigint, n_words bigint, {_FREQUENCIES_SCHEMA}, hashes binary, counts {PACKED_INTEGERS_TYPE}"
WORD_RESPONSES_SCHEMA = (
    f"{_ADDRESS_SCHEMA}, ids {PACKED_INTEGERS_TYPE}, codes {PACKED_INTEGERS_TYPE}"
)
RESPONSES_SCHEMA = f"{_ADDRESS_SCHEMA}, counted boolean, codes {PACKED_INTEGERS_TYPE}, log_backoff binary"

_PART_TYPE = pa.struct(
    {
        "context": pa.list_(pa.int64()),
        "first_shard": pa.int64(),
        "place": pa.int64(),
        "total": pa.int64(),
        "lower_mass": pa.float64(),
        "frequencies": pa.list_(pa.int64()),
    }
)


def _integer_columns(order: NgramOrder, *extra_columns: str) -> str:
    return ", ".join(
        f"{name} {PACKED_INTEGERS_TYPE}" for name in (*order.id_columns, *extra_columns)
    )


def requests_schema(order: NgramOrder) -> str:
    return f"{_ADDRESS_SCHEMA}, {_integer_columns(order)}"


def count_packets_schema(order: NgramOrder) -> str:
    return f"{_ADDRESS_SCHEMA}, {_integer_columns(order, 'counts', 'lower_codes', 'lower_totals')}"


def counted_schema(order: NgramOrder) -> str:
    return f"""shard bigint, {_integer_columns(order, "counts", "successors")}, lower_mass binary,
        senders array<struct<block bigint, ranks {PACKED_INTEGERS_TYPE}>>,
        {_FREQUENCIES_SCHEMA}, parts array<struct<context array<bigint>, first_shard bigint, place bigint,
        total bigint, lower_mass double, {_FREQUENCIES_SCHEMA}>>"""


def table_schema(order: NgramOrder) -> str:
    """Return the schema for sorted n-grams, their codes and each context's log10 backoff weight."""
    if order.n == 1:
        return WORDS_SCHEMA
    return f"shard bigint, {_integer_columns(order, 'codes')}, log_backoff binary"


def counted_words(packets: pa.Table) -> pa.Table:
    """Aggregate a shard's training word counts, sorted by descending count."""
    hashes = unpack_words(packets["hashes"], np.int64)[0]
    unique_indices, group_ids = factorize_keys(hashes)
    counts = np.bincount(group_ids, unpack_integers(packets["counts"])[0]).astype(
        np.int64
    )
    sort_indices = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    return pa.table(
        {
            "shard": packets["shard"][:1],
            "n_words": [len(sort_indices)],
            "frequencies": [count_of_counts(counts)],
            "hashes": pack_words(hashes[unique_indices[sort_indices]]),
            "counts": pack_integers(counts[sort_indices]),
        }
    )


def word_answers(packets: pa.Table, words: pa.Table, unigrams: NgramOrder) -> pa.Table:
    """Look up each word's id and code, both 0 if it is unknown. Frequent words have small ids."""
    query_hashes, offsets = unpack_words(packets["hashes"], np.int64)
    hashes = unpack_words(words["hashes"], np.int64)[0]
    sort_indices = np.argsort(hashes)
    rank = np.append(sort_indices, -1)[find(hashes[sort_indices], query_hashes)]
    ids = (rank * unigrams.shards + packets["shard"][0].as_py() + 1) * (rank >= 0)
    codes = np.append(
        unpack_integers(words["counts"])[0] << 1 | (unigrams.freed_in_all == 0), 0
    )
    return _build_response(
        packets,
        ids=pack_integers(ids, offsets),
        codes=pack_integers(codes[rank], offsets),
    )


def counted_grams(packets: pa.Table, order: NgramOrder, lower: NgramOrder) -> pa.Table:
    """Aggregate a shard's n-gram counts and the per-context statistics for backoff weights.

    The statistics are the number of ``successors`` and their total lower-order probability,
    ``lower_mass``. Contexts split across shards have only partial aggregates, which are also listed
    in ``parts``. ``senders`` records the positions of each source block's n-grams, so the block
    doesn't need to request them again.
    """
    ngrams, first_indices, counts, is_split, senders = _merged(packets, order)
    offsets = run_offsets(*ngrams[:-1])
    split_indices = np.flatnonzero(is_split[offsets[:-1]])
    contexts = [column[offsets[split_indices]] for column in ngrams[:-1]]
    ngrams = pack_sorted(ngrams)
    lower_probs = lower.probability(
        unpack_integers(packets["lower_codes"])[0][first_indices],
        unpack_runs(packets["lower_totals"])[first_indices],
    )
    lower_mass = list_sums(lower_probs, offsets)

    parts = []
    for index, first_shard, *context in zip(
        split_indices, order.first_shard(contexts), *contexts
    ):
        part_counts = counts[offsets[index] : offsets[index + 1]]
        parts.append(
            (
                context,
                first_shard,
                index,
                part_counts.sum(),
                lower_mass[index],
                count_of_counts(part_counts),
            )
        )
    return pa.table(
        {
            "shard": packets["shard"][:1],
            **dict(zip(order.id_columns, ngrams)),
            "counts": pack_integers(counts),
            "successors": pack_integers(np.diff(offsets)),
            "lower_mass": pack_words(lower_mass),
            "senders": pack_lists(senders, np.array([0, len(senders)])),
            "frequencies": [count_of_counts(counts)],
            "parts": pa.array([parts], pa.list_(_PART_TYPE)),
        }
    )


def _merged(
    packets: pa.Table, order: NgramOrder
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Return the distinct n-grams, their first indices, counts and split flags, and ``senders``."""
    ngrams, packet_offsets = unpack_sorted([packets[name] for name in order.id_columns])
    sort_indices = argsort_rows(ngrams)
    group_offsets = run_offsets(*(column.take(sort_indices) for column in ngrams))
    first_indices = sort_indices[group_offsets[:-1]]
    ngrams = [column.take(first_indices) for column in ngrams]
    ranks = np.empty(len(sort_indices), np.int32)
    ranks[sort_indices] = parent_indices(group_offsets)
    sender_columns = [
        packets["block"].combine_chunks(),
        *pack_sorted([ranks], packet_offsets),
    ]
    senders = pa.StructArray.from_arrays(sender_columns, ["block", "ranks"])
    flagged_counts = unpack_integers(packets["counts"])[0].take(sort_indices)
    is_split = (flagged_counts & 1).astype(bool)[group_offsets[:-1]]
    return (
        ngrams,
        first_indices,
        list_sums(flagged_counts >> 1, group_offsets),
        is_split,
        senders,
    )


def weighted_grams(counted: pa.Table, wholes: pa.Table, order: NgramOrder) -> pa.Table:
    """Build a shard's final table rows, given the global totals of split contexts in ``wholes``.

    A lookup for a split context may be routed here even if this shard has none of its n-grams. A
    second row therefore lists each of these contexts, followed by the unknown word, with code 0.
    """
    rows = []
    if len(counted):
        counts, successors = (
            unpack_integers(counted[name])[0] for name in ("counts", "successors")
        )
        offsets = lengths_to_offsets(successors)
        sums = {
            "freed": list_sums(order.freed_from(counts), offsets),
            "total": list_sums(counts, offsets),
            "lower_mass": unpack_words(counted["lower_mass"], float)[0].copy(),
        }
        totals_by_context = {tuple(row["context"]): row for row in wholes.to_pylist()}
        for part in counted["parts"][0].as_py():
            for name, column in sums.items():
                column[part["place"]] = totals_by_context[tuple(part["context"])][name]
        codes = counts << 1 | np.repeat(sums["freed"] == 0, successors)
        rows.append(
            _with_backoff_weights(
                counted.select(["shard", *order.id_columns]), codes, **sums
            )
        )
    if len(wholes):
        contexts = list(np.array(wholes["context"].to_pylist()).T)
        sort_indices = argsort_rows(contexts)
        zeros = np.zeros(len(wholes), np.int64)
        ids = pack_sorted([*(column[sort_indices] for column in contexts), zeros])
        ngrams = pa.table(
            {"shard": wholes["shard"][:1], **dict(zip(order.id_columns, ids))}
        )
        rows.append(
            _with_backoff_weights(
                ngrams,
                zeros,
                *values(wholes.take(sort_indices), "freed", "total", "lower_mass"),
            )
        )
    return pa.concat_tables(rows, promote_options="permissive")


def _with_backoff_weights(
    ngrams: pa.Table,
    codes: np.ndarray,
    freed: np.ndarray,
    total: np.ndarray,
    lower_mass: np.ndarray,
) -> pa.Table:
    """Append the codes and log10 backoff weights.

    Each weight distributes exactly the context's remaining probability mass over its unseen words.
    """
    log_backoff = pack_words(np.log10(backoff_mass(freed, total) / (1 - lower_mass)))
    return ngrams.append_column("codes", pack_integers(codes)).append_column(
        "log_backoff", log_backoff
    )


def counted_answers(senders: pa.Table, table: pa.Table) -> pa.Table:
    """Return the final code of each n-gram submitted in the counting pass."""
    codes = unpack_integers(table["codes"])[0]
    (ranks,), offsets = unpack_sorted([senders["ranks"]])
    sender_codes = pack_integers(codes.compress(codes > 0).take(ranks), offsets)
    empty_weights = pack_words(np.zeros(0), 0 * offsets)
    return _build_response(
        senders,
        counted=np.ones(len(senders), bool),
        codes=sender_codes,
        log_backoff=empty_weights,
    )


def gram_answers(packets: pa.Table, table: pa.Table, order: NgramOrder) -> pa.Table:
    """Look up each n-gram's code and, if it is unseen (code 0), its context's backoff weight."""
    queries, offsets = unpack_sorted([packets[name] for name in order.id_columns])
    codes = np.zeros(len(queries[0]), np.int64)
    log_backoff = np.zeros(len(queries[0]))
    unseen = np.arange(len(codes))
    for row_index in range(len(table)):
        row = table.slice(row_index, 1)
        known, _ = unpack_sorted([row[name] for name in order.id_columns])
        pending_queries = (
            [column.take(unseen) for column in queries] if row_index else queries
        )
        *_, (context_hits, context_ranks), (ngram_hits, ngram_ranks) = _match_prefixes(
            known, pending_queries
        )
        log_backoff[unseen.take(context_hits)] = unpack_words(
            row["log_backoff"], float
        )[0].take(context_ranks)
        codes[unseen.take(ngram_hits)] = unpack_integers(row["codes"])[0].take(
            ngram_ranks
        )
        unseen = np.flatnonzero(codes == 0)
    weights = pack_words(log_backoff[unseen], np.searchsorted(unseen, offsets))
    counted = np.zeros(len(packets), bool)
    return _build_response(
        packets,
        counted=counted,
        codes=pack_integers(codes, offsets),
        log_backoff=weights,
    )


def _match_prefixes(
    known: list[np.ndarray], queries: list[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Match query prefixes against the sorted ``known`` rows.

    For each prefix length, return the indices of the matching queries and their prefixes' ranks.
    """
    match_indices = np.arange(len(queries[0]))
    matches = []
    known_rank = query_rank = 0
    for known_ids, query_ids in zip(known, queries):
        base = int(max(known_ids.max(), query_ids.max(initial=0))) + 1
        prefixes = known_rank * base + known_ids
        starts = run_starts(prefixes)
        known_rank = np.cumsum(starts) - 1
        query_prefixes = query_rank * base + query_ids.take(match_indices)
        offsets = run_offsets(query_prefixes)
        positions = np.repeat(
            find(prefixes.compress(starts), query_prefixes.take(offsets[:-1])),
            np.diff(offsets),
        )
        match_indices = match_indices.compress(positions >= 0)
        query_rank = positions.compress(positions >= 0)
        matches.append((match_indices, query_rank))
    return matches


def _build_response(packets: pa.Table, **columns: pa.Array) -> pa.Table:
    return pa.table({"shard": packets["shard"], "block": packets["block"], **columns})
