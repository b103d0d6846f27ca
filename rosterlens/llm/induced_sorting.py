"""Build the suffix array and longest common prefix (LCP) array of one shard by induced sorting in external memory.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is S-type
if it is smaller than the next one, and L-type otherwise. An LMS (leftmost S-type) suffix is an S-type suffix that
follows an L-type suffix. Once the LMS suffixes are sorted, an ascending pass sorts all L-type suffixes and a descending
pass sorts all S-type suffixes. The LMS suffixes are sorted by ranking the substrings between them and recursively
sorting the suffixes of the reduced string of ranks.

Each pass streams (symbol, position, value) tuples through a priority queue that spills to files, so memory use does not
grow with the text. Suffixes are compared on their first ``depth`` symbols only, and LCP values are capped at ``depth``.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from rosterlens.llm.external_memory import PriorityQueue, SpillConfig, SpillableArray

_UNKNOWN = -1
# Approximate memory per symbol needed to sort a string's suffixes in memory.
_BYTES_PER_SYMBOL = 160
_MIN_BATCH_SIZE = 2048

Batches = Iterator[np.ndarray]


def descending_suffixes(
    text: SpillableArray, depth: int, config: SpillConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of positions in descending suffix order, along with each suffix's LCP with the previous one.

    ``text`` must end with a 0 sentinel and contain no other 0.
    """
    lms = SpillableArray(config, _lms_positions(text))
    ranks = _rank_lms_substrings(text, lms, depth, config)
    # LMS positions are at least two symbols apart.
    reduced_depth = (depth + 1) // 2
    if len(ranks) > max(config.memory_bytes // _BYTES_PER_SYMBOL, 1):
        reduced_suffixes = descending_suffixes(ranks, reduced_depth, config)
    else:
        reduced_suffixes = _sort_suffixes_in_memory(
            ranks.read(0, len(ranks)), reduced_depth, config
        )
    seeds = _reverse_tuples(
        SpillableArray(config, _lms_tuples(text, lms, reduced_suffixes, depth)),
        has_prefixes=True,
    )
    for rows, _ in _induce(text, seeds, depth, config):
        yield rows[:, 1], rows[:, 2]
    yield np.array([len(text) - 1]), np.array([0])


def _stack_tuples(
    symbols: np.ndarray, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.column_stack([symbols, positions, values]).astype(np.int64, copy=False)


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift ``values`` right by one, putting ``fill_value`` first."""
    return np.concatenate([[fill_value], values[:-1]])


def _lms_positions(text: SpillableArray) -> Batches:
    """Yield the LMS positions, where the symbol decreases and the next change is an increase, then the sentinel's."""
    offset = 0
    last_symbol = text.read(0, 1).astype(np.int64)
    pending_descent = np.empty(0, np.int64)
    for symbols in text.batches():
        diffs = np.diff(symbols.astype(np.int64), prepend=last_symbol)
        changes = np.flatnonzero(diffs)
        positions = np.concatenate([pending_descent, changes + offset])
        is_descent = np.concatenate(
            [np.ones(len(pending_descent), bool), diffs[changes] < 0]
        )
        yield positions[:-1][is_descent[:-1] & ~is_descent[1:]]
        offset = offset + len(symbols)
        last_symbol = symbols[-1:]
        pending_descent = positions[-1:][is_descent[-1:]]
    yield np.array([len(text) - 1])


def _rank_lms_substrings(
    text: SpillableArray, lms: SpillableArray, depth: int, config: SpillConfig
) -> SpillableArray:
    """Return the rank of each LMS substring (from one LMS position to the next), in text order."""
    bits = len(text).bit_length()
    by_symbol = PriorityQueue(config)
    by_position = PriorityQueue(config)
    for positions in lms.batches():
        by_symbol.push(
            (text.take(positions).astype(np.int64) << bits | positions)[:, None]
        )
    unpacked = (np.divmod(keys[:, 0], 1 << bits) for keys in by_symbol.drain())
    # A tuple's value is the LMS position it was induced from, which is where its substring ends.
    seeds = (
        _stack_tuples(symbols, positions, positions) for symbols, positions in unpacked
    )

    num_distinct, last_position, last_length = 0, 0, 0
    for rows, is_s_type in _induce(text, seeds, None, config):
        rows = rows[is_s_type & (rows[:, 1] > 0)]
        _, positions, ends = rows[text.take(rows[:, 1] - 1) > rows[:, 0]].T
        if len(positions):
            lengths = np.minimum(ends - positions + 1, depth)
            limits = np.where(lengths == _lag(lengths, last_length), lengths, 0)
            lcp = _extend_lcp(
                text,
                positions,
                _lag(positions, last_position),
                np.zeros_like(lengths),
                limits,
            )
            descending_ranks = num_distinct + np.cumsum(lcp < lengths)
            by_position.push(np.column_stack([positions, descending_ranks]))
            num_distinct, last_position, last_length = (
                descending_ranks[-1],
                positions[-1],
                lengths[-1],
            )
    ranks = SpillableArray(
        config, (num_distinct + 1 - rows[:, 1] for rows in by_position.drain())
    )
    ranks.append(np.zeros(1, np.int64))
    return ranks


def _lms_tuples(
    text: SpillableArray,
    lms: SpillableArray,
    reduced_suffixes: Iterable[tuple[np.ndarray, np.ndarray]],
    depth: int,
) -> Batches:
    """Map the sorted suffixes and LCP values of the reduced string back to the LMS suffixes of ``text``."""
    last_position = None
    for indices, reduced_lcp in reduced_suffixes:
        positions = lms.take(indices)
        known_lcp = np.minimum(lms.take(indices + reduced_lcp) - positions, depth)
        limits = np.full(len(positions), depth)
        limits[0] *= last_position is not None
        lcp = _extend_lcp(
            text, positions, _lag(positions, last_position or 0), known_lcp, limits
        )
        yield _stack_tuples(text.take(positions), positions, lcp)
        last_position = positions[-1]


def _reverse_tuples(tuples: SpillableArray, has_prefixes: bool) -> Batches:
    """Yield tuples in reverse order. With ``has_prefixes``, shift each LCP to the tuple now second in its pair."""
    last_value = 0
    for rows in tuples.batches(backwards=True):
        yield (
            _stack_tuples(rows[:, 0], rows[:, 1], _lag(rows[:, 2], last_value))
            if has_prefixes
            else rows
        )
        last_value = rows[-1, 2]


def _induce(
    text: SpillableArray, seeds: Batches, depth: int | None, config: SpillConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Given ascending LMS ``seeds``, yield all suffixes but the sentinel in descending order, with an S-type mask."""
    l_type = SpillableArray(
        config,
        (
            rows[is_induced]
            for rows, is_induced in _induction_pass(text, seeds, 1, depth, config)
        ),
    )
    return _induction_pass(
        text, _reverse_tuples(l_type, depth is not None), -1, depth, config
    )


def _induction_pass(
    text: SpillableArray,
    seeds: Batches,
    direction: int,
    depth: int | None,
    config: SpillConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Visit the seeds and the suffixes induced from them in order, yielding their tuples and a mask of induced ones.

    Each visited suffix enqueues the one starting a symbol earlier, if that comes later in this pass. Suffixes are
    dequeued by bucket (first symbol, with induced suffixes before seeds), and in FIFO order within a bucket.
    If ``depth`` is set, a tuple's value is its LCP with the previous suffix; otherwise it is propagated unchanged.
    """
    bits = len(text).bit_length()
    queue = PriorityQueue(config)
    queue.push_sorted(_keyed_seeds(seeds, direction, bits))
    num_visited = 0
    batch_size = _MIN_BATCH_SIZE
    last_bucket = 0
    last_position = 0
    while queue:
        keys, positions, values = np.ascontiguousarray(queue.peek(batch_size).T)
        buckets = keys >> bits
        target_buckets = (
            2 * direction * text.take(np.maximum(positions - 1, 0)).astype(np.int64)
        )
        can_induce = (positions > 0) & (target_buckets >= buckets)
        # Limit the batch to the suffixes that sort before everything the batch itself will enqueue.
        min_queued_bucket = np.minimum.accumulate(
            np.where(can_induce, target_buckets, buckets[-1])
        )
        count = 1 + np.count_nonzero(buckets[1:] <= min_queued_bucket[:-1])
        queue.pop_through(keys[count - 1])
        buckets = buckets[:count]
        positions = positions[:count]
        values = values[:count]

        sources = np.flatnonzero(can_induce[:count])
        queued_keys = np.sort(target_buckets[sources] << bits | sources)
        sources = queued_keys & (1 << bits) - 1
        if depth is None:
            queued_values = values[sources]
        else:
            is_unknown = (values == _UNKNOWN) | (buckets != _lag(buckets, last_bucket))
            values[is_unknown] = 0
            is_unknown[0] &= num_visited > 0
            values = _extend_lcp(
                text,
                positions,
                _lag(positions, last_position),
                values,
                is_unknown * depth,
            )
            queued_values = _induce_lcp(values, sources, target_buckets[sources], depth)
        queue.push_sorted(
            [
                _stack_tuples(
                    queued_keys + num_visited, positions[sources] - 1, queued_values
                )
            ]
        )

        yield _stack_tuples(
            direction * (buckets >> 1), positions, values
        ), buckets & 1 == 0
        num_visited = num_visited + count
        last_bucket = buckets[-1]
        last_position = positions[-1]
        batch_size = max(8 * count if count == len(keys) else 0, _MIN_BATCH_SIZE)


def _keyed_seeds(seeds: Batches, direction: int, bits: int) -> Batches:
    offset = 0
    for rows in seeds:
        keys = (2 * direction * rows[:, 0] + 1) << bits | np.arange(
            offset, offset + len(rows)
        )
        yield _stack_tuples(keys, rows[:, 1], rows[:, 2])
        offset += len(rows)


def _induce_lcp(
    lcp: np.ndarray, sources: np.ndarray, target_buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the LCP of adjacent suffixes in a bucket as one plus the range minimum of ``lcp`` between their sources.

    The first suffix a batch enqueues for a bucket has no predecessor yet, so its LCP is computed when it is visited.
    """
    induced_lcp = np.full(len(sources), _UNKNOWN)
    pending = np.flatnonzero(target_buckets[1:] == target_buckets[:-1]) + 1
    minima = lcp.astype(np.min_scalar_type(depth + 1))
    width = 1
    while len(pending):
        starts = sources[pending - 1] + 1
        stops = sources[pending] + 1
        fits = stops - starts < 2 * width
        induced_lcp[pending[fits]] = (
            np.minimum(minima[starts[fits]], minima[stops[fits] - width]) + 1
        )
        pending = pending[~fits]
        minima = np.minimum(minima[:-width], minima[width:])
        width = 2 * width
    return np.minimum(induced_lcp, depth)


def _extend_lcp(
    text: SpillableArray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Compute the LCP of each suffix pair by comparing symbols from ``known_lcp`` up to ``limits``."""
    lcp, pending = known_lcp.copy(), np.flatnonzero(known_lcp < limits)
    while len(pending):
        width = 64 if len(pending) < 256 else 4
        offsets = lcp[pending, None] + np.arange(width)
        lhs, rhs = (
            text.take(np.minimum(side[pending, None] + offsets, len(text) - 1))
            for side in (left, right)
        )
        match_lengths = np.logical_and.accumulate(lhs == rhs, axis=1).sum(axis=1)
        lcp[pending] = np.minimum(lcp[pending] + match_lengths, limits[pending])
        pending = pending[(match_lengths == width) & (lcp[pending] < limits[pending])]
    return lcp


def _sort_suffixes_in_memory(
    text: np.ndarray, depth: int, config: SpillConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the suffixes of a short string by prefix doubling. This is the base case of :func:`descending_suffixes`."""
    ranks = [text.astype(np.int32)]
    order = np.argsort(text) if depth == 1 else None
    while (width := 1 << len(ranks) - 1) < depth:
        pairs = ranks[-1].astype(np.int64) << 32
        pairs[:-width] |= ranks[-1][width:]
        order = np.argsort(pairs)
        ranks.append(np.empty_like(ranks[0]))
        ranks[-1][order] = np.cumsum(np.diff(pairs[order], prepend=0) > 0)
    order, last = order[::-1], len(text) - 1
    for start in range(0, len(order), config.batch_rows):
        positions = order[start : start + config.batch_rows]
        prev_positions = _lag(positions, order[start - 1])
        lcp = np.zeros(len(positions), np.int64)
        for level, rank in reversed(list(enumerate(ranks))):
            lcp += (
                rank[np.minimum(positions + lcp, last)]
                == rank[np.minimum(prev_positions + lcp, last)]
            ) << level
        yield positions, np.minimum(lcp, np.minimum(depth, last - positions))
