"""Exact substring deduplication: remove byte strings that also occur in an earlier document (Lee et al., 2022).

A large corpus does not fit in one suffix array, so Spark partitions it into shards that co-locate identical strings:

1. Each window of ``min_length`` bytes gets an anchor, a long content-defined substring. Identical windows get the same
   anchor.
2. A frequency count finds the anchors that occur in multiple documents. Only their windows can be duplicates.
3. Runs of these windows, called passages, are routed to a shard determined by the anchor alone. A low-frequency anchor
   uses the shard of one of its documents, which keeps a copied passage intact.
4. Each shard drops windows whose hash occurs in it only once. These share an anchor but are not duplicates.
5. Each shard sorts the remaining suffixes. Among adjacent suffixes with a common prefix of ``min_length`` bytes, only
   those from the earliest document are kept.

Identical passages are deduplicated first, so only the earliest document's copy is shuffled and sorted.

High-frequency text must be distributed across shards in overlapping chunks, which multiplies its size. Its passages
are therefore first grouped by content, and only the distinct ones are split and sorted in a second pass. That pass
partitions widespread anchors by anchor hash. The windows of a hot anchor, such as one in a footer, differ in their
surrounding bytes, so they are partitioned by window hash.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rosterlens.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    merge_spans,
    concat_ranges,
    splitmix64,
)
from rosterlens.llm.blocks import BLOCK_BYTES, Blocks, FingerprintLookup, dealt
from rosterlens.llm.external_memory import PriorityQueue, SpillConfig, SpillableArray
from rosterlens.llm.induced_sorting import descending_suffixes
from rosterlens.workspace import get_staging_folder

MIN_LENGTH = 50
# Corpus bytes per shard. A shard receives only the candidate duplicates among them.
SHARD_BYTES = 8 << 20
SORT_MEMORY_BYTES = 256 << 20
# Anchors above this document frequency are sharded individually, so a large group of duplicates does not cause skew.
WIDESPREAD = 256
# An anchor above this document frequency would fill a shard by itself.
HOT = 20_000
# Longer passages are split, which bounds the sort steps spent on a run of one repeated byte.
_PASSAGE_WINDOWS = 1024
# Split widespread text at one in this many anchors, identically in all copies, so an edit affects only one passage.
_PASSAGE_ANCHORS = 16
_HASH_BATCH_SIZE = 1 << 15
# Number of integer batches per sorted run, sized so that the queue keeps a run in memory.
_BATCHES_PER_SORT = 8
# A window's seeds, which are six to eight bytes long, start within this many strides.
_STRIDES = 3
_MIN_SEED_LENGTH = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Split modes: how a passage must be split before it is sorted.
_WHOLE, _BY_ANCHOR, _BY_WINDOW = range(3)
# Sentinel shard ID: route the passage by the hash of its bytes.
_SPLIT_BY_BYTES = -1

# A null ``passage`` marks a confirmed duplicate.
_INTEGER_COLUMNS = ("shard", "split", "doc_key", "block", "slot", "start", "end")
_PASSAGE_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in _INTEGER_COLUMNS] + [("passage", pa.binary())]
)
_PASSAGE_SPARK_SCHEMA = ", ".join(
    [f"{name} long" for name in _INTEGER_COLUMNS] + ["passage binary"]
)


class _Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are relative to the start of the block."""

    anchors: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = SORT_MEMORY_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that also occurs in a document with a smaller ID.

    Matches are computed on the original input and never cross document boundaries. Repeats within one document are
    kept. The result has one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (end-exclusive)
    and the ``kept`` bytes. A span boundary may fall inside a multi-byte character. Null text is treated as empty.
    Duplicate rows produce one result, and different texts with the same ID are not deduplicated against each other.
    Null IDs sort last. Other columns are ignored, and empty input produces empty output.

    The three size parameters affect only performance. A shard that exceeds ``memory_bytes`` spills to the shared
    staging folder.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be at least 1, not {min_length}")
    blocks = Blocks(docs, block_bytes)
    shards = math.ceil(blocks.total_bytes / shard_bytes)
    spill_config = SpillConfig(get_staging_folder(docs.sparkSession), memory_bytes)

    def sort_shard(passages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _process_shard(passages, min_length, shards, spill_config)

    def sort_shards(passages: DataFrame) -> DataFrame:
        is_earliest = col("doc_key") == F.min("doc_key").over(
            Window.partitionBy("shard", "passage")
        )
        deduplicated = passages.withColumn("passage", when(is_earliest, col("passage")))
        return deduplicated.groupBy("shard").applyInArrow(
            sort_shard, _PASSAGE_SPARK_SCHEMA
        )

    passages = blocks.after_census(
        lambda block: _build_segments(*flatten_bytes(block["text"]), min_length)[:2],
        (_STRIDES + 1) / (_STRIDES * _stride(min_length) + 1),
        functools.partial(
            _passages,
            min_length=min_length,
            shards=shards,
            widespread=WIDESPREAD,
            hot=HOT,
        ),
        _PASSAGE_SPARK_SCHEMA,
    )
    # The first pass sorts most of the text, so it uses one task per shard. The second runs several shards per task.
    first_pass = sort_shards(passages.repartition(max(shards, 2), "shard"))
    spans = sort_shards(dealt(first_pass, "shard", shards)).select(
        "block", "slot", "start", "end"
    )
    output_schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return blocks.meet(spans, _remove_spans, output_schema)


def _stride(min_length: int) -> int:
    """Return the number of possible anchor offsets in a window. The last offset determines the anchor length."""
    return max((min_length - _MIN_SEED_LENGTH + 1) // _STRIDES, 1)


def _rolling_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves may overlap in the last step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _compute_anchors(
    data: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and first window position of each run of windows that share an anchor.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): start at the window's minimum-hash seed and step back
    by as many whole strides as fit in the window. An anchor covers over two thirds of its window, so chance matches are
    rare even in a large corpus, yet it changes about as infrequently as a minimizer of half the window length.
    """
    stride = _stride(min_length)
    seed_length = max(min_length - _STRIDES * stride + 1, 1)
    words = np.ndarray(
        len(data) - seed_length + 1,
        "<u8",
        np.append(data, np.zeros(7, np.uint8)),
        strides=(1,),
    )
    seeds = words * (_HASH_MULTIPLIER << np.uint64(64 - 8 * seed_length))

    # Pack the hash into the high bits and the position into the low bits, so ties resolve to the leftmost seed.
    positions = np.arange(len(seeds), dtype=np.uint32)
    mask = np.uint32((1 << (_HASH_BATCH_SIZE + min_length).bit_length()) - 1)
    seed_keys = (seeds >> np.uint64(32)).astype(np.uint32) & ~mask | positions
    min_positions = (
        _rolling_reduce(seed_keys, min_length - seed_length + 1, np.minimum) & mask
    )
    anchor_starts = (
        min_positions
        - (min_positions - positions[: len(min_positions)]) // stride * stride
    )

    run_starts = np.flatnonzero(run_start_mask(anchor_starts))
    anchor_starts, last_seed = (
        anchor_starts[run_starts].astype(np.int64),
        min_length - stride + 1 - seed_length,
    )
    hashes = functools.reduce(
        _combine_hashes,
        (
            seeds[offset:][anchor_starts]
            for offset in [*range(0, last_seed, seed_length), last_seed]
        ),
    )
    is_start = run_start_mask(hashes)
    return hashes[is_start], run_starts[is_start]


def _build_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> _Segments:
    anchors, starts = [np.empty(0, np.uint64)], []
    for offset in range(0, len(data) - min_length + 1, _HASH_BATCH_SIZE):
        hashes, run_starts = _compute_anchors(
            data[offset : offset + _HASH_BATCH_SIZE + min_length - 1], min_length
        )
        anchors.append(hashes)
        starts.append(run_starts + offset)
    anchors = np.concatenate(anchors)
    starts = np.concatenate([*starts, [len(data)]])

    # Clip segments to exclude windows that cross a document boundary.
    first_window = offsets[:-1]
    window_stop = offsets[1:] - min_length + 1
    first_segment = np.searchsorted(starts, first_window, "right") - 1
    counts = np.where(
        window_stop > first_window,
        np.searchsorted(starts, window_stop) - first_segment,
        0,
    )
    indices = concat_ranges(first_segment, counts)
    slots = np.repeat(np.arange(len(counts)), counts)
    clipped = np.maximum(starts[indices], first_window[slots]), np.minimum(
        starts[indices + 1], window_stop[slots]
    )
    return _Segments(anchors[indices], slots, *clipped)


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return (splitmix64(keys) % np.uint64(shards)).astype(np.int64)


def _passages(
    docs: pa.Table,
    census: FingerprintLookup,
    min_length: int,
    shards: int,
    widespread: int,
    hot: int,
) -> pa.Table:
    """Extract a block's candidate duplicate passages and assign each to a shard."""
    data, offsets = flatten_bytes(docs["text"])
    segments = _build_segments(data, offsets, min_length)
    stats = census(segments.anchors)
    shared = np.flatnonzero(stats.holders > 1)
    doc_counts, witnesses, anchors, slots, starts, stops = (
        column[shared] for column in (*stats, *segments)
    )
    split_modes = np.select(
        [doc_counts > hot, doc_counts > widespread], [_BY_WINDOW, _BY_ANCHOR], _WHOLE
    )
    shard_ids = np.where(
        split_modes == _WHOLE, _assign_shards(witnesses, shards), _SPLIT_BY_BYTES
    )
    is_start = (
        run_start_mask(shard_ids)
        | run_start_mask(split_modes)
        | run_start_mask(slots)
        | (starts != np.roll(stops, 1))
    )

    # A run's boundary windows overlap the surrounding text. Split them off so the interior is identical in all copies.
    run_ids = np.cumsum(is_start) - 1
    margins = np.minimum(
        starts - starts[is_start][run_ids],
        stops[np.roll(is_start, -1)][run_ids] - stops,
    )
    is_start |= (split_modes != _WHOLE) & (
        run_start_mask(margins < _stride(min_length))
        | (_assign_shards(anchors, _PASSAGE_ANCHORS) == 0)
    )
    runs = (
        *(column[is_start] for column in (shard_ids, split_modes, slots, starts)),
        stops[np.roll(is_start, -1)],
    )

    locations = np.column_stack(
        [docs["doc_key"], docs["block"], np.arange(len(docs)), -offsets[:-1]]
    )
    buffer = _ShardBuffer(data, locations, shards)
    for shard, split_mode, slot, run_start, run_stop in zip(
        *(column.tolist() for column in runs)
    ):
        for start in range(run_start, run_stop, _PASSAGE_WINDOWS):
            end = min(start + _PASSAGE_WINDOWS, run_stop) + min_length - 1
            if buffer.is_new(slot, start, end):
                buffer.send(slot, start, end, shard, split_mode)
    return buffer.table()


def _split_passages(passages: pa.RecordBatch, min_length: int, shards: int) -> pa.Table:
    """Split high-frequency passages by anchor or by window, and assign each chunk to a shard."""
    passages = passages.sort_by("doc_key")
    data, offsets = flatten_bytes(passages["passage"])
    anchors, passage_ids, starts, stops = _build_segments(data, offsets, min_length)
    runs = (
        _assign_shards(anchors, shards),
        passages["split"].to_numpy()[passage_ids],
        passage_ids,
        starts,
        stops,
    )

    buffer = _ShardBuffer(
        data,
        np.column_stack(
            [_document_locations(passages), passages["start"].to_numpy() - offsets[:-1]]
        ),
        shards,
    )
    for shard, split_mode, passage_id, start, stop in zip(
        *(column.tolist() for column in runs)
    ):
        if not buffer.is_new(passage_id, start, stop + min_length - 1):
            continue
        if split_mode == _BY_ANCHOR:
            buffer.send(passage_id, start, stop + min_length - 1, shard)
            continue
        for position in range(start, stop):
            if buffer.is_new(passage_id, position, position + min_length):
                buffer.send(
                    passage_id, position, position + min_length, _SPLIT_BY_BYTES
                )
    return buffer.table()


def _document_locations(passages: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([passages[name] for name in ("doc_key", "block", "slot")])


class _ShardBuffer:
    """Pre-shuffle buffer that deduplicates passages from concatenated texts. Texts must be processed in document order.

    ``locations`` has each text's document key, block, slot and the offset from buffer positions to document positions.
    """

    def __init__(self, data: np.ndarray, locations: np.ndarray, shards: int) -> None:
        self._text = data.tobytes()
        self._places = locations
        self._shards = shards
        self._doc_keys = locations[:, 0].tolist()
        self._earliest = {}
        self._rows = []
        self._passages = []
        self._copies = []

    def is_new(self, text_index: int, start: int, end: int) -> bool:
        """Return True unless this buffer has seen the passage in an earlier document; if so, record it as a duplicate."""
        if (
            self._earliest.setdefault(self._text[start:end], self._doc_keys[text_index])
            == self._doc_keys[text_index]
        ):
            return True
        if (
            self._copies
            and self._copies[-1][0] == text_index
            and self._copies[-1][2] >= start
        ):
            start = self._copies.pop()[1]
        self._copies.append((text_index, start, end))
        return False

    def send(
        self,
        text_index: int,
        start: int,
        end: int,
        shard: int,
        split_mode: int = _WHOLE,
    ) -> None:
        """Buffer a passage for its target shard."""
        passage = self._text[start:end]
        shard = (
            xxhash.xxh3_64_intdigest(passage) % self._shards
            if shard == _SPLIT_BY_BYTES
            else shard
        )
        self._rows.append((shard, split_mode, text_index, start, end))
        self._passages.append(passage)

    def table(self) -> pa.Table:
        """Return all buffered passages. Confirmed duplicates have a null ``passage``."""
        shard_ids, split_modes, text_indices, starts, ends = (
            np.array(self._rows, np.int64).reshape(-1, 5).T
        )
        doc_spans = _to_document_spans(self._places[text_indices], starts, ends)
        candidates = pa.record_batch(
            [shard_ids, split_modes, *doc_spans, self._passages], _PASSAGE_ARROW_SCHEMA
        )
        text_indices, starts, ends = np.array(self._copies, np.int64).reshape(-1, 3).T
        return pa.Table.from_batches(
            [
                candidates,
                _build_duplicate_batch(
                    self._places[text_indices], starts, ends, self._shards
                ),
            ]
        )


def _to_document_spans(
    locations: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    doc_keys, blocks, slots, offsets = locations.T
    return [doc_keys, blocks, slots, starts + offsets, ends + offsets]


def _build_duplicate_batch(
    locations: np.ndarray, starts: np.ndarray, ends: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Build a batch of confirmed duplicate spans, which shards pass through unchanged."""
    routing = [locations[:, 1] % shards, np.full(len(locations), _WHOLE)]
    return pa.record_batch(
        [
            *routing,
            *_to_document_spans(locations, starts, ends),
            pa.nulls(len(locations), pa.binary()),
        ],
        _PASSAGE_ARROW_SCHEMA,
    )


class _Shard:
    """The concatenated passages of one shard. Positions are relative to the start of the first passage.

    ``passage_at`` maps each window start position to its passage ID, and all other positions to -1. ``places`` has each
    passage's document key, block, slot and the offset from shard positions to document positions.
    """

    def __init__(self, min_length: int, spill_config: SpillConfig) -> None:
        self._min_length = min_length
        self._space = spill_config
        self.text = SpillableArray(spill_config)
        self.passage_at = SpillableArray(spill_config)
        self.places = SpillableArray(spill_config, [np.empty((0, 4), np.int64)])

    def append(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        doc_locations: np.ndarray,
        starts: np.ndarray,
    ) -> None:
        """Append passages with their ``doc_locations`` (document key, block, slot) and start offsets in the document."""
        ends = np.cumsum(lengths)
        passage_ids = np.repeat(
            np.arange(
                len(self.places), len(self.places) + len(lengths), dtype=np.int32
            ),
            lengths,
        )
        passage_ids[(ends[:, None] - np.arange(1, self._min_length)).ravel()] = -1
        self.places.append(
            np.column_stack([doc_locations, starts - (ends - lengths) - len(self.text)])
        )
        self.passage_at.append(passage_ids)
        self.text.append(symbols)

    def trimmed(self) -> "_Shard":
        """Return a shard with only the spans that may have a duplicate here. Hash collisions only retain extra data."""
        pruned = _Shard(self._min_length, self._space)
        for locations, starts, ends in self._stretches(self._windows_with_company()):
            symbols = self.text.take(concat_ranges(starts, ends - starts))
            pruned.append(
                symbols, ends - starts, locations[:, :3], starts + locations[:, 3]
            )
        return pruned

    def repeats(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Append a sentinel to the text and sort its suffixes to find spans that also occur in an earlier document."""
        self.text.append(np.zeros(1, np.uint16))
        self.passage_at.append(np.full(1, -1, np.int32))
        suffixes = descending_suffixes(self.text, self._min_length, self._space)
        return self._stretches(
            _find_duplicate_windows(
                suffixes, self.passage_at, self.places, self._min_length
            )
        )

    def _windows_with_company(self) -> Iterator[np.ndarray]:
        """Yield the positions of windows with a non-unique hash, each exactly once."""
        position_bits = len(self.text).bit_length()
        last_key = np.empty(0, np.int64)
        last_emitted = False
        for keys in _external_sort(self._hashed_windows(position_bits), self._space):
            keys = np.concatenate([last_key, keys])
            matches_previous = ~run_start_mask(keys >> position_bits)
            has_match = matches_previous | np.roll(matches_previous, -1)
            has_match[0] &= not last_emitted
            yield keys[has_match] & (1 << position_bits) - 1
            last_key = keys[-1:]
            last_emitted = matches_previous[-1]

    def _hashed_windows(self, position_bits: int) -> Iterator[np.ndarray]:
        """Yield each window's hash with its position packed into the lowest ``position_bits`` bits."""
        batch_size = self._space.batch_rows
        for offset in range(0, len(self.text) - self._min_length + 1, batch_size):
            chunk = self.text.read(
                offset, offset + batch_size + self._min_length - 1
            ).astype(np.uint64)
            windows = np.flatnonzero(
                self.passage_at.read(offset, offset + batch_size) >= 0
            )
            hashes = splitmix64(
                _rolling_reduce(chunk, self._min_length, _combine_hashes)[windows]
            )
            yield hashes.view(np.int64) << position_bits | windows + offset

    def _stretches(
        self, windows: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge windows into spans and yield their passage locations (rows of ``places``), starts and ends."""
        for positions in _external_sort(windows, self._space):
            passage_ids = self.passage_at.take(positions)
            is_start = run_start_mask(passage_ids) | (
                positions - np.roll(positions, 1) > self._min_length
            )
            ends = positions[np.roll(is_start, -1)] + self._min_length
            yield self.places.take(passage_ids[is_start]), positions[is_start], ends


def _external_sort(
    batches: Iterable[np.ndarray], spill_config: SpillConfig
) -> Iterator[np.ndarray]:
    """Sort distinct integers in ascending order. Sorting several batches at once reduces the queue's merge work."""
    queue = PriorityQueue(spill_config)
    for batch_group in itertools.batched(batches, _BATCHES_PER_SORT):
        queue.push_sorted([np.sort(np.concatenate(batch_group))[:, None]])
    return (rows[:, 0] for rows in queue.drain())


def _process_shard(
    batches: Iterable[pa.RecordBatch],
    min_length: int,
    shards: int,
    spill_config: SpillConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's spans that also occur in an earlier document, plus the chunks of passages that need splitting."""
    shard = _Shard(min_length, spill_config)
    for batch in batches:
        yield batch.filter(batch["passage"].is_null())
        batch = batch.drop_null()
        is_whole = batch["split"].to_numpy() == _WHOLE
        if not is_whole.all():
            yield from _split_passages(
                batch.filter(~is_whole), min_length, shards
            ).to_batches()
            batch = batch.filter(is_whole)
        data, offsets = flatten_bytes(batch["passage"])
        shard.append(
            data.astype(np.uint16) + 1,
            np.diff(offsets),
            _document_locations(batch),
            batch["start"].to_numpy(),
        )
    shard = shard.trimmed()
    for spans in shard.repeats():
        yield _build_duplicate_batch(*spans, shards)


def _find_duplicate_windows(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]],
    passage_at: SpillableArray,
    locations: SpillableArray,
    min_length: int,
) -> Iterator[np.ndarray]:
    """For each run of suffixes sharing a ``min_length`` prefix, yield the windows outside its earliest document."""
    last_run_id = 0
    pending = np.empty((3, 0), np.int64)
    for positions, lcp in suffixes:
        run_ids = last_run_id + np.cumsum(lcp < min_length)
        last_run_id = run_ids[-1]
        passage_ids = passage_at.take(positions)
        has_match = (lcp >= min_length) | np.append(lcp[1:] >= min_length, True)
        is_candidate = has_match & (passage_ids >= 0)
        windows = np.hstack(
            [
                pending,
                [
                    run_ids[is_candidate],
                    locations.take(passage_ids[is_candidate])[:, 0],
                    positions[is_candidate],
                ],
            ]
        )
        run_ids, doc_keys, positions = windows
        is_start = run_start_mask(run_ids)
        is_duplicate = (
            doc_keys
            > np.minimum.reduceat(doc_keys, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
        )
        yield positions[is_duplicate]
        # Carry the last run over, since it may continue into the next batch and include an earlier document.
        pending = windows[:, ~is_duplicate & (run_ids == last_run_id)]


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove the given byte spans from a block's documents."""
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    lengths = [len(text) for text in texts]
    slots, starts, ends = (spans[name].to_numpy() for name in ("slot", "start", "end"))
    starts, ends = merge_spans(slots << 32 | starts, slots << 32 | ends)
    offsets = np.searchsorted(starts >> 32, np.arange(len(texts) + 1))
    starts, ends = starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    for slot in np.flatnonzero(np.diff(offsets)):
        doc_slice = slice(offsets[slot], offsets[slot + 1])
        texts[slot] = b"".join(
            texts[slot][a:b]
            for a, b in zip([0, *ends[doc_slice]], [*starts[doc_slice], None])
        )
    removed = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": lengths,
            "removed": removed,
            "kept": texts,
        }
    )
