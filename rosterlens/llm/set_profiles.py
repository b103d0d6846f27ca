"""Compute each document's shingle set and its witnesses, the blocking keys used to find candidate matches.

Signature frequencies are counted across the corpus. Each set records a witness (a representative node) for each of its
rarest shared signatures, which guarantees that any two similar sets have a witness in common.
"""

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rosterlens.llm.blocks import Blocks, FingerprintLookup, node_id
from rosterlens.llm.documents import KEY_COLUMNS
from rosterlens.llm.shingle_sets import Signatures, shingle_set, signatures

_BYTES_PER_WORD = 6


def set_profiles(blocks: Blocks, width: int, percent: int) -> DataFrame:
    """Return one row per document with its key columns, ``doc_id``, ``node`` ID and ``n_shingles``.

    The packed ``shingles``, their ``digest`` and the ``witnesses`` are null if the document cannot match any other.
    """
    return blocks.after_census(
        lambda docs: _flatten_signatures(
            _compute_signatures(_shingle_sets(docs, width), percent)
        ),
        2 * (101 - percent) / percent / _BYTES_PER_WORD,
        functools.partial(_profile_block, width=width, percent=percent),
        "doc_key long, text_key long, doc_id long, node long, n_shingles long, "
        "digest binary, witnesses array<long>, shingles binary",
    )


def _shingle_sets(docs: pa.Table, width: int) -> list[np.ndarray]:
    return [
        shingle_set(text, width)
        for text in docs["text"].cast(pa.large_binary()).to_pylist()
    ]


def _compute_signatures(
    sets: list[np.ndarray], percent: int
) -> list[tuple[int, Signatures]]:
    return [
        (slot, sigs)
        for slot, shingles in enumerate(sets)
        for sigs in signatures(shingles, percent)
    ]


def _flatten_signatures(
    slot_signatures: list[tuple[int, Signatures]],
) -> tuple[np.ndarray, np.ndarray]:
    values = [sigs.values for _, sigs in slot_signatures]
    slots = np.repeat(
        np.array([slot for slot, _ in slot_signatures], np.int64),
        [len(chunk) for chunk in values],
    )
    return np.concatenate([np.empty(0, np.uint64), *values]), slots


def _profile_block(
    docs: pa.Table, census: FingerprintLookup, width: int, percent: int
) -> pa.Table:
    sets = _shingle_sets(docs, width)
    slot_signatures = _compute_signatures(sets, percent)
    stats = census(_flatten_signatures(slot_signatures)[0])
    witnesses, offset = [set() for _ in sets], 0
    for slot, (values, spare) in slot_signatures:
        shared = np.flatnonzero(stats.holders[offset : offset + len(values)] > 1)
        if len(shared) > spare:
            # Skip the most frequent signatures so that boilerplate does not link unrelated documents.
            by_frequency = shared[
                np.lexsort([values[shared], stats.holders[offset + shared]])
            ]
            witnesses[slot].update(
                stats.witness[offset + by_frequency[: len(shared) - spare]].tolist()
            )
        offset += len(values)

    packed = [
        shingles.tobytes() if nodes else None
        for shingles, nodes in zip(sets, witnesses)
    ]
    return pa.table(
        {
            **{name: docs[name] for name in (*KEY_COLUMNS, "doc_id")},
            "node": node_id(docs["block"].to_numpy(), np.arange(len(sets))),
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": pa.array(
                [data and xxhash.xxh3_128_digest(data) for data in packed], pa.binary()
            ),
            "witnesses": pa.array(
                [sorted(nodes) or None for nodes in witnesses], pa.list_(pa.int64())
            ),
            "shingles": pa.array(packed, pa.binary()),
        }
    )
