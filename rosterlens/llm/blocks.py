"""Partition a corpus into blocks and count the fingerprints shared between documents.

Deduplication needs a fingerprint for every few words, too many to store one per row. Each block therefore
pre-aggregates its fingerprints and packs them into one row per hash bucket. Each bucket returns stats only for
fingerprints found in multiple documents. Even a fingerprint present in every document is sent to its bucket only
once per block.
"""

import functools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from rosterlens.llm.arrays import run_start_mask, flatten_bytes, splitmix64
from rosterlens.llm.documents import KEY_COLUMNS, select_keyed_documents

BLOCK_BYTES = 2 << 20
FINGERPRINTS_PER_BUCKET = 1 << 19
# Per-row overhead added to the text size, so that blocks of tiny documents also stay small.
_ROW_BYTES = 100
_GROUPS_PER_TASK = 8
# A fingerprint is identified by its bucket plus 32 hash bits. About 1 in 8,000 collides and is reported as shared.
_REPORT_DTYPE = np.dtype([("print", "<u4"), ("slot", "<u2"), ("holders", "u1")])
_RESPONSE_DTYPE = np.dtype([("key", "<u8"), ("holders", "<u4"), ("witness", "<i8")])


class FingerprintStats(NamedTuple):
    """Corpus-wide stats for an array of fingerprints. Equal fingerprints have the same stats in every block.

    ``holders`` is the approximate document frequency, and is 1 only if no other document has the fingerprint.
    For shared fingerprints, ``witness`` is the :func:`node_id` of a representative document.
    """

    holders: np.ndarray
    witness: np.ndarray


# Returns a block's fingerprints and the document slot of each, in ascending slot order.
Fingerprinter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
FingerprintLookup = Callable[[np.ndarray], FingerprintStats]


def node_id(block: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Pack a document's block id and slot (its index within the block) into one 64-bit id."""
    return block.astype(np.int64) << 32 | slot


def dealt(
    rows: DataFrame, key: str, groups: int, per_task: int = _GROUPS_PER_TASK
) -> DataFrame:
    """Repartition ``rows`` by ``key``, choosing the partition count from the number of groups."""
    return rows.repartition(_tasks(rows, groups, per_task), key)


class Blocks:
    """Documents hash-partitioned into blocks of about ``block_bytes``. Passes within a query reuse one text shuffle.

    A function applied to a block receives its documents as a table with ``block``, the key columns, ``doc_id`` and
    ``text``, in a deterministic row order.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        docs = select_keyed_documents(docs)
        self.total_bytes = (
            docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
        )
        num_blocks = math.ceil(self.total_bytes / block_bytes)
        self._tasks = _tasks(docs, num_blocks, _GROUPS_PER_TASK)
        self._rows = (
            docs.withColumn("block", pmod(xxhash64(*KEY_COLUMNS), lit(num_blocks)))
            .repartition(self._tasks, "block")
            .dropDuplicates(["block", *KEY_COLUMNS])
        )

    def meet(
        self,
        rows: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``rows`` on ``block`` and apply ``func`` to each pair of groups."""
        cogrouped = self._rows.groupBy("block").cogroup(
            rows.repartition(self._tasks, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda docs, block_rows: func(_sort_by_key(docs), block_rows), schema
        )

    def after_census(
        self,
        fingerprints: Fingerprinter,
        fingerprints_per_byte: float,
        func: Callable[[pa.Table, FingerprintLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count fingerprints across the corpus, then call ``func`` with each block and a lookup for their stats.

        ``fingerprints_per_byte`` is the estimated number per byte of text, and determines the bucket count.
        """
        buckets = math.ceil(
            self.total_bytes * fingerprints_per_byte / FINGERPRINTS_PER_BUCKET
        )
        reports = self._rows.groupBy("block").applyInArrow(
            lambda docs: _build_block_report(
                docs["block"][0].as_py(), *fingerprints(_sort_by_key(docs)), buckets
            ),
            "bucket long, entries binary, sender long",
        )
        by_bucket = dealt(reports, "bucket", buckets).groupBy("bucket")
        responses = by_bucket.applyInArrow(
            _aggregate_reports, "block long, entries binary"
        )
        return self.meet(
            responses,
            lambda docs, block_responses: func(
                docs,
                functools.partial(_lookup_fingerprint_stats, block_responses, buckets),
            ),
            schema,
        )


def _tasks(rows: DataFrame, groups: int, per_task: int) -> int:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Groups are hash-partitioned, so when there are few, extra partitions make them less likely to share a task.
    return max(min(2 * groups, shuffle_partitions), math.ceil(groups / per_task))


def _sort_by_key(docs: pa.Table) -> pa.Table:
    return docs.sort_by([(name, "ascending") for name in KEY_COLUMNS])


def _bucketed_keys(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Return keys with the bucket id in the upper 32 bits and the fingerprint hash in the lower 32."""
    return splitmix64(fingerprints) % np.uint64(buckets << 32)


def _pack_entries(
    key_col: str, sorted_keys: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Return one row per distinct key in ``sorted_keys``, with its entries packed into a binary payload."""
    group_starts = np.flatnonzero(run_start_mask(sorted_keys))
    payloads = [group.tobytes() for group in np.split(entries, group_starts)[1:]]
    return pa.table(
        {
            key_col: sorted_keys[group_starts].astype(np.int64),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def _build_block_report(
    block: int, fingerprints: np.ndarray, slots: np.ndarray, buckets: int
) -> pa.Table:
    keys = _bucketed_keys(fingerprints, buckets)
    order = np.argsort(keys, kind="stable")
    keys, slots = keys[order], slots[order]
    is_first = run_start_mask(keys)
    doc_counts = np.bincount(
        (np.cumsum(is_first) - 1)[is_first | run_start_mask(slots)]
    )
    keys = keys[is_first]
    entries = np.rec.fromarrays(
        [keys, slots[is_first], np.minimum(doc_counts, 255)], _REPORT_DTYPE
    )
    report = _pack_entries("bucket", keys >> np.uint64(32), np.asarray(entries))
    return report.append_column("sender", pa.array(np.full(len(report), block)))


def _aggregate_reports(reports: pa.Table) -> pa.Table:
    reports = reports.sort_by("sender")
    data, offsets = flatten_bytes(reports["entries"])
    entries = data.view(_REPORT_DTYPE)
    source_blocks = np.repeat(
        reports["sender"].to_numpy(), np.diff(offsets) // _REPORT_DTYPE.itemsize
    )
    _, first_indices, group_ids = np.unique(
        entries["print"], return_index=True, return_inverse=True
    )
    doc_counts = np.minimum(np.bincount(group_ids, entries["holders"]), 2**32 - 1)[
        group_ids
    ]
    is_shared = doc_counts > 1
    representative_indices = first_indices[group_ids[is_shared]]
    representative_ids = node_id(
        source_blocks[representative_indices], entries["slot"][representative_indices]
    )
    keys = (
        entries["print"][is_shared].astype(np.int64)
        | reports["bucket"][0].as_py() << 32
    )
    responses = np.rec.fromarrays(
        [keys, doc_counts[is_shared], representative_ids], _RESPONSE_DTYPE
    )
    return _pack_entries("block", source_blocks[is_shared], np.asarray(responses))


def _lookup_fingerprint_stats(
    answers: pa.Table, buckets: int, fingerprints: np.ndarray
) -> FingerprintStats:
    unshared_sentinel = np.array([(2**64 - 1, 1, -1)], _RESPONSE_DTYPE)
    stats = np.concatenate(
        [flatten_bytes(answers["entries"])[0].view(_RESPONSE_DTYPE), unshared_sentinel]
    )
    stats = stats[np.argsort(stats["key"])]
    keys = _bucketed_keys(fingerprints, buckets)
    indices = np.searchsorted(stats["key"], keys)
    indices[stats["key"][indices] != keys] = -1
    return FingerprintStats(stats["holders"][indices], stats["witness"][indices])
