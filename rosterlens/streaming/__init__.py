"""Incremental jobs built on Structured Streaming.

Each ``run_*`` function processes all data that has arrived since its checkpoint in bounded micro-batches,
then returns. Call it whenever fresh results are needed; if a run is interrupted at any point, the next
one recovers. A job's tables are tied to its checkpoint, so always reset them together.
"""
