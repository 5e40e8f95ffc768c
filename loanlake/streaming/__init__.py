"""Structured Streaming jobs that incrementally update the stored tables.

Late data must never be dropped, which rules out watermarks, so a state store would grow unbounded.
The target table serves as the state instead: each micro-batch is merged into the affected monthly partitions, or
stored alongside earlier batches and merged on read.
Every merge is idempotent and order-independent, so replaying a batch after a restart changes nothing,
and the final table does not depend on micro-batch boundaries.

Each job returns a ``DataStreamWriter`` that checkpoints to the datamart. Start it with any trigger, or
pass it to ``runner.run_available_now``.
"""
