"""tracefold: Spark jobs that turn block-structured conversation exports into
traceable message tables, triage reports and timing features.

The public entry points live in the sub-packages:

* ``tracefold.operators`` - DataFrame -> DataFrame building blocks (numbering,
  blocks, messages, reports, timing, audits, live-capture features).
* ``tracefold.sources`` - readers and writers (parquet tables, CSV exports,
  the CSV message table).
* ``tracefold.plans`` - end-to-end batch jobs that read, validate and write.
* ``tracefold.streaming`` - Structured Streaming jobs over landed records and
  the live message capture.
"""

from tracefold.config import TransformConfig

__all__ = ["TransformConfig"]
