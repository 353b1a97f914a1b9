"""Replay a full push log across all tables, matching the result of serial execution on a single database.

Whether a line applies depends on all earlier lines in any table: its parent may have been deleted, its
key released or its push aborted. Instead of running lines sequentially, the replay uses fixed-point
iteration: assume every line applies, compute in parallel the state each line would see, update the
assumption and repeat. That state depends only on earlier lines, so the fixed point equals the serial
result. The number of passes scales with the longest chain of cascading failures, not the log's length.

- ``layout`` defines a common narrow schema for all tables, and ``inputs`` converts the inputs to it.
- ``ledger`` implements a single pass: row histories, then running counts per key.
- ``run`` iterates until convergence and builds the final tables.
"""
