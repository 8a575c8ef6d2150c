"""Structured Streaming jobs that keep warehouse tables up to date.

Sales can arrive months late and must not be dropped, so no watermark could safely evict Spark's
streaming state. State is kept in warehouse tables instead. Each micro-batch is merged into them
under a unique label, which makes replays after a restart idempotent. This also lets adaptive query
execution, which is disabled for stateful queries, split skewed keys.

Every job has a `*_writer` function that returns a writer to start with any trigger, and a
`stream_*` function that processes all available files and returns the table.
"""
