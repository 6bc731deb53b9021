"""Incremental jobs: web-session shards and the order-line change feed as streams.

Each job is a Structured Streaming query whose sink commits its output per
micro-batch, keyed by the batch id, so a restarted query that replays a batch
rewrites nothing and a half-written attempt is never read. Keyed results are
merged on read (the latest snapshot combined with later batch aggregates, or
the lines joined with the latest change decisions), so a batch writes what it
changed rather than the whole table.
"""
