"""Tables updated incrementally by Structured Streaming as files arrive in the warehouse.

Rows can arrive days late and must still be included, so a watermark could never safely evict streaming state.
State is stored in Parquet tables instead: each micro-batch is aggregated, reads only the affected stored rows,
and writes its changes under its batch ID, which makes replays idempotent.
"""
