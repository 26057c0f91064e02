"""Structured Streaming versions of the load and refresh jobs.

Every query keeps its progress (and any join or aggregation state) in a
checkpoint folder, so a stop and a restart continue where the last committed
micro-batch ended. Event streams append through Spark's file sink, which
commits each batch exactly once; refresh jobs upsert into versioned tables
from ``foreachBatch`` with writes keyed by the batch id, so a replayed batch
rewrites the same result.
"""
