"""Structured Streaming feeds: per-day additive buckets and late-row routing."""

from haulkpi.streaming.buckets import (
    COST_BUCKETS, DELIVERY_BUCKETS, BucketSpec, monthly_kpis_from_buckets,
    read_buckets, run_bucket_stream,
)

__all__ = ["COST_BUCKETS", "DELIVERY_BUCKETS", "BucketSpec",
           "monthly_kpis_from_buckets", "read_buckets", "run_bucket_stream"]
