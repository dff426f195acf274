"""Structured Streaming jobs over the purchase log and the activity panel."""

from cohortlens.streaming.jobs import (
    arm_purchasers_stream,
    daily_revenue_stream,
    purchase_stream,
    purchases_stream_ingest,
    read_stream,
    retention_curve_stream,
    user_revenue_stream,
)

__all__ = [
    "arm_purchasers_stream",
    "daily_revenue_stream",
    "purchase_stream",
    "purchases_stream_ingest",
    "read_stream",
    "retention_curve_stream",
    "user_revenue_stream",
]
