"""Structured Streaming jobs: the cohort ETL and the feed of single attempts."""

from cohortlake.streaming.attempt_feed import start_attempt_feed
from cohortlake.streaming.cohort_stream import run_cohort_stream, start_cohort_stream

__all__ = ["run_cohort_stream", "start_attempt_feed", "start_cohort_stream"]
