"""Structured Streaming versions of the jobs that process their input incrementally."""
