"""Structured Streaming versions of the encounter staging, monthly volume and
encounter quality jobs."""

__all__ = [
]
