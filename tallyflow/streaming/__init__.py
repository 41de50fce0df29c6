"""Structured Streaming jobs. Each can be safely restarted after a stop or failure at any point."""

from tallyflow.streaming.feed import Feed

__all__ = ["Feed"]
