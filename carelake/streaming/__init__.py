"""Structured Streaming jobs that keep conformed tables current as files arrive."""

__all__ = [
]
