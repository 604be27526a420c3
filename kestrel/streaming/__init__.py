"""Incremental (Structured Streaming) versions of the counting and attendance queries."""
