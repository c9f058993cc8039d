"""Structured Streaming recommendation service."""
