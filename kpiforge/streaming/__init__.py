"""Structured Streaming jobs that keep clean tables current as export files arrive."""
