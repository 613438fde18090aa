"""Incremental pipelines: continuous CSV landing, a streaming fact table and report, batch upserts."""
