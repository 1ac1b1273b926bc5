"""Resumable multi-stage pipelines, from raw files to final outputs."""
