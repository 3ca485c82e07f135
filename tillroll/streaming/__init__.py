"""Incremental ingestion of export drops, in batch runs or as a stream."""
