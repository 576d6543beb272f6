"""Execution plan utilities: lineage truncation, parallelism and size-checked broadcasts."""
