"""Constraint checks, integrity audits and column profiling for the stored tables."""
