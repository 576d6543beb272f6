"""Test data builders and simple, unoptimized reference implementations for verifying the jobs."""
