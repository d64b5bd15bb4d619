"""Batch jobs: each reads its input, applies a plan and writes the result."""
