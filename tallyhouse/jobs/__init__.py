"""Batch jobs that write to the warehouse: loads, merges, mart builds, the weekly refresh and scoring."""
