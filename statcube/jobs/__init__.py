"""Batch jobs that write output. Each takes its inputs and an output folder, and is safe to rerun."""
