"""Structured Streaming jobs that incrementally maintain result tables.

Rows can arrive months late and must still be processed, so no job sets a watermark. Results are
independent of arrival order and micro-batch boundaries, and a job restarted with the same folder
resumes from its checkpoint.
"""
