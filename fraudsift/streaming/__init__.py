"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output folder, processes all available data, and
returns its current result. Rerunning a job with the same folder resumes from its checkpoint.
No job uses a watermark, because late data must never be dropped.
"""
