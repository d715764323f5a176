"""Structured Streaming jobs. Each takes ``(spark, data_dir, output_dir, ...)`` and processes all available input.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. No job sets a watermark, because
log rows arrive days late and must still be included. State that grows with the input is therefore persisted in
tables, and the state store holds at most one small row per time window.
"""
