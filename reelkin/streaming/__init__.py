"""Structured Streaming jobs.

Each job reads a table as a file stream, processes all available data, and returns its stored
result. Rerunning it with the same ``output_dir`` resumes from the checkpoint with exactly-once
semantics, whether the previous run succeeded or failed. No job uses a watermark, because
late-arriving rows must always be included.
"""
