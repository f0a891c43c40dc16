"""Incremental jobs built on Structured Streaming.

Each job processes the files that have arrived since its last run, then returns the table it
maintains. Rerun it with the same ``output_dir`` to resume from its checkpoint.
"""
