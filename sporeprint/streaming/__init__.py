"""Streaming jobs that process Parquet files as they arrive in the input tables.

Each job processes all available files, then returns a snapshot of its output table. When restarted with the same
``output_dir``, it resumes from its checkpoint, even after a crash; with ``StreamConfig(follow=True)`` it runs
continuously instead. No job uses a watermark, so results are exact even with late or duplicate rows.
"""
