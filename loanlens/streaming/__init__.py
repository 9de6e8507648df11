"""Streaming jobs that incrementally update tables as Parquet files arrive in a directory.

Each job resumes from its checkpoint in ``output_dir``, processes all available files and returns the current
table. Given a ``TriggerConfig`` with an interval, it keeps running instead. There are no watermarks, because
the inputs have no event time and late data must never be dropped.
"""
