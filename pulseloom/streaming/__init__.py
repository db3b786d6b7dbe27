"""Structured Streaming jobs.

Each `start_...` function takes a stream, its output and a checkpoint folder, and returns the
running query. A job restarted from the same checkpoint resumes where it stopped. Window sizes,
keys and `spark.sql.shuffle.partitions` are part of the checkpointed state; to change them, use a
new checkpoint and a new output table.

Functions taking `(spark, data_dir)` run a job to completion on stored tables and return its output.
"""
