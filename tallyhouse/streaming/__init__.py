"""Structured Streaming jobs built on the batch transforms.

Each ``start_*`` function takes a streaming DataFrame and a ``checkpoint`` directory in which Spark saves its
progress; a job restarted with the same checkpoint resumes where it stopped. If ``every`` gives a trigger interval,
such as ``"1 hour"``, the job runs until stopped. Otherwise it processes all available data and terminates.
"""
