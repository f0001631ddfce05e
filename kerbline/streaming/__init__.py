"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes a streaming DataFrame and the `Outputs` to write to, and returns the running query. If `every`
is set to a trigger interval such as "1 minute", the query runs indefinitely; otherwise it processes the
available data and stops. A job restarted on the same outputs resumes from its checkpoint.
"""
