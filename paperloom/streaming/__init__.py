"""Structured Streaming jobs.

They take the same arguments as the batch jobs, plus a ``Pace``. By default a job processes
the files that have landed since its last run, stops and returns the table it maintains.
"""
