"""Data pipelines, organized as one package per subject area.

In each package, ``jobs`` holds the runnable jobs: functions that take a session and a data
directory and return a DataFrame. Jobs only select inputs and parameters; sibling modules implement
the transformations on any DataFrame. ``sql`` holds the reference SQL that jobs are tested against.
"""
