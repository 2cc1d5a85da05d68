"""Schedulable ETL jobs. Each takes storage locations and writes its tables under `target`.

A streaming job returns its running query, which stops after processing the available input unless
`follow` is set. When restarted with the same `progress` location, it resumes from its checkpoint.
"""
