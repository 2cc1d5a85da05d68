"""Database fleet reports that transform collected logs and metadata listings into DataFrames.

Reports with a lookback window take the reference time as `as_of`, so they can be rerun for any
point in time. Input rows are not deduplicated unless a report says otherwise.

Time range filters are pushed down to Parquet statistics. If your log is partitioned by a date
column that always matches `event_time`, also filter on that column before passing the log in to
enable partition pruning.
"""
