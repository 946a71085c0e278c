"""Generic ``DataFrame -> DataFrame`` transformations for time series and intervals.

They are independent of any particular feed, take their key columns as arguments, and
tolerate heavily skewed keys.
"""
