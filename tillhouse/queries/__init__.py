"""Entry points for every job and report. Each takes (spark, folder), where `folder` contains the raw tables.

A job-backed query runs the job and its upstream dependencies over all available input in a temporary
location, then returns the job's output. The `*_sql` folders define the expected results.
"""
