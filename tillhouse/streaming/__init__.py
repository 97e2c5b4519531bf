"""Streaming jobs. Each `*_job` function takes a `StreamRun` and its input and output locations.

The jobs accept arbitrarily late data, so they keep their state in keyed tables on shared storage
instead of using watermarks, and update rows that they have already written. The jobs in
`watermarked` use watermarks instead.
"""
