"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- IDs are passed through and never used as keys, so they may be null or duplicated.
- Functions that score or classify rows return one row per input row, with a fixed schema.
- Functions that clean or filter rows preserve the input columns, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only reruns its current step.
"""
