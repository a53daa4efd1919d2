"""Operators that turn raw web text into training data for language models.

All operators follow these conventions:

- Null text is treated as empty, and empty input produces empty output.
- Operators that annotate rows return one row per input row, even when ids are null or duplicated. Input columns are
  preserved, except that output columns overwrite those with the same name.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""
