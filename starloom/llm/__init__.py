"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- An operator returns its input rows with columns added. An input column with the same name as an
  added column is replaced. All other columns pass through, regardless of name.
- Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- Empty input produces an empty result with the usual schema.
- Results do not depend on how the input is partitioned. Intermediate tables are written to the
  cluster's shared storage, so losing an executor only requires rerunning its active tasks.
"""
