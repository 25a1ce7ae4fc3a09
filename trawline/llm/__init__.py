"""Prepare training data from a crawled corpus: filter, deduplicate, redact, mix, pack, shard and search it.

Document operators read an integer `doc_id` column and a `text` column. They all follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated for processing.
- An operator reads only the columns it declares, regardless of what the others are named. If it passes input columns
  through, an output column overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.
- Results are deterministic: hashing replaces randomness, so reruns and task retries produce the same output.
"""
