"""Structured Streaming versions of the audience counts, the outcome table,
response decoding and ledger deduplication. Each query keeps its progress in
a checkpoint folder, so a restarted stream neither loses nor repeats rows."""
