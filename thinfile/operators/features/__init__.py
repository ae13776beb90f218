"""Per-borrower features, computed from the cleaned datasets.

Each summary starts with a partial aggregation, so its windows and joins run only on the reduced rows. This
prevents data skew from a single high-volume account from causing straggler tasks.
"""
