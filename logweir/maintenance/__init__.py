"""Table maintenance: compaction, retention, tiering, backup, indexing and inventory.

Each job stages new folders and then swaps them in with an atomic commit. An interrupted run
leaves the table unchanged and is safe to retry.
"""
