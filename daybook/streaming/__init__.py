"""Structured Streaming jobs: posting feed de-duplication and running totals,
landing-folder ingestion of snapshot files, and the latest collateral version.

Every job keeps its progress in a checkpoint folder, so stopping and starting
it again neither loses nor repeats input. ``trigger="available_now"`` processes
what has landed and stops, which suits scheduled runs; ``"continuous"`` keeps a
long-running query polling the folder.
"""
