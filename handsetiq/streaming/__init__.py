"""Structured Streaming jobs: files landing in a folder are processed incrementally.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a replayed batch overwrites its own output), so a
stop and restart at any point neither loses nor repeats input.
"""
