"""Structured Streaming jobs over citation files as they land.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted at any point. Nothing is overwritten: every attempt at a batch writes
to a fresh folder, and readers take what a commit log lists, so that a replayed
batch counts once.
"""
