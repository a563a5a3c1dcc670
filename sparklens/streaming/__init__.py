"""Structured Streaming jobs over log files and rating files arriving in folders.

Every job keeps its progress (and any aggregation state) in a checkpoint
folder, so a stopped query restarted with the same checkpoint neither loses
nor repeats input.
"""
