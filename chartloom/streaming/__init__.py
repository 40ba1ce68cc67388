"""Streaming jobs that incrementally update stored results as observations arrive.

Each job processes the available data and returns its result. Progress is checkpointed in the
output directory, so a rerun with the same directory processes only new data and recovers from
failures without losing or duplicating rows. No job uses a watermark: readings can arrive years
late, and none may be dropped.
"""
