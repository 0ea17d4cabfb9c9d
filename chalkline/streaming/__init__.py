"""Structured Streaming jobs that incrementally update stored tables.

Sources deliver duplicates and rows that are weeks late, so no job uses a watermark: late data is
never dropped, and results do not depend on row order or batch boundaries. Every job can be stopped
at any point and restarted on the same directory without data loss or double counting.
"""
