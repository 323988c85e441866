"""Structured Streaming jobs that update tables as feed files and airings arrive.

Airings can arrive weeks late and must still be counted, so no job sets a watermark. Every job can
be stopped at any point and restarted without losing or duplicating rows.
"""
