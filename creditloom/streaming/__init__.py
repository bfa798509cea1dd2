"""Streaming jobs that update results incrementally.

Each call processes the data that has arrived since the last call with the same `output_dir`, and
returns the cumulative result. A stopped stream resumes without losing or duplicating rows.
"""
