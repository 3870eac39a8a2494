"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the files that have arrived since its last run with the same ``output_dir``, and
returns the updated table. Rows may arrive out of order and arbitrarily late, so there are no
watermarks and nothing is dropped. A job can be stopped at any point without losing or duplicating rows.
"""
