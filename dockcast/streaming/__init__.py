"""Streaming jobs that read Parquet files from landing folders.

Most accept arbitrarily late rows and therefore retain their keys indefinitely. The jobs in
``closed_periods`` and ``alert_events`` are driven by arrival time instead, and publish each
result once. All of them write to tables that compact small files as they grow.
"""
