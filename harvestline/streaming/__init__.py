"""Structured Streaming ingestion jobs.

- ``releases``  landed CSV release files -> quote rows, quarantine and file audit, once per file
- ``weather``   landed weather responses -> the current daily weather table
"""
