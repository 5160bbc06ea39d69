"""Batch jobs that write data: loads, publishing, table maintenance and end-to-end pipelines."""
