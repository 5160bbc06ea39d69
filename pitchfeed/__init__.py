"""Batch and streaming analytics for social-media posts about a cricket season.

``functions`` defines column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` and ``sinks`` handle I/O, ``jobs`` and ``streaming`` compose them into pipelines, and
``plans`` runs each of them by name over a folder of Parquet tables.
"""

__version__ = "0.1.0"
