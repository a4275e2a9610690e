"""Readers and writers: table listings, binary-file scans, Parquet and file-tree sinks."""
