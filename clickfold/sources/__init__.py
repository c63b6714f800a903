"""Table reads, incremental imports, change logs and file formats."""
