"""File I/O for the four sources, CSV files and tables with partition-level overwrites."""
