"""I/O for source tables, input files, stored tables, views and exports."""
