"""I/O for lake tables, landed JSON and CSV files, stored outputs and scratch space."""
