"""Job entry points that take input and output folders, run operators and write the results.

Every job is safe to rerun after a failure. No job deletes output written by an earlier run.
"""
