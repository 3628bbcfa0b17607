"""Batch jobs that write data: full loads, refreshes, appends, merges, repairs and exports."""
