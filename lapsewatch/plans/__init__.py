"""Batch jobs and reports. Each takes a session and an input folder and returns a DataFrame.

Jobs that write output also take `output_dir`. Each writes only to its own subfolders, overwriting
its previous output. Without `output_dir`, a job uses a new folder under the session's checkpoint
folder.

Each module has a companion `_sql` module with DuckDB reference queries for the same results. The
queries are deliberately naive, and the tests compare the jobs against them.
"""
