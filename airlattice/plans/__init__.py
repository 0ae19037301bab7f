"""Whole tasks, by subject.

In each package, `jobs` has ready-made functions of a session and a folder of input tables; whatever they
store goes to a new folder in shared scratch space. The other modules are the entry points for your own
folders, tables and parameters. A `.sql` file states the result of the job of the same name for DuckDB.
"""
