"""The reports: each is a function from DataFrames to a lazy DataFrame.

Each module also has ``*_job(spark, tables_dir)`` functions that read the
raw tables of a folder and run one report over them.
"""
