"""The warehouse model, its reports and end-to-end jobs.

Functions named after a table take DataFrames and return DataFrames.  Functions
taking ``(spark, data_dir)`` read the feed tables in ``data_dir`` and run one job
end to end; those that write tables put them in a fresh folder under the
session's shared checkpoint folder and return what was written.
"""
