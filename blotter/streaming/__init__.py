"""Streaming queries that update results incrementally as files arrive.

Each `start_*` function takes streaming DataFrames and an output directory, and returns a running
query. The query checkpoints to that directory and resumes from it on restart. By default it stops
after processing all available data; pass a trigger interval as `every`, such as '1 minute', to
keep it running.

Each `stream_*` job backfills one of these queries from the stored tables and returns the result.
Its `out_dir` is specific to that backfill; reusing it resumes the backfill with any new rows.
"""
