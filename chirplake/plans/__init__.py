"""Named queries: functions taking (spark, data_dir) that run a job or report on a directory of extracts.

Jobs write to a fresh workspace and never modify the extracts. A query's `<NAME>_SQL` constant is an independent
reference implementation in DuckDB SQL over the same tables; the tests compare the two results.
"""
