"""Ready-to-run jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds one parquet file per table (`txn_log.parquet`,
`category_log.parquet`, `total_log.parquet`, `legacy_txn.parquet`).
"""
