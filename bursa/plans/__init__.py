"""End-to-end jobs.  Each takes a session and the folder that holds the
landed tables (``<folder>/<table>.parquet``) and returns its result as a
DataFrame; jobs that maintain a store write it under the session's shared
checkpoint folder and return what they read back."""
