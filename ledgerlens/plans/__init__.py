"""Named jobs. Each takes a session and the folder holding the tables
(``<root>/<table>.parquet``), composes operators and returns a DataFrame.
Jobs whose purpose is to store a table write it under the session's shared
folder and return what was stored."""
