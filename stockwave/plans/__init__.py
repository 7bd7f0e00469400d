"""Ready-made reports and jobs: each takes a session and the folder holding
the Parquet tables (or files) and returns a DataFrame."""
