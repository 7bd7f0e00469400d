"""Sources and sinks: Parquet tables, CSV files, Avro tables, landed lines."""
