"""Sources and sinks: Parquet tables, delimited text, catalog tables, JDBC and delivery files."""
