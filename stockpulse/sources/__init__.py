"""Sources and sinks: Parquet tables, delivered CSV files, published snapshots
and a relational database over JDBC."""
