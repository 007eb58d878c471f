"""Writers: Parquet, JSON lines, JDBC, profile text and the dated stores."""
