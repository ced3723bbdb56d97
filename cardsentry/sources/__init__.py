"""Sources: raw Parquet tables, delimited text feeds, workbooks and folder listings."""
