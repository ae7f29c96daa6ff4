"""Writers: staged CSV in the lake and Parquet tables, appended, overwritten or replaced by quarter."""
