"""Writers that publish Parquet tables atomically, so readers never see partial writes."""
