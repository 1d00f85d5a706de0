"""Writers for the warehouse of published tables and for the Parquet and CSV exports."""
