"""Writers: CSV and Parquet folders, warehouse tables and stream records."""
