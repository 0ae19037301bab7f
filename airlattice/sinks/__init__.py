"""Writers for Parquet tables, explicitly named files, bulk CSV and databases."""
