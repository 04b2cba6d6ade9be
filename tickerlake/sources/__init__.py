"""Storage access: input tables, the lake's Parquet tables, the catalog and the shared working directory."""
