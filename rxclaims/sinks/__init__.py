"""Writers: patient-partitioned and bucketed Parquet, per-patient JSON files."""
