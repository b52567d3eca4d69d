"""Period-partitioned history tables and exports."""
