"""Landing zone: date-partitioned writes that can be rerun day by day."""
