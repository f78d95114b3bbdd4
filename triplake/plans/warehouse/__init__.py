"""Store trips in unpartitioned, partitioned and clustered layouts and compare query costs."""
