"""DataFrame transforms: deduplication, versioning, profiling, type mappings."""
