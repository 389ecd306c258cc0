"""Writers for derived tables: keyed appends, versioned publishing, partitions."""
