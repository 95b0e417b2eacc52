"""Jobs that incrementally update tables from the order change feed."""
