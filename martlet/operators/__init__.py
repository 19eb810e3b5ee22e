"""DataFrame operators: activity analytics, keyed-table changes, checks, lineage."""
