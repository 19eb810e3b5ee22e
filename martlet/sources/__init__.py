"""Reading inputs and managing stored relations in a schema."""

from martlet.sources.tables import TABLE_SCHEMAS, load_seed, read_table
from martlet.sources.catalog import (
    ensure_schema, list_relations, run_sql, write_table, write_view,
)

__all__ = [
    "TABLE_SCHEMAS", "load_seed", "read_table",
    "ensure_schema", "list_relations", "run_sql", "write_table", "write_view",
]
