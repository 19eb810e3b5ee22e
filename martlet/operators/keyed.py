"""Batch changes to keyed tables: upsert, insert-if-new, delete, lookup.

A keyed table is a DataFrame plus the list of its key columns. Changes arrive as a
DataFrame of rows and are applied as one set-based job that returns the new table;
the caller writes it to a new location (Parquet has no in-place row updates).

Several changes to one key give the same result as applying them one at a time in
``order_by`` order: updated columns come from the last change, and columns the table
keeps on conflict come from the existing row, or else from the first change.
``order_by`` must be unique per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _present(flag: str) -> Column:
    return F.coalesce(F.col(flag), F.lit(False))


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str],
           update_columns: Sequence[str], order_by: str,
           defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Insert new keys and overwrite ``update_columns`` of existing ones.

    Columns of ``target`` missing from ``changes`` take ``defaults`` (or NULL) on
    insert. A presence flag, not ``coalesce``, decides which side wins, so an
    explicit NULL in a change overwrites a stored value.
    """
    keys, update_columns = list(keys), list(update_columns)
    defaults = dict(defaults or {})
    value_columns = [c for c in target.columns if c not in keys]
    kept_columns = [c for c in value_columns if c not in update_columns]
    change_cols = set(changes.columns)

    def change_value(c: str) -> Column:
        if c in change_cols:
            return F.col(c)
        return defaults.get(c, F.lit(None)).cast(target.schema[c].dataType)

    ordered = changes.select(*keys, F.col(order_by).alias("_order"),
                             *[change_value(c).alias(c) for c in value_columns])
    reduced = ordered.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in kept_columns] or [F.lit(None)]),
                 F.col("_order")).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in update_columns] or [F.lit(None)]),
                 F.col("_order")).alias("_last"),
    ).withColumn("_changed", F.lit(True))
    stored = target.withColumn("_stored", F.lit(True))
    joined = stored.join(reduced, keys, "full_outer")
    out = []
    for c in value_columns:
        if c in update_columns:
            value = F.when(_present("_changed"), F.col("_last").getField(c)).otherwise(F.col(c))
        else:
            value = F.when(_present("_stored"), F.col(c)).otherwise(F.col("_first").getField(c))
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.select(*keys, *out).select(*target.columns)


def insert_new(target: DataFrame, rows: DataFrame, keys: Sequence[str],
               order_by: str) -> DataFrame:
    """Append rows whose key is not in ``target``; among rows for one key the first
    in ``order_by`` order wins."""
    keys = list(keys)
    first = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*[c for c in target.columns if c not in keys]),
                 F.col(order_by)).alias("_row"))
    new = first.join(target.select(*keys), keys, "left_anti").select(*keys, "_row.*")
    return target.unionByName(new.select(*target.columns))


def delete_keys(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the rows whose key appears in ``doomed``; unknown keys are ignored."""
    return target.join(doomed.select(*keys).dropDuplicates(list(keys)), list(keys),
                       "left_anti")


def lookup(requests: DataFrame, table: DataFrame, keys: Sequence[str],
           defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Fetch rows of ``table`` for each distinct requested key.

    Without defaults only found keys are returned. With defaults every requested key
    is returned with ``found`` telling whether a row existed; missing values take the
    defaults.
    """
    keys = list(keys)
    wanted = requests.select(*keys).dropDuplicates(keys)
    if defaults is None:
        return table.join(wanted, keys, "left_semi")
    values = [c for c in table.columns if c not in keys]
    marked = table.withColumn("_found", F.lit(True))
    joined = wanted.join(marked, keys, "left")
    found = _present("_found")
    return joined.select(
        *keys, found.alias("found"),
        *[F.when(found, F.col(c)).otherwise(
            defaults.get(c, F.lit(None)).cast(table.schema[c].dataType)).alias(c)
          for c in values])


def rows_of_owners(table: DataFrame, owners: DataFrame, owner_key: str = "username"
                   ) -> DataFrame:
    """Rows of ``table`` whose owner appears in ``owners``."""
    return table.join(owners.select(owner_key).dropDuplicates([owner_key]), owner_key,
                      "left_semi")


def resolve_overrides(base: DataFrame, edits: DataFrame, keys: Sequence[str], value: str,
                      owner_keys: Sequence[str]) -> DataFrame:
    """Each owner's view of ``base``: their saved value wins, else the base value.

    ``base`` holds shipped rows keyed by ``keys``; ``edits`` holds saved values keyed
    by ``owner_keys`` plus ``keys``. For every owner with at least one edit, every
    base row sharing the owner's scope (the ``keys`` that are also owner keys) is
    returned with ``value`` taken from the owner's edit when one exists (even an
    empty one), else from ``base``, else ``''``; ``restored`` tells which. Edits
    without a base row are not returned.
    """
    keys, owner_keys = list(keys), list(owner_keys)
    scope = [k for k in owner_keys if k in keys]
    owners = edits.select(*owner_keys).distinct()
    slots = owners.join(base.select(*keys, F.col(value).alias("_base")), scope)
    saved = edits.select(*owner_keys, *[k for k in keys if k not in owner_keys],
                         F.col(value).alias("_edit"), F.lit(True).alias("_saved"))
    joined = slots.join(saved, owner_keys + [k for k in keys if k not in owner_keys], "left")
    restored = _present("_saved")
    return joined.select(
        *owner_keys, *[k for k in keys if k not in owner_keys],
        F.when(restored, F.col("_edit")).otherwise(F.coalesce("_base", F.lit("")))
        .alias(value),
        restored.alias("restored"))


def count_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys ``added``, ``changed``, ``removed`` and ``unchanged`` from old to new.

    Other columns are compared by name, and NULLs equal each other.
    """
    values = F.struct(*[c for c in old.columns if c not in keys])
    both = old.select(*keys, values.alias("_old")).join(
        new.select(*keys, values.alias("_new")), list(keys), "full_outer")
    had, has = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    same = F.col("_old").eqNullSafe(F.col("_new"))
    return both.agg(F.count_if(~had).alias("added"), F.count_if(had & has & ~same).alias("changed"),
                    F.count_if(~has).alias("removed"), F.count_if(had & has & same)
                    .alias("unchanged"))
