"""Exact set membership across batches, stored as a day-partitioned table with one row per member.

Each batch scans only the partitions for its own days. Older partitions are not read unless a late row arrives,
streaming state does not grow over time, and each row is counted once no matter how late it is.
"""

from pyspark.sql import DataFrame

from gantryflow.storage.pruning import time_pruning_predicate
from gantryflow.storage.tables import Table


def admit(table: Table, candidates: DataFrame, batch_id: int) -> DataFrame:
    """Append and return the distinct candidates not yet in the table. A replayed batch returns the same rows.

    ``candidates`` must have the table's columns with no nulls, and is read several times. Stored members are filtered
    against it during the scan, so a small batch shuffles only the matching members.
    """
    new_members = candidates.distinct()
    if not table.is_new():
        existing_members = table.read(
            time_pruning_predicate(candidates, table.layout.time), matching=candidates
        )
        new_members = new_members.join(
            existing_members, candidates.columns, "left_anti"
        )
    table.append(new_members, batch_id)
    return table.written_by(batch_id)
