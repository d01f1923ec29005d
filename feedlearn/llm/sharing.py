"""Find the keys that more than one member has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def shared_keys(rows: DataFrame) -> DataFrame:
    """(key, member, first) for every member of a key with several, ``first`` being the smallest.

    ``rows`` has two integer columns, key and member. Each task passes over its keys in
    order and remembers one row of the batch before, so a key may have any number of members.
    """
    key, member = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_member = last_first = None
        told = False  # whether the last key's first member has been given
        for batch in batches:
            keys, members = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            if len(keys) == 0:
                continue
            starts = np.ones(len(keys), bool)
            starts[1:] = keys[1:] != keys[:-1]
            goes_on = keys[0] == last_key
            firsts = members[starts]
            if goes_on:
                firsts[0] = last_first
            group = np.cumsum(starts) - 1
            first = firsts[group]
            new = np.ones(len(keys), bool)
            new[1:] = starts[1:] | (members[1:] != members[:-1])
            new[0] = not goes_on or members[0] != last_member
            later = new & (members != first)
            lead = np.zeros(len(firsts), bool)
            lead[group[later]] = True
            last_told = bool(lead[-1]) or (told and goes_on and len(firsts) == 1)
            if goes_on and told:
                lead[0] = False
            columns = (
                np.concatenate([keys[later], keys[starts][lead]]),
                np.concatenate([members[later], firsts[lead]]),
                np.concatenate([first[later], firsts[lead]]),
            )
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "member", "first"])
            last_key, last_member, last_first, told = keys[-1], members[-1], first[-1], last_told

    ordered = rows.repartition(key).sortWithinPartitions(key, member)
    return ordered.mapInArrow(run, "key long, member long, first long")
