"""Keyed state that gives each micro-batch the recent history of its buildings.

The ids in a batch of changes are scattered, so a table lookup would be close to a full scan.
State is fetched by key instead, so the cost of a batch is proportional to its size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Number of consecutive keys bucketed into one state entry, to reduce Python UDF calls.
_KEYS_PER_ENTRY = 256
_NULL_TIMESTAMP = -(2**63)


def with_key_history(changes: DataFrame, key: str, depth: int) -> DataFrame:
    """Union each micro-batch with earlier batches' rows for the same keys, flagged ``recalled``.

    The history consists of the distinct rows of each key's latest ``depth`` changes. Rows with a
    null timestamp count as a single change older than all others. All columns except
    ``changed_at`` must be numeric and non-null.

    Each task keeps only its latest rows per key before the shuffle, to avoid skew from hot keys.
    """

    def keep_latest(records: np.ndarray) -> np.ndarray:
        records = records[
            np.lexsort([records[name] for name in reversed(records.dtype.names)])
        ]
        records = records[np.append(True, records[1:] != records[:-1])]
        sort_keys = records[[key, "changed_at", "change_id"]]
        keys = records[key]
        ranks = np.cumsum(np.append(True, sort_keys[1:] != sort_keys[:-1]))
        return records[ranks[keys.searchsorted(keys, "right") - 1] - ranks < depth]

    def prune_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (pd.DataFrame(keep_latest(pdf.to_records(index=False))) for pdf in pdfs)

    def fetch_and_update_history(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        incoming = []
        for pdf in pdfs:
            incoming = [
                keep_latest(
                    np.concatenate([*incoming, pdf[columns].to_records(index=False)])
                )
            ]
        (incoming,) = incoming
        history = np.frombuffer(state.get[0] if state.exists else b"", incoming.dtype)
        state.update((keep_latest(np.concatenate([history, incoming])).tobytes(),))
        yield pd.DataFrame(history[np.isin(history[key], incoming[key])])

    columns = list(dict.fromkeys([key, "changed_at", "change_id", *changes.columns]))
    micros = F.coalesce(F.unix_micros("changed_at"), F.lit(_NULL_TIMESTAMP))
    numeric_df = changes.withColumn("changed_at", micros).select(columns)
    pruned_df = numeric_df.mapInPandas(prune_partition, numeric_df.schema)
    buckets = pruned_df.withColumn(
        "entry", F.floor(F.col(key) / _KEYS_PER_ENTRY)
    ).groupBy("entry")
    history_df = buckets.applyInPandasWithState(
        fetch_and_update_history,
        numeric_df.schema,
        "records binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    changed_at = F.timestamp_micros(F.nullif("changed_at", F.lit(_NULL_TIMESTAMP)))
    history_df = history_df.withColumns(
        {"changed_at": changed_at, "recalled": F.lit(True)}
    )
    return changes.withColumn("recalled", F.lit(False)).unionByName(history_df)
