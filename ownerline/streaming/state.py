"""Custom stateful aggregation that stores a few rows per key, for merges that no built-in aggregate supports."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, inline_outer
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from ownerline.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Spark converts every column to pandas separately for each key, so a key's rows are serialized as one JSON string.
_STATE_DDL = "packed string"


def merge_state_by_key(
    stream: DataFrame, keys: list[str], merge_fn: Callable[[list[tuple]], list[tuple]]
) -> DataFrame:
    """Merge incoming rows into per-key state and emit the cumulative rows for each key in the micro-batch.

    ``merge_fn`` reduces rows, given as tuples of the non-key columns, to fewer rows with the same schema. It must be
    associative and commutative, because each task pre-aggregates its rows before the shuffle to reduce skew from hot
    keys. Columns must be numeric, boolean or string.
    """
    input_df = stream.select(*keys, *stream.drop(*keys).columns)
    columns = input_df.columns

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows_by_key = defaultdict(list)
            for row in zip(*batch.to_pydict().values()):
                rows_by_key[row[: len(keys)]].append(row[len(keys) :])
            merged = map(merge_fn, rows_by_key.values())
            yield pa.record_batch(
                {
                    "key": list(map(json.dumps, rows_by_key)),
                    "packed": list(map(json.dumps, merged)),
                }
            )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        key_values, state_rows = tuple(json.loads(key[0])), (
            json.loads(state.get[0]) if state.exists else []
        )
        for batch in batches:
            new_rows = [
                row for rows_json in batch["packed"] for row in json.loads(rows_json)
            ]
            state_rows = merge_fn(list(map(tuple, state_rows + new_rows)))
        state.update((json.dumps(state_rows),))
        yield pd.DataFrame(
            {
                "packed": [
                    json.dumps(
                        [dict(zip(columns, key_values + row)) for row in state_rows]
                    )
                ]
            }
        )

    grouped = input_df.mapInArrow(pre_aggregate, f"key string, {_STATE_DDL}").groupBy(
        "key"
    )
    updated = grouped.applyInPandasWithState(
        update_state, _STATE_DDL, _STATE_DDL, "update", GroupStateTimeout.NoTimeout
    )
    return updated.select(inline_outer(from_json("packed", ArrayType(input_df.schema))))
