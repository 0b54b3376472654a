"""Convert a stream of ledger rows into a changelog of each permit's latest version.

Latest versions are held in Spark's state store, so a micro-batch reads state only for its own
permits. The state key is the series: the permit number without its last three characters. Offices
assign numbers sequentially, so the milliseconds of Python overhead per key are amortized over up to
a thousand permits. That overhead grows with the column count, so each key's versions are serialized
as one JSON string. Changes are returned as one array per field to avoid serializing and parsing
field names for every row.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopspan.execution import register_pickle_by_value
from shopspan.plans.collection.ledger import HAS_PERMIT_NUMBER
from shopspan.plans.collection.stores import permit_is_closed

register_pickle_by_value(__name__)

# Field order: the permit key, the two version ordering fields, then the payload.
_VERSION_SCHEMA = (
    "mgtno string, changed long, ledger_no long, x string, y string, closed int"
)
_VERSION_FIELDS = [field.split()[0] for field in _VERSION_SCHEMA.split(", ")]
_CHANGE_FIELDS = [*_VERSION_FIELDS, "sign"]
_CHANGE_ARRAYS_SCHEMA = ", ".join(
    f"{name} array<{dtype}>"
    for name, dtype in map(str.split, f"{_VERSION_SCHEMA}, sign int".split(", "))
)
_OUTPUT_COLUMNS = pd.Index(["changes"])
_MISSING_TIMESTAMP = -(2**63)
_SERIAL_SUFFIX_LENGTH = 3

VersionsByPermit = dict[str, Sequence]

_to_json = json.JSONEncoder(separators=(",", ":"), check_circular=False).encode


def _to_python_list(column: pa.Array) -> list:
    """Convert to a list via NumPy to avoid creating an Arrow scalar per value.

    Integer arrays with nulls fall back to ``to_pylist``, since NumPy has no nullable integers.
    """
    if column.null_count and pa.types.is_integer(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _latest(
    existing: VersionsByPermit, versions: Iterable[Sequence]
) -> VersionsByPermit:
    latest = dict(existing)
    for version in versions:
        current = latest.setdefault(version[0], version)
        if current is not version and version[1:3] > current[1:3]:
            latest[version[0]] = version
    return latest


def _preaggregate_by_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each Arrow batch to one row per series to shrink hot keys before the shuffle."""
    for batch in filter(len, batches):
        versions_by_series = defaultdict(list)
        for permit_no, version in _latest(
            {}, zip(*map(_to_python_list, batch.columns))
        ).items():
            versions_by_series[permit_no[:-_SERIAL_SUFFIX_LENGTH]].append(version)
        payloads = [_to_json(versions) for versions in versions_by_series.values()]
        yield pa.record_batch(
            {"series": list(versions_by_series), "versions": payloads}
        )


def _emit_version_changes(
    _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = (
        {version[0]: version for version in json.loads(state.get[0])}
        if state.exists
        else {}
    )
    payloads = (payload for pdf in frames for payload in pdf["versions"])
    latest = _latest(previous, chain.from_iterable(map(json.loads, payloads)))
    if changed_keys := [key for key in latest if latest[key] is not previous.get(key)]:
        state.update((_to_json(list(latest.values())),))
        rows = [(*previous[key], -1) for key in changed_keys if key in previous]
        rows += [(*latest[key], 1) for key in changed_keys]
        changes_json = _to_json(dict(zip(_CHANGE_FIELDS, zip(*rows))))
        yield pd.DataFrame(
            np.array([[changes_json]], object), columns=_OUTPUT_COLUMNS, dtype=object
        )


def version_changes(ledger: DataFrame) -> DataFrame:
    """Emit new latest versions with ``sign`` 1 and retract superseded ones with ``sign`` -1."""
    updated_micros = F.coalesce(F.unix_micros("updatedt"), F.lit(_MISSING_TIMESTAMP))
    versions = ledger.where(HAS_PERMIT_NUMBER).withColumns(
        {"changed": updated_micros, "closed": permit_is_closed()}
    )
    json_options = {"mode": "FAILFAST"}
    return (
        versions.select(_VERSION_FIELDS)
        .mapInArrow(_preaggregate_by_series, "series string, versions string")
        .groupBy("series")
        .applyInPandasWithState(
            _emit_version_changes,
            "changes string",
            "versions string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            F.from_json("changes", _CHANGE_ARRAYS_SCHEMA, json_options).alias("lists")
        )
        .select("lists.*")
        .select(F.inline(F.arrays_zip(*_CHANGE_FIELDS)))
        .withColumn(
            "updatedt",
            F.timestamp_micros(F.nullif("changed", F.lit(_MISSING_TIMESTAMP))),
        )
        .drop("changed")
    )
