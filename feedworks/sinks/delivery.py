"""Batched, retried, idempotent delivery of rows to an external receiver.

A row's batch follows from a hash of the row, so a re-run forms the same batches however the
rows are partitioned; each batch carries an id derived from its content, so a receiver that stores by
batch id holds every row exactly once however often a batch is re-sent.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Column that holds a row's group while it is delivered.
GROUP = "_delivery_group"


def _plain(value):
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def batch_id(rows: list[dict]) -> str:
    """An id derived from the batch content, equal for every re-send of the same rows."""
    text = json.dumps(rows, ensure_ascii=False, sort_keys=True, default=_plain)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


class FolderReceiver:
    """A receiver that stores each batch as one JSON-lines file named by its batch id.

    Works on any filesystem pyarrow can open (local, HDFS, object stores); a file is written
    under a temporary name and moved into place, so readers never see half a batch.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch_key: str, rows: list[dict]) -> int:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(self.root)
        filesystem.create_dir(base, recursive=True)
        final = f"{base}/{batch_key}.json"
        temp = f"{base}/.{batch_key}-{uuid.uuid4().hex}.tmp"  # attempts of one task may overlap
        body = "".join(json.dumps({k: _plain(v) for k, v in r.items()}, ensure_ascii=False) + "\n"
                       for r in rows)
        with filesystem.open_output_stream(temp) as out:
            out.write(body.encode("utf-8"))
        filesystem.move(temp, final)
        return 200


def send_with_retries(send: Callable[[str, list[dict]], int], batch_key: str, rows: list[dict],
                      max_tries: int, wait_seconds: float) -> None:
    """Send one batch; an exception or a status outside 2xx is retried, then the task fails."""
    problem = None
    for attempt in range(max_tries):
        try:
            status = send(batch_key, rows)
            if status is None or 200 <= int(status) < 300:
                return
            problem = f"status {status}"
        except Exception as exc:  # any failure of the receiver counts as a failed try
            problem = repr(exc)
        if attempt + 1 < max_tries:
            time.sleep(wait_seconds)
    raise RuntimeError(f"batch {batch_key} failed {max_tries} times: {problem}")


def deliver_rows(df: DataFrame, send: Callable[[str, list[dict]], int], batch_size: int = 500,
                 max_tries: int = 5, wait_seconds: float = 5.0) -> None:
    """Send every row of ``df`` in batches from the executors (``foreachPartition``)."""
    groups = df.count() // batch_size + 1
    ordered = df.withColumn(GROUP, F.pmod(F.xxhash64(*df.columns), F.lit(groups))).repartition(GROUP).sortWithinPartitions(GROUP, *df.columns)

    def send_partition(rows: Iterable) -> None:
        batch: list[dict] = []
        group = None
        for row in rows:
            values = row.asDict()
            own = values.pop(GROUP)
            if batch and (own != group or len(batch) == batch_size):
                send_with_retries(send, batch_id(batch), batch, max_tries, wait_seconds)
                batch = []
            group = own
            batch.append(values)
        if batch:
            send_with_retries(send, batch_id(batch), batch, max_tries, wait_seconds)

    ordered.foreachPartition(send_partition)
