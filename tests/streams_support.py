"""Helpers that split a feed into many files so streams see several micro-batches."""

import os
import tempfile

import pyarrow.parquet as pq


def split_feed(path: str, name: str, parts: int, newest_first: bool = False) -> str:
    """Copy ``<path>/<name>.parquet`` into ``parts`` files in row order; file times rise, or fall if ``newest_first``."""
    table = pq.read_table(os.path.join(path, f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix=f"slotwise-{name}-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        chunk = table.slice(i * step, step)
        f = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk, f)
        when = 1_700_000_000 + (-i if newest_first else i)
        os.utime(f, (when, when))
    return folder
