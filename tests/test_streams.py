"""Streaming jobs over several micro-batches and restarts give the batch result."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from marketbars.plans import queries, sql
from marketbars.schemas import CURRENT_BARS
from marketbars.sources import files, tables
from marketbars.streaming import sources


@pytest.fixture(scope="module")
def folder(data_root):
    """The tables with nulls and repeats when present, else the sf0.01 tables."""
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.01")


def split(table_path, target, parts, reverse=False):
    """Write a table as `parts` Parquet files; returns their paths in arrival order."""
    data = pq.read_table(table_path)
    step = -(-data.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(target, f"part-{k:03d}.parquet")
        paths.append(path)
    os.makedirs(target + "-all", exist_ok=True)
    for k, path in enumerate(paths):
        pq.write_table(data.slice(k * step, step), os.path.join(target + "-all", os.path.basename(path)))
    return list(reversed(paths)) if reverse else paths


def land(paths, upto, target):
    os.makedirs(target, exist_ok=True)
    for path in paths[:upto]:
        if not os.path.exists(path):
            shutil.copy(os.path.join(target + "-all", os.path.basename(path)), path)


LANDED = {
    # Made-up deliveries: two files of one symbol with overlapping days, and a CR LF file.
    "inbox/2024-01-02/AAA.csv": "Date,Open,High,Low,Close,AdjClose,Volume\n2024-01-02,1,1,1,1,1.5,10\n",
    "inbox/2024-01-03/AAA.csv": "Date,Open,High,Low,Close,AdjClose,Volume\n2024-01-02,1,1,1,1,1.5,10\n2024-01-03,1,1,1,1,2.5,10\n",
    "inbox/2024-01-03/^KVX.csv": "date,open,high,low,close,adjclose,volume\r\n2024-01-03,1,1,1,1,3.5,10\r\n",
}


def made_up_feed(seed, n=400):
    """Random feed rows, made up for the test: ties on received_at, redeliveries, nulls, late days."""
    import datetime as dt
    import random

    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 14, 0, tzinfo=dt.timezone.utc)
    rows = []
    for uid in range(1, n + 1):
        day = rng.choice(["2026-03-02", "2026-03-03", "2025-12-31", "2026-02-30"])
        received = base + dt.timedelta(minutes=rng.randint(0, 30) * 60 * 24 // 30)
        price = None if rng.random() < 0.1 else float(rng.randint(100, 2000)) / 8
        volume = rng.choice([None, 5, 2**31 + 7, 1000])
        rows.append((uid, rng.choice(["QVZ", "^KVX", "0700", "A.B"]), day, price, price, price, price, price,
                     volume, received))
    rows += [rows[rng.randrange(len(rows))] for _ in range(n // 5)]
    rng.shuffle(rows)
    return rows


def test_stream_paths_accept_folders_and_files():
    assert sources.stream_path("/data/feed/") == "/data/{feed}"
    assert sources.stream_path("/data/bar_updates.parquet") == "/data/{bar_updates.parquet}"
    assert sources.stream_path("s3a://bucket/feed") == "s3a://bucket/{feed}"
    assert sources.stream_path("s3a://bucket") == "s3a://bucket"
    assert sources.stream_path("/data/day=*") == "/data/day=*"
