"""Sorted long-to-long tables in the shared folder, memory-mapped by the tasks that look keys up."""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.llm.common import new_shared_folder, written

FILE_KEYS = 8_000_000


def save_array(folder: str, name: str, values: np.ndarray) -> str:
    """Write an array below a folder URI; a new file each time, so a task that runs again harms nothing."""
    fs, base = pa.fs.FileSystem.from_uri(folder)
    path = f"{name}-{uuid.uuid4().hex}"
    with fs.open_output_stream(f"{base}/{path}", compression=None) as out:
        out.write(np.ascontiguousarray(values).data)
    return f"{folder}/{path}"


@lru_cache(maxsize=4096)
def load_array(uri: str, dtype: str) -> np.ndarray:
    """Map an array into memory; from stores that cannot be mapped it is read."""
    fs, path = pa.fs.FileSystem.from_uri(uri)
    if isinstance(fs, pa.fs.LocalFileSystem):
        with pa.memory_map(path) as mapped:
            return np.frombuffer(mapped.read_buffer(), dtype)
    with fs.open_input_file(path) as stored:
        return np.frombuffer(stored.read(), dtype)


class SharedIndex:
    """Look up of many keys at once. The driver holds only the list of files."""

    def __init__(self, files: list[tuple[int, str, str, int]]):
        self.files = sorted(files)
        self.before = np.cumsum([0, *(f[3] for f in self.files)])

    @classmethod
    def write(cls, table: DataFrame, job: str) -> SharedIndex:
        """From unique ``key`` (long) and ``value`` (long)."""
        folder = new_shared_folder(table.sparkSession, job)
        table = written(table.select("key", "value"), job)

        def convert(batches):
            parts = [(b.column("key").to_numpy(), b.column("value").to_numpy()) for b in batches if b.num_rows]
            if parts:
                keys, values = (np.concatenate(x) for x in zip(*parts))
                row = {"first": [int(keys[0])], "keys": [save_array(folder, "keys", keys)], "values": [save_array(folder, "values", values)], "n": [len(keys)]}
                yield pa.RecordBatch.from_pydict(row)

        files = table.count() // FILE_KEYS + 1
        ordered = table.repartitionByRange(files, F.col("key")).sortWithinPartitions("key")
        return cls([tuple(r) for r in ordered.mapInArrow(convert, "first long, keys string, values string, n long").collect()])

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's rank among all keys (-1 if missing) and its value (0 if missing)."""
        rank, found = np.full(len(keys), -1, "int64"), np.zeros(len(keys), "int64")
        if not self.files or not len(keys):
            return rank, found
        file = np.searchsorted(np.array([f[0] for f in self.files]), keys, side="right") - 1
        for number in np.unique(file[file >= 0]):
            _, key_file, value_file, _ = self.files[number]
            there, values = load_array(key_file, "<i8"), load_array(value_file, "<i8")
            at = np.flatnonzero(file == number)
            place = np.minimum(np.searchsorted(there, keys[at]), len(there) - 1)
            hit = there[place] == keys[at]
            rank[at[hit]] = self.before[number] + place[hit]
            found[at[hit]] = values[place[hit]]
        return rank, found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or 0."""
        return self.locate(keys)[1]

    def value_at(self, ranks: np.ndarray) -> np.ndarray:
        """The values of the keys with these ranks."""
        found = np.empty(len(ranks), "int64")
        file = np.searchsorted(self.before, ranks, side="right") - 1
        for number in np.unique(file):
            at = file == number
            found[at] = load_array(self.files[number][2], "<i8")[ranks[at] - self.before[number]]
        return found
