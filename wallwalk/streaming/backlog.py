"""External sort of a run's records that spills to disk to bound memory use.

Spark cannot sort a stream, so a micro-batch delivers a run's records unordered, and there may be millions of them.
"""

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_MAX_STEPS_IN_MEMORY = 5
_SAMPLES_PER_STEP = 100


@dataclass
class _SpilledChunk:
    """A sorted chunk of records in the spill file, with a sparse index of evenly sampled timestamps."""

    offset: int
    length: int
    samples: np.ndarray
    taken: int = 0


class SpillableRecordBuffer:
    """Buffers the records that a run's tracker has not processed yet.

    A few times ``step`` records are held in memory. Beyond that, they spill to an anonymous temporary file in the
    executor's local directory, which is deleted on ``close``.
    """

    def __init__(self, pending: np.ndarray, step: int) -> None:
        self._layout = pending.dtype
        self._step = step
        self._every = max(1, step // _SAMPLES_PER_STEP)
        self._held = [pending]
        self._pieces: list[_SpilledChunk] = []
        self._file: BinaryIO | None = None

    def add(self, records: np.ndarray) -> None:
        self._held.append(records)
        if sum(map(len, self._held)) >= _MAX_STEPS_IN_MEMORY * self._step:
            self._put_away()

    def release(self, cutoff_us: int) -> Iterator[np.ndarray]:
        """Yield the records with an event time before the cutoff, sorted and in chunks of about ``step``.

        Records with the same timestamp are never split across chunks.
        """
        pending = [np.empty(0, self._layout)]
        for records in self._from_file() if self._pieces else self._from_memory():
            is_ready = records["made_us"] < cutoff_us
            if not is_ready.all():
                pending.append(records.compress(~is_ready))
            if is_ready.any():
                yield _sort_and_deduplicate(records.compress(is_ready))
        self._held, self._pieces = pending, []

    def held(self) -> np.ndarray:
        """Return the in-memory records. After ``release``, these are all the records still pending."""
        return np.concatenate(self._held)

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _from_memory(self) -> list[np.ndarray]:
        records = self.held()
        if len(records) <= self._step:
            return [records]
        records = _sort_and_deduplicate(records)
        return np.split(
            records,
            records["t_us"].searchsorted(records["t_us"][self._step :: self._step]),
        )

    def _from_file(self) -> Iterator[np.ndarray]:
        self._put_away()
        samples = np.sort(np.concatenate([chunk.samples for chunk in self._pieces]))
        for until_us in (
            *samples[:: self._step // self._every],
            np.iinfo(np.int64).max,
        ):
            yield np.frombuffer(
                b"".join(self._take(chunk, until_us) for chunk in self._pieces),
                self._layout,
            )

    def _put_away(self) -> None:
        records, self._held = self.held(), [np.empty(0, self._layout)]
        if len(records):
            records = _sort_and_deduplicate(records)
            spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
            self._file = self._file or tempfile.TemporaryFile(dir=spill_dir or None)
            samples = records["t_us"][:: self._every].copy()
            self._pieces.append(
                _SpilledChunk(self._file.seek(0, os.SEEK_END), len(records), samples)
            )
            self._file.write(records.tobytes())

    def _take(self, chunk: _SpilledChunk, until_us: int) -> bytes:
        """Read the chunk's next records, up to and including ``until_us``."""
        max_records = (
            min(
                chunk.length,
                chunk.samples.searchsorted(until_us, side="right") * self._every,
            )
            - chunk.taken
        )
        if not max_records:
            return b""
        record_size = self._layout.itemsize
        self._file.seek(chunk.offset + chunk.taken * record_size)
        data = self._file.read(max_records * record_size)
        count = np.frombuffer(data, self._layout)["t_us"].searchsorted(
            until_us, side="right"
        )
        chunk.taken += count
        return data[: count * record_size]


def _sort_and_deduplicate(records: np.ndarray) -> np.ndarray:
    """Sort the records by ``(t_us, seq)`` and drop duplicates."""
    records = records.take(np.lexsort((records["seq"], records["t_us"])))
    return records.compress(np.append(True, records["seq"][1:] != records["seq"][:-1]))
