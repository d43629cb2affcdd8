"""Shuffle many small records as a few compressed rows.

Some operators emit a record for every word or byte of the corpus. One Spark row per record would be
many times larger than the text, so each task batches its records for a destination partition into a
single row, a *message* of compressed integer columns. Spark shuffles, groups and stores messages.

A larger corpus has more partitions and therefore smaller messages. To keep the per-message overhead
low, records are encoded for all destinations at once and decoded from all senders at once.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from palate.llm.batches import run_starts
from palate.operators.sizing import shuffle_partitions
from palate.sources.scratch import session_setting
from palate.sources.workspace import checkpoint

MESSAGE_SCHEMA = "part int, kind string, content binary, sender int"

_WORD_DTYPE = np.dtype("<u8")

# Chunk header: a magic number that ``pack`` never writes, the record count and the layout length.
_CHUNK_MAGIC = b"\xff" * 4
_CHUNK_HEADER_FORMAT = "<4sIH"
_COMPRESSION_SAMPLE_BYTES = 2048


class Message(NamedTuple):
    """Packed columns tagged with a ``kind`` and addressed to partition ``part`` of the next step."""

    part: int
    kind: str
    content: bytes


def _to_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split values into byte planes, least significant first, omitting all-zero high planes."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    values = values.astype(np.min_scalar_type((1 << 8 * width) - 1), copy=False)
    return [
        (values >> 8 * byte if byte else values).astype(np.uint8)
        for byte in range(width)
    ]


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Invert ``_to_byte_planes``, working in the narrowest dtype before widening to 64 bits."""
    if not len(planes):
        return np.zeros(planes.shape[1], _WORD_DTYPE)
    values = planes[-1].astype(np.min_scalar_type((1 << 8 * len(planes)) - 1))
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values.astype(_WORD_DTYPE, copy=False)


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns, which may differ in length.

    Sorted columns are delta-encoded and all columns are split into byte planes, which lets a
    general-purpose compressor get close to their entropy.
    """
    codec = pa.Codec("zstd", 1)
    header = []
    planes = []
    for column in columns:
        values, first_value = column.astype(_WORD_DTYPE), 0
        is_sorted = len(values) > 0 and bool((values[1:] >= values[:-1]).all())
        if is_sorted:
            values[1:] -= values[:-1]
            first_value, values[0] = int(values[0]), 0
        column_planes = [
            codec.compress(plane, asbytes=True) for plane in _to_byte_planes(values)
        ]
        header += [
            len(values),
            is_sorted,
            first_value,
            len(column_planes),
            *map(len, column_planes),
        ]
        planes += column_planes
    return b"".join([np.array([len(header), *header], _WORD_DTYPE).tobytes(), *planes])


def unpack(content: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack`` into columns of signed 64-bit integers."""
    codec, columns = pa.Codec("zstd"), []
    num_fields = int.from_bytes(content[:8], "little")
    header = iter(np.frombuffer(content, _WORD_DTYPE, num_fields, 8).tolist())
    remaining = memoryview(content)[8 + 8 * num_fields :]
    for length in header:
        is_sorted = next(header)
        first_value = next(header)
        width = next(header)
        planes = np.empty((width, length), np.uint8)
        for plane in planes:
            size = next(header)
            plane[:] = np.frombuffer(
                codec.decompress(remaining[:size], length), np.uint8
            )
            remaining = remaining[size:]
        values = _from_byte_planes(planes)
        if is_sorted:
            values[0] = first_value
            values = values.cumsum()
        columns.append(values.view(np.int64))
    return columns


def _delta_encode_if_sorted(values: np.ndarray, starts: np.ndarray) -> bool:
    """Delta-encode each chunk in place if all chunks are sorted, and return whether they were."""
    is_ordered = values[1:] >= values[:-1]
    is_ordered[starts[1:] - 1] = True
    if not is_ordered.all():
        return False
    first_values = values[starts]
    values[1:] -= values[:-1]
    values[starts] = first_values
    return True


def pack_chunks(sizes: np.ndarray, columns: Iterable[np.ndarray]) -> Iterator[bytes]:
    """Split records into chunks of the given ``sizes`` and compress each independently.

    Columns are delta-encoded and split into byte planes as in ``pack``, but once for all chunks.
    Within each chunk, the planes whose sample compresses well are compressed together, and the
    rest are stored raw.
    """
    codec = pa.Codec("zstd", 1)
    ends = np.cumsum(sizes)
    delta_flags = []
    compressible = {}
    incompressible = {}
    for column_index, column in enumerate(columns):
        values = column.astype(_WORD_DTYPE)
        delta_flags.append(_delta_encode_if_sorted(values, (ends - sizes)[sizes > 0]))
        for plane_id, plane in enumerate(_to_byte_planes(values), 8 * column_index):
            sample = plane[len(plane) // 2 :][:_COMPRESSION_SAMPLE_BYTES]
            (
                compressible
                if len(codec.compress(sample)) < 0.85 * len(sample)
                else incompressible
            )[plane_id] = plane
    layout = bytes(
        [
            len(delta_flags),
            len(incompressible),
            *delta_flags,
            *incompressible,
            *compressible,
        ]
    )
    raw_planes, planes_to_compress = (
        np.array(list(planes.values()), np.uint8).reshape(len(planes), sizes.sum())
        for planes in (incompressible, compressible)
    )
    for start, end in pairwise([0, *ends.tolist()]):
        header = struct.pack(
            _CHUNK_HEADER_FORMAT, _CHUNK_MAGIC, end - start, len(layout)
        )
        # ``ravel`` copies whole rows, whereas ``tobytes`` on a slice would copy byte by byte.
        compressed = codec.compress(
            planes_to_compress[:, start:end].ravel(), asbytes=True
        )
        yield b"".join([header, layout, raw_planes[:, start:end].ravel(), compressed])


def unpack_chunks(chunks: Sequence[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode chunks from any senders and return their sizes and concatenated int64 columns."""
    codec = pa.Codec("zstd")
    header_size = struct.calcsize(_CHUNK_HEADER_FORMAT)
    _, sizes, layout_lengths = zip(
        *(struct.unpack_from(_CHUNK_HEADER_FORMAT, chunk) for chunk in chunks)
    )
    layouts = [
        chunk[header_size : header_size + length]
        for chunk, length in zip(chunks, layout_lengths)
    ]
    num_columns = layouts[0][0]
    distinct_layouts = set(layouts)
    plane_ids = sorted(
        {
            plane_id
            for layout in distinct_layouts
            for plane_id in layout[2 + num_columns :]
        }
    )
    rows_by_layout = {
        layout: np.searchsorted(plane_ids, list(layout[2 + num_columns :]))
        for layout in distinct_layouts
    }

    planes = np.zeros((len(plane_ids), sum(sizes)), np.uint8)
    end = 0
    for chunk, layout, size in zip(chunks, layouts, sizes):
        plane_rows = rows_by_layout[layout]
        raw_start = header_size + len(layout)
        end = end + size
        raw_end = raw_start + layout[1] * size
        decompressed = codec.decompress(
            chunk[raw_end:], (len(plane_rows) - layout[1]) * size, asbytes=True
        )
        plane_bytes = np.frombuffer(chunk[raw_start:raw_end] + decompressed, np.uint8)
        planes[plane_rows, end - size : end] = plane_bytes.reshape(
            len(plane_rows), size
        )

    sizes = np.array(sizes)
    column_bounds = np.searchsorted(plane_ids, 8 * np.arange(num_columns + 1))
    columns = [
        _from_byte_planes(planes[start:stop]) for start, stop in pairwise(column_bounds)
    ]
    delta_flags = np.frombuffer(
        b"".join(layout[2 : 2 + num_columns] for layout in layouts), bool
    )
    for values, is_delta_encoded in zip(
        columns, delta_flags.reshape(len(sizes), num_columns).T
    ):
        if end and is_delta_encoded.all():
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            values[starts[1:]] -= np.add.reduceat(values, starts)[:-1]
            values[:] = values.cumsum()
        elif is_delta_encoded.any():
            prefix_sums = np.append(np.uint64(0), values).cumsum()
            base_sums = np.repeat(prefix_sums[np.cumsum(sizes) - sizes], sizes)
            np.subtract(
                prefix_sums[1:],
                base_sums,
                out=values,
                where=np.repeat(is_delta_encoded, sizes),
            )
    return sizes, [values.view(np.int64) for values in columns]


def _sort_by_partition(
    partition_ids: np.ndarray,
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the distinct partition ids, the stable sort order and the partition bounds in it."""
    downcast_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    order = np.argsort(downcast_ids, kind="stable")
    starts = run_starts(downcast_ids[order])
    return downcast_ids[order[starts]].tolist(), order, np.append(starts, len(order))


def group_by_partition(partition_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct partition id with its record indices, both in ascending order."""
    distinct_ids, order, bounds = _sort_by_partition(partition_ids)
    for partition_id, (start, end) in zip(distinct_ids, pairwise(bounds)):
        yield partition_id, order[start:end]


def partition_records(
    partition_ids: np.ndarray, kind: str, *columns: np.ndarray
) -> Iterator[Message]:
    """Pack records into one message per destination partition, preserving their order."""
    distinct_ids, order, bounds = _sort_by_partition(partition_ids)
    chunks = pack_chunks(np.diff(bounds), (column[order] for column in columns))
    for partition_id, chunk in zip(distinct_ids, chunks):
        yield Message(partition_id, kind, chunk)


def to_record_batch(messages: Iterable[Message], sender: int = 0) -> pa.RecordBatch:
    """Convert messages to an Arrow record batch matching ``MESSAGE_SCHEMA``."""
    partition_ids, kinds, contents = tuple(zip(*messages)) or ((), (), ())
    return pa.record_batch(
        {
            "part": pa.array(partition_ids, pa.int32()),
            "kind": pa.array(kinds, pa.string()),
            "content": pa.array(contents, pa.binary()),
            "sender": pa.array([sender] * len(partition_ids), pa.int32()),
        }
    )


class Inbox:
    """The messages received by one partition, grouped by kind and ordered by sender."""

    def __init__(self, table: pa.Table) -> None:
        self.part: int = table["part"][0].as_py()
        self._contents: dict[str, list[bytes]] = defaultdict(list)
        self._senders: dict[str, list[int]] = defaultdict(list)
        self._sizes: dict[str, np.ndarray] = {}
        fields = (
            table[name].to_numpy().tolist() for name in ("sender", "kind", "content")
        )
        for sender, kind, content in sorted(zip(*fields), key=lambda row: row[0]):
            self._contents[kind].append(content)
            self._senders[kind].append(sender)
        # Arrow's pool retains memory from earlier text batches, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()

    def __contains__(self, kind: str) -> bool:
        return bool(self._contents[kind])

    def columns(self, kind: str) -> list[np.ndarray]:
        """Decode all messages of the given ``kind`` and return their concatenated columns."""
        contents = self._contents[kind]
        if contents[0].startswith(_CHUNK_MAGIC):
            self._sizes[kind], columns = unpack_chunks(contents)
            return columns
        column_arrays = list(zip(*map(unpack, contents)))
        self._sizes[kind] = np.array([len(array) for array in column_arrays[0]])
        if len(contents) == 1:
            return [column for (column,) in column_arrays]
        return [np.concatenate(column_arrays.pop(0)) for _ in range(len(column_arrays))]

    def senders(self, kind: str) -> np.ndarray:
        """Return the sender of each record returned by ``columns(kind)``."""
        return np.repeat(self._senders[kind], self._sizes[kind])

    def forward(self, kind: str) -> Iterator[Message]:
        """Forward messages of ``kind`` to the same partition of the next step without decoding."""
        return (Message(self.part, kind, content) for content in self._contents[kind])

    def answer(
        self, request_kind: str, kind: str, values: np.ndarray
    ) -> Iterator[Message]:
        """Reply to the senders of ``columns(request_kind)`` with one value per record."""
        chunks = pack_chunks(self._sizes[request_kind], [values])
        for sender, chunk in zip(self._senders[request_kind], chunks):
            yield Message(sender, kind, chunk)


def _shuffle_messages(
    messages_df: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    return messages_df.repartitionById(
        num_tasks or shuffle_partitions(messages_df.sparkSession), "part"
    )


def shuffle_to_rows(
    messages_df: DataFrame,
    handler: Callable[[Inbox], pa.Table],
    schema: str,
    num_tasks: int | None = None,
) -> DataFrame:
    """Shuffle messages by partition and apply ``handler`` to each inbox to produce rows.

    Partitions are spread over ``num_tasks`` tasks, by default the session's shuffle partition count.
    """
    grouped = _shuffle_messages(messages_df, num_tasks).groupBy("part")
    return grouped.applyInArrow(lambda table: handler(Inbox(table)), schema)


def shuffle_to_messages(
    messages_df: DataFrame,
    handler: Callable[[Inbox], Iterable[Message]],
    num_tasks: int | None = None,
) -> DataFrame:
    """Shuffle messages by partition and apply ``handler`` to each inbox to produce new messages."""
    return shuffle_to_rows(
        messages_df,
        lambda inbox: pa.table(to_record_batch(handler(inbox), inbox.part)),
        MESSAGE_SCHEMA,
        num_tasks,
    )


def shuffle_and_checkpoint(messages_df: DataFrame) -> DataFrame:
    """Shuffle messages by partition and checkpoint them for reuse without another shuffle."""
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with session_setting(
        messages_df.sparkSession, "spark.sql.adaptive.enabled", "false"
    ):
        return checkpoint(_shuffle_messages(messages_df).sortWithinPartitions("part"))


def cogroup_with_checkpoint(
    checkpointed_df: DataFrame,
    incoming_df: DataFrame | None,
    handler: Callable[[Inbox], Iterable[Message]],
) -> DataFrame:
    """Process both inputs as in ``shuffle_to_messages``, but shuffle only ``incoming_df``."""

    def process_partition(*tables: pa.Table) -> pa.Table:
        inbox = Inbox(pa.concat_tables(tables, promote_options="default"))
        return pa.table(to_record_batch(handler(inbox), inbox.part))

    if incoming_df is None:
        return checkpointed_df.groupBy("part").applyInArrow(
            lambda table: process_partition(table), MESSAGE_SCHEMA
        )
    cogrouped = checkpointed_df.groupBy("part").cogroup(
        _shuffle_messages(incoming_df).groupBy("part")
    )
    return cogrouped.applyInArrow(
        lambda left, right: process_partition(left, right), MESSAGE_SCHEMA
    )
