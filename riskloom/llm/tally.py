"""Find word windows shared across documents, with their document frequency and first occurrence.

A corpus has about as many windows as words, and most are unique. One Spark row per window would shuffle
many times the corpus size, so windows are batched into compressed packets at about ten bytes per entry:

1. Each block of documents pre-aggregates its windows and sends one request per distinct window to the
   group that owns its hash. Even a very frequent window therefore costs only one request per block.
2. Each group sums the counts in its requests and responds to those for shared windows.
3. In the block's home group, the responses are joined back to the block's remaining occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import arrow_batch_limit, stage
from riskloom.llm.memory import release_unused_memory, releasing_memory
from riskloom.llm.words import (
    TokenizedTexts,
    sizes_to_bounds,
    mix64,
    run_bounds,
    slice_batches,
)

# Target amount of text per block and per group, about a million words.
BLOCK_BYTES = 6 << 20
# Above this many groups, packets are routed through multiple shuffle hops to avoid tiny packets.
FAN_OUT = 8192

Columns = dict[str, np.ndarray]

_QUESTION = {
    "to": "i4",
    "home": "i4",
    "hash": "i8",
    "doc_id": "i8",
    "position": "i4",
    "n_documents": "i4",
}
_RESPONSE_FIELDS = {**_QUESTION, "first_id": "i8", "first_position": "i4"}
_PACKET_SCHEMA = "address int, entries long, payload binary"
# Sentinels for n_documents: a window's repeat occurrence within a block, and a document's window count entry.
_FURTHER, _SIZE = 0, -1
# Encode and decode packets in chunks of about this many entries to limit temporary memory.
_ENTRIES_PER_CHUNK = 1 << 16


def map_shared_windows(
    texts: DataFrame,
    size: int,
    map_fn: Callable[[Columns, Columns], pa.Table],
    schema: str,
    as_sets: bool = False,
) -> DataFrame:
    """Apply ``map_fn(documents, shared)`` to each home group of complete documents and ``stage`` the result.

    ``documents`` contains ``doc_id`` and ``n_windows``, sorted by id. ``shared`` contains their windows
    that occur in two or more documents: ``hash``, ``doc_id``, ``position``, the corpus-wide document
    frequency ``n_documents``, and the first occurrence in the corpus as ``first_id`` and ``first_position``.

    With ``as_sets``, each document is treated as a set of shingles: A-Z are lowercased, windows are
    deduplicated and have no position, and a text shorter than ``size`` words forms a single window.
    """
    (text_bytes,) = texts.select(F.sum(F.octet_length("text") + 1)).first()
    n_groups = math.ceil((text_bytes or 1) / BLOCK_BYTES)
    spans = [1]
    while spans[0] * FAN_OUT < n_groups:
        spans.insert(0, spans[0] * FAN_OUT)

    @releasing_memory
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, BLOCK_BYTES):
            yield from _pack(
                _questions(block, size, as_sets, n_groups), _QUESTION, spans[0]
            ).to_batches()

    def handle_requests(packets: pa.Table) -> pa.Table:
        return _pack(
            _build_responses(_unpack(packets, _QUESTION)), _RESPONSE_FIELDS, spans[0]
        )

    def handle_responses(packets: pa.Table) -> pa.Table:
        result = map_fn(*_split_responses(_unpack(packets, _RESPONSE_FIELDS)))
        release_unused_memory()
        return result

    # Sort so a retried task builds identical blocks, since other tasks may already have read their packets.
    requests = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_requests, _PACKET_SCHEMA
    )
    responses = (
        _route_packets(requests, _QUESTION, spans)
        .groupBy("address")
        .applyInArrow(handle_requests, _PACKET_SCHEMA)
    )
    with arrow_batch_limit(texts.sparkSession, BLOCK_BYTES):
        return stage(
            _route_packets(responses, _RESPONSE_FIELDS, spans)
            .groupBy("address")
            .applyInArrow(handle_responses, schema)
        )


def take(columns: Columns, selector: np.ndarray) -> Columns:
    """Select rows from every column by boolean mask or index array."""
    return {name: values[selector] for name, values in columns.items()}


def _find_duplicate_hashes(
    hashes: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicated hashes, sorted by hash and rank, and each hash's offsets into them."""
    order = np.argsort(hashes)
    lengths = np.diff(run_bounds(hashes[order]))
    order = order[np.repeat(lengths > 1, lengths)]
    order = order[np.lexsort((rank[order], hashes[order]))]
    return order, run_bounds(hashes[order])


def _hash_windows(block: pa.RecordBatch, size: int, as_sets: bool) -> list[np.ndarray]:
    """Run ``TokenizedTexts.windows`` on a block in slices, since hashing uses far more memory than the text."""
    results, row_offset = [], 0
    for chunk in slice_batches([block]):
        hashes, doc_idx, position = TokenizedTexts(
            pc.ascii_lower(chunk["text"]) if as_sets else chunk["text"]
        ).windows(size, as_sets)
        results.append(
            (hashes, (row_offset + doc_idx).astype(np.int32), position.astype(np.int32))
        )
        row_offset += len(chunk)
    return [np.concatenate(arrays) for arrays in zip(*results)]


def _questions(
    block: pa.RecordBatch, size: int, as_sets: bool, n_groups: int
) -> Columns:
    doc_ids = block["doc_id"].to_numpy()
    hashes, doc_idx, position = _hash_windows(block, size, as_sets)
    duplicate_idx, bounds = _find_duplicate_hashes(hashes, np.arange(len(hashes)))
    first_in_doc = run_bounds(hashes[duplicate_idx], doc_idx[duplicate_idx])
    counts = np.ones(len(hashes), np.int32)
    counts[duplicate_idx] = _FURTHER
    counts[duplicate_idx[bounds[:-1]]] = np.diff(np.searchsorted(first_in_doc, bounds))
    if as_sets:
        repeats_in_doc = np.delete(duplicate_idx, first_in_doc[:-1])
        hashes, doc_idx, counts = (
            np.delete(values, repeats_in_doc) for values in (hashes, doc_idx, counts)
        )
        position = np.zeros_like(counts)

    # Blocks with the same home group are loaded together, so use every address reachable without an extra hop.
    home_group = int(mix64(doc_ids[:1].view(np.uint64))[0]) % max(n_groups, FAN_OUT)
    hashes = np.append(hashes, np.zeros(len(doc_ids), np.int64))
    counts = np.append(counts, np.full(len(doc_ids), _SIZE, np.int32))
    return {
        "to": (np.where(counts > 0, hashes, home_group) % n_groups).astype(np.int32),
        "home": np.full(len(hashes), home_group, np.int32),
        "hash": hashes,
        "doc_id": np.append(doc_ids[doc_idx], doc_ids),
        "position": np.append(
            position, np.bincount(doc_idx, minlength=len(doc_ids))
        ).astype(np.int32),
        "n_documents": counts,
    }


def _build_responses(entries: Columns) -> Columns:
    counts = entries["n_documents"]
    request_idx = np.flatnonzero(counts > 0)
    duplicate_idx, bounds = _find_duplicate_hashes(
        entries["hash"][request_idx], entries["doc_id"][request_idx]
    )
    duplicate_idx = request_idx[duplicate_idx]
    lengths = np.diff(bounds)
    totals = np.diff(sizes_to_bounds(counts[duplicate_idx])[bounds])
    counts[duplicate_idx] = np.repeat(
        np.minimum(totals, np.iinfo(np.int32).max), lengths
    )
    first_idx = np.arange(len(counts))
    first_idx[duplicate_idx] = np.repeat(duplicate_idx[bounds[:-1]], lengths)
    responses = take(entries, counts != 1)
    first_idx = first_idx[counts != 1]
    return responses | {
        "to": responses["home"],
        "first_id": entries["doc_id"][first_idx],
        "first_position": entries["position"][first_idx],
    }


def _split_responses(entries: Columns) -> tuple[Columns, Columns]:
    sizes = take(entries, entries["n_documents"] == _SIZE)
    documents = take(
        {"doc_id": sizes["doc_id"], "n_windows": sizes["position"]},
        np.argsort(sizes["doc_id"]),
    )
    responses = take(entries, entries["n_documents"] > 1)
    response_idx = (
        pc.index_in(entries["hash"], pa.array(responses["hash"]))
        .fill_null(-1)
        .to_numpy()
    )
    is_shared = (response_idx >= 0) & (entries["n_documents"] != _SIZE)
    shared = {name: entries[name][is_shared] for name in ("hash", "doc_id", "position")}
    shared |= {
        name: responses[name][response_idx[is_shared]]
        for name in ("n_documents", "first_id", "first_position")
    }
    return documents, shared


def _route_packets(
    packets: DataFrame, fields: dict[str, str], spans: list[int]
) -> DataFrame:
    """Shuffle and repack packets addressed to ranges of groups until each targets a single group."""
    for span, next_span in zip(spans, spans[1:]):
        packets = _shuffle_hop(packets, fields, span, next_span)
    return packets


def _shuffle_hop(
    packets: DataFrame, fields: dict[str, str], span: int, next_span: int
) -> DataFrame:
    """Repack packets for the next hop. Each address covers ``span`` groups, so it is salted ``span`` ways."""

    def repack(bucket: pa.Table) -> pa.Table:
        return _pack(_unpack(bucket, fields), fields, next_span)

    salted = packets.withColumn("lane", F.pmod(F.xxhash64("payload"), F.lit(span)))
    return salted.groupBy("address", "lane").applyInArrow(repack, _PACKET_SCHEMA)


def _pack(entries: Columns, fields: dict[str, str], span: int) -> pa.Table:
    """Serialize entries into one delta-encoded, byte-shuffled, compressed packet per range of ``span`` groups."""
    address = entries["to"] // span
    order = np.argsort((address % FAN_OUT).astype(np.uint16), kind="stable")
    bounds = run_bounds(address[order])
    payloads = []
    for _, offsets in _iter_packet_chunks(bounds):
        payloads += _encode(
            take(entries, order[offsets[0] : offsets[-1]]), fields, offsets - offsets[0]
        )
    return pa.table(
        {
            "address": address[order[bounds[:-1]]],
            "entries": np.diff(bounds),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _unpack(packets: pa.Table, fields: dict[str, str]) -> Columns:
    # Packets arrive in arbitrary order, so sort them to keep task retries deterministic.
    order = pc.sort_indices(packets["payload"]).to_pylist()
    payloads = [packets["payload"][i].as_buffer() for i in order]
    bounds = sizes_to_bounds(packets["entries"].to_numpy()[order])
    entries = {name: np.empty(bounds[-1], dtype) for name, dtype in fields.items()}
    for packet_slice, offsets in _iter_packet_chunks(bounds):
        for name, values in _decode(
            payloads[packet_slice], fields, offsets - offsets[0]
        ).items():
            entries[name][offsets[0] : offsets[-1]] = values
    return entries


def _iter_packet_chunks(bounds: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Group whole packets into chunks, yielding each chunk's packet slice and entry offsets."""
    chunk_bounds = run_bounds(bounds[:-1] // _ENTRIES_PER_CHUNK)
    return (
        (slice(start, end), bounds[start : end + 1])
        for start, end in zip(chunk_bounds, chunk_bounds[1:])
    )


def _encode(
    entries: Columns, fields: dict[str, str], bounds: np.ndarray
) -> list[bytes]:
    byte_planes = np.empty(
        (sum(np.dtype(dtype).itemsize for dtype in fields.values()), bounds[-1]),
        np.uint8,
    )
    for name, dtype, byte_slice in _field_layout(fields):
        deltas = entries[name].astype(dtype)
        base_values = deltas[bounds[:-1]]
        deltas[1:] = np.diff(deltas)
        deltas[bounds[:-1]] = base_values
        byte_planes[byte_slice] = deltas.view(np.uint8).reshape(-1, deltas.itemsize).T
    codec = pa.Codec("zstd", 1)
    return [
        codec.compress(byte_planes[:, start:end].tobytes(), asbytes=True)
        for start, end in zip(bounds, bounds[1:])
    ]


def _decode(
    payloads: list[pa.Buffer], fields: dict[str, str], bounds: np.ndarray
) -> Columns:
    lengths = np.diff(bounds)
    entry_bytes = sum(np.dtype(dtype).itemsize for dtype in fields.values())
    codec = pa.Codec("zstd")
    byte_planes = np.empty((entry_bytes, bounds[-1]), np.uint8)
    for payload, start, end in zip(payloads, bounds, bounds[1:]):
        decompressed = codec.decompress(payload, entry_bytes * (end - start))
        byte_planes[:, start:end] = np.frombuffer(decompressed, np.uint8).reshape(
            entry_bytes, -1
        )
    entries = {}
    for name, dtype, byte_slice in _field_layout(fields):
        deltas = np.stack(byte_planes[byte_slice], axis=1).view(dtype).ravel()
        prefix_sums = np.cumsum(deltas, dtype=dtype)
        entries[name] = prefix_sums - np.repeat(
            prefix_sums[bounds[:-1]] - deltas[bounds[:-1]], lengths
        )
    return entries


def _field_layout(fields: dict[str, str]) -> Iterator[tuple[str, str, slice]]:
    bounds = sizes_to_bounds([np.dtype(dtype).itemsize for dtype in fields.values()])
    return zip(fields, fields.values(), map(slice, bounds, bounds[1:]))
