"""Look up every word window across the whole corpus, shuffling about nine bytes per window.

A shuffle with one row per window would be several times the size of the corpus. Instead, each chunk of text sends its
distinct keys in compressed messages, one per destination partition, and receives responses only for relevant keys.
Even a hot key that occurs in every document is therefore sent only once per chunk.

The partition count scales with the chunk count, so every group fits in a task. Above `FAN_OUT` partitions, messages
would shrink to single keys, so they are routed over several hops, as in a radix sort. Three hops cover four petabytes.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns
from ampatlas.llm.arrays import compress_matrix, run_starts, splitmix64, unpack
from ampatlas.llm.words import CHUNK_BYTES, chunks
from ampatlas.session import get_shuffle_partitions

FAN_OUT = 1024

# A message with a non-null `chunk` holds that chunk's state. All others hold entries of partition, chunk id and values.
_MESSAGE_SCHEMA = "slot bigint, lane bigint, chunk bigint, payload array<binary>"
_MESSAGE_FIELDS = {
    "slot": pa.int64(),
    "lane": pa.int64(),
    "chunk": pa.int64(),
    "payload": pa.list_(pa.binary()),
}

Columns = Sequence[np.ndarray]


def _messages_to_table(messages: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(messages, pa.schema(_MESSAGE_FIELDS))


def _partition_entries(entries: np.ndarray, span: int, lane: int) -> list[dict]:
    """Build one message per range of `span` partitions, preserving entry order within each message."""
    slots = entries[0] // span
    order = np.argsort(slots.astype(np.uint16), kind="stable")
    return [
        {
            "slot": slots[indices[0]],
            "lane": lane,
            "payload": [compress_matrix(entries.take(indices, axis=1))],
        }
        for indices in np.split(order, run_starts(slots[order]))[1:]
    ]


def _open(messages: pa.Table) -> tuple[list[np.ndarray], list[dict]]:
    """Split a group's messages into decompressed entries and chunk state messages."""
    is_state = messages["chunk"].is_valid()
    payloads = pc.list_flatten(messages["payload"].filter(pc.invert(is_state)))
    return [unpack(payload) for payload in payloads.to_pylist()], messages.filter(
        is_state
    ).to_pylist()


class _ShufflePlan:
    """A multi-hop shuffle from `num_partitions` senders to the same number of logical partitions.

    Each hop routes to slots of `span` partitions. Lanes group the senders, so that each (slot, lane) group receives
    about as much data as one sender produces.
    """

    def __init__(self, num_partitions: int, fan_out: int):
        self.places = num_partitions
        self.fan_out = fan_out
        self.spans = [1]
        while self.spans[0] * fan_out < num_partitions:
            self.spans.insert(0, self.spans[0] * fan_out)

    def address(self, keys: np.ndarray) -> np.ndarray:
        """Map each hash to a partition. Hashes in a partition share their leading bits, which compress well."""
        return ((keys.view(np.uint64) >> 32) * np.uint64(self.places) >> 32).view(
            np.int64
        )

    def home(self, chunk_ids: np.ndarray) -> np.ndarray:
        return self.address(splitmix64(chunk_ids.view(np.uint64)))

    def send(self, sender: int, entries: Columns) -> list[dict]:
        return _partition_entries(
            np.stack(entries), self.spans[0], sender // -(-self.places // self.spans[0])
        )

    def deliver(
        self, messages: DataFrame, handler: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        for span in self.spans[1:]:
            messages = messages.groupBy("slot", "lane").applyInArrow(
                self._relay(span), _MESSAGE_SCHEMA
            )
        return messages.groupBy("slot").applyInArrow(handler, schema)

    def _relay(self, span: int) -> Callable[[pa.Table], pa.Table]:
        def forward_messages(messages: pa.Table) -> pa.Table:
            entries, states = _open(messages)
            lane = messages["lane"][0].as_py() // self.fan_out
            return _messages_to_table(
                states
                + (
                    _partition_entries(np.hstack(entries), span, lane)
                    if entries
                    else []
                )
            )

        return forward_messages


def exchange_by_key(
    documents: DataFrame,
    build_requests: Callable[[pa.RecordBatch], tuple[Columns, Sequence[Columns]]],
    build_responses: Callable[..., tuple[np.ndarray, Columns]],
    finalise: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle requests from all chunks of `documents` by key, then route the responses back to each chunk.

    Args:
        documents: Rows with `doc_id`, `text_hash` and `text`.
        build_requests: Takes a chunk sorted by `doc_id`. Returns integer request columns, the first a unique 64-bit
            hash, and the chunk's state: tables of integer columns to pass to `finalise`.
        build_responses: Takes the columns of all requests for a subset of keys. Returns the indices of the requests
            to respond to, and the response columns.
        finalise: Takes a list of response matrices for one chunk, then its state. Returns a table matching `schema`.
        schema: The output schema as a DDL string.
    """
    total_bytes = documents.selectExpr("sum(octet_length(text))").first()[0] or 0
    plan = _ShufflePlan(
        max(
            total_bytes // CHUNK_BYTES + 1,
            min(get_shuffle_partitions(documents.sparkSession), total_bytes >> 17),
        ),
        FAN_OUT,
    )
    iter_chunks = partial(chunks, limit=CHUNK_BYTES)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            chunk_id = chunk["row_number"][0].as_py()
            partition = int(plan.home(np.array([chunk_id]))[0])
            requests, state_tables = build_requests(chunk)
            messages = plan.send(
                partition,
                [
                    plan.address(requests[0]),
                    np.full(len(requests[0]), chunk_id),
                    *requests,
                ],
            )
            state = {
                "slot": partition,
                "lane": 0,
                "chunk": chunk_id,
                "payload": [compress_matrix(np.stack(table)) for table in state_tables],
            }
            yield from _messages_to_table([state, *messages]).to_batches()

    def send_responses(messages: pa.Table) -> pa.Table:
        entries, states = _open(messages)
        if not entries:
            return messages
        _, chunk_ids, *requests = np.hstack(entries)
        entries.clear()
        request_indices, responses = build_responses(*requests)
        requester_ids = chunk_ids[request_indices]
        return _messages_to_table(
            states
            + plan.send(
                messages["slot"][0].as_py(),
                [plan.home(requester_ids), requester_ids, *responses],
            )
        )

    def receive_responses(messages: pa.Table) -> pa.Table:
        entries, states = _open(messages)
        response_matrices = [np.hstack(entries)] if entries else []
        return pa.concat_tables(
            finalise(
                [
                    responses[2:, responses[1] == state["chunk"]]
                    for responses in response_matrices
                ],
                *map(unpack, state["payload"])
            )
            for state in states
        )

    # Sort so that a retried task produces the same chunks, keeping its messages consistent with those already sent.
    numbered = with_columns(
        documents.sortWithinPartitions("doc_id", "text_hash"),
        row_number="monotonically_increasing_id()",
    )
    responses = plan.deliver(
        numbered.mapInArrow(send_requests, _MESSAGE_SCHEMA),
        send_responses,
        _MESSAGE_SCHEMA,
    )
    return plan.deliver(responses, receive_responses, schema)
