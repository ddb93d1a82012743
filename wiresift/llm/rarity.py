"""Compute the global frequency of each block's 64-bit hashes through a packed request/response exchange.

Each block range-partitions its sorted hashes and sends one request row per bucket. The bucket sums the counts and
responds with log-scale frequency levels. A hot key therefore costs only one entry per block.

If every block queried every bucket, the row count would grow quadratically with the input. Above `max_fan_out` blocks,
requests are therefore routed through relays. A relay merges the requests of several blocks for a wide range and
forwards them to narrower ranges, and responses return along the same path. No task sends or receives more than
`max_fan_out` messages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.llm.arrays import run_start_mask, pack, unpack

# A hash that occurs n times has level 4 * log2(n). Only level 0 has to be exact: it means that the hash is unique.
LEVELS_PER_DOUBLING = 4
# At this fan-out, a block of a million hashes still sends messages of about a kilobyte.
MAX_FAN_OUT = 8192

REQUEST_SCHEMA = "asker long, bucket long, names binary, counts binary"
_RESPONSE_SCHEMA = "asker long, bucket long, levels binary"


def unpack_levels(answers: pa.Table) -> np.ndarray:
    """Return the frequency levels from one requester's responses, in the order of its sorted hashes."""
    return unpack(answers.sort_by("bucket")["levels"])[0]


def _build_responses(
    questions: pa.Table, levels: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return questions.select(["asker", "bucket"]).append_column(
        "levels", pack(levels, offsets)
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    hashes, offsets = unpack(questions["names"], np.uint32)
    codes, _ = pd.factorize(hashes, size_hint=len(hashes))
    totals = np.bincount(codes, unpack(questions["counts"], np.uint32)[0])
    return _build_responses(
        questions,
        (LEVELS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)[codes],
        offsets,
    )


def _propagate_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    hashes, offsets = unpack(questions["names"], np.uint64)
    return _build_responses(
        questions,
        unpack_levels(answers)[np.unique(hashes, return_inverse=True)[1]],
        offsets,
    )


@dataclass(frozen=True)
class FrequencyExchange:
    """Routes each request to one of `fan_out ** n_hops` buckets, narrowing its hash range by `fan_out` per hop."""

    fan_out: int
    n_hops: int

    @classmethod
    def among(cls, n_blocks: int, max_fan_out: int = MAX_FAN_OUT) -> FrequencyExchange:
        """Create the exchange with the fewest hops for block ids 0 to `n_blocks - 1`."""
        n_hops = next(
            hops for hops in count(1) if max(max_fan_out, 2) ** hops >= n_blocks
        )
        fan_out = math.floor(n_blocks ** (1 / n_hops))
        return cls(fan_out + (fan_out**n_hops < n_blocks), n_hops)

    def ask(
        self, requester_id: int, hashes: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build the `REQUEST_SCHEMA` rows for the sorted, distinct hashes of a block or relay."""
        last_bucket = self.fan_out**self.n_hops - 1
        leaf_buckets = np.minimum(
            hashes // np.uint64((2**64 - 1) // (last_bucket + 1)), last_bucket
        ).astype(np.int64)
        buckets = leaf_buckets // self.fan_out ** (self.n_hops - hop)
        offsets = np.flatnonzero(np.append(run_start_mask(buckets), True))
        # 32 bits suffice in a leaf bucket. A collision inflates both counts for all requesters, only weakening a filter.
        return pa.table(
            {
                "asker": np.full(len(offsets) - 1, requester_id),
                "bucket": buckets[offsets[:-1]],
                "names": pack(
                    hashes.astype(np.uint32) if hop == self.n_hops else hashes, offsets
                ),
                "counts": pack(
                    np.minimum(counts, 2**32 - 1).astype(np.uint32), offsets
                ),
            }
        )

    def answer(self, questions: DataFrame, hop: int = 1) -> DataFrame:
        """Return one response row per request, keyed by `asker`. Decode one requester's rows with `unpack_levels`."""
        if hop == self.n_hops:
            return questions.groupBy("bucket").applyInArrow(
                _compute_frequency_levels, _RESPONSE_SCHEMA
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            hashes, codes = np.unique(
                unpack(requests["names"], np.uint64)[0], return_inverse=True
            )
            counts = np.bincount(codes, unpack(requests["counts"], np.uint32)[0])
            return self.ask(requests["relay"][0].as_py(), hashes, counts, hop + 1)

        requests_by_relay = questions.withColumn(
            "relay", F.expr(f"asker DIV {self.fan_out}")
        ).groupBy("relay", "bucket")
        responses = self.answer(
            requests_by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA), hop + 1
        )
        responses_by_relay = responses.withColumn(
            "wider", F.expr(f"bucket DIV {self.fan_out}")
        ).groupBy("asker", "wider")
        return requests_by_relay.cogroup(responses_by_relay).applyInArrow(
            _propagate_responses, _RESPONSE_SCHEMA
        )
