"""Word shingles of documents, ordered by ascending frequency in the whole corpus.

Documents are hash-partitioned into blocks. Each block counts its own shingles, and a `FrequencyExchange` aggregates
the counts.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import rows_to_record_batch, as_arrow_schema
from wiresift.llm.arrays import run_start_mask, concat_ranges, find_runs, hash_windows
from wiresift.llm.corpus import release_memory, compute_work_unit_size, slice_by_bytes
from wiresift.llm.rarity import (
    LEVELS_PER_DOUBLING,
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    FrequencyExchange,
    unpack_levels,
)
from wiresift.llm.words import split_words

BLOCK_BYTES = 6 << 20

PROFILE_SCHEMA = "doc long, doc_id long, n_shingles long, digest binary, key long, typicality long, shared binary"


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than `width` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts, fold_case=True)
    padded_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    padded[concat_ranges(padded_starts, words.counts)] = words.names()
    hashes = hash_windows(padded, width)
    ends = padded_starts + np.maximum(words.counts - width + 1, words.counts > 0)
    ordered = (
        np.sort(hashes[start:end])
        for start, end in zip(padded_starts.tolist(), ends.tolist(), strict=True)
    )
    return [shingles[run_start_mask(shingles)] for shingles in ordered]


def _build_profile(shingles: np.ndarray, levels: np.ndarray, min_percent: int) -> tuple:
    """Return `digest`, `key`, `typicality` and `shared` for one set, or all None if too few shingles are shared."""
    min_shared = -(-min_percent * len(shingles) // 100)
    if not 0 < min_shared <= np.count_nonzero(levels):
        return None, None, None, None
    rarest_first = np.argsort(levels, kind="stable")
    pivot_level = int(levels[rarest_first[-min_shared]])
    is_typical = (levels >= max(pivot_level - LEVELS_PER_DOUBLING, 1)) & (
        levels <= pivot_level + LEVELS_PER_DOUBLING
    )
    return (
        hashlib.blake2b(shingles, digest_size=16).digest(),
        int(shingles[is_typical][0].view(np.int64)),
        2 * int(is_typical.sum()) - len(shingles),
        shingles[rarest_first[-np.count_nonzero(levels) :]].tobytes(),
    )


def build_shingle_profiles(
    texts_df: DataFrame,
    width: int,
    min_percent: int,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return one shingle profile per `doc`, with its `doc_id` and `n_shingles`.

    The following columns are null unless at least `min_percent` of its shingles also occur in other documents:

    - `shared`: the shared shingles, packed, rarest first. The rest cannot contribute to any set intersection.
    - `digest`: a hash of the shingle set, equal for identical sets.
    - `key`: the minimum hash among the shingles whose frequency is close to the document's number of near duplicates.
      Near duplicates usually get the same key, regardless of individual edits or corpus-wide boilerplate.
    - `typicality`: highest for the document closest to the content that its near duplicates have in common.
    """
    n_bytes = (
        texts_df.agg(F.sum(F.octet_length("text").cast("long") + 64)).first()[0] or 1
    )
    n_blocks = math.ceil(
        n_bytes / compute_work_unit_size(texts_df.sparkSession, n_bytes, block_bytes)
    )
    exchange = FrequencyExchange.among(n_blocks, max_fan_out)
    schema = as_arrow_schema(PROFILE_SCHEMA)

    def shingle_block(block: pa.Table) -> list[np.ndarray]:
        return [
            shingles
            for batch in slice_by_bytes(block)
            for shingles in shingle_sets(batch["text"], width)
        ]

    def build_requests(block: pa.Table) -> pa.Table:
        shingles = np.sort(np.concatenate(shingle_block(block)))
        run_starts, counts = find_runs(run_start_mask(shingles))
        return exchange.ask(block["block"][0].as_py(), shingles[run_starts], counts)

    def iter_profiles(block: pa.Table, responses: pa.Table) -> Iterator[tuple]:
        sets = shingle_block(block)
        _, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        levels = unpack_levels(responses)[inverse]
        start = 0
        for doc, doc_id, shingles in zip(
            block["doc"].to_pylist(), block["doc_id"].to_pylist(), sets, strict=True
        ):
            yield doc, doc_id, len(shingles), *_build_profile(
                shingles, levels[start : start + len(shingles)], min_percent
            )
            start += len(shingles)

    def profile_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        batch = rows_to_record_batch(iter_profiles(block, responses), schema)
        release_memory()
        return pa.table(batch)

    blocks = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc"), F.lit(n_blocks))
    ).groupBy("block")
    responses_df = exchange.answer(blocks.applyInArrow(build_requests, REQUEST_SCHEMA))
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        profile_block, PROFILE_SCHEMA
    )
