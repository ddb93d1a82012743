"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

Spark counts words across the corpus, and the most frequent ones are encoded once and compiled into a minimal
finite-state transducer that every executor memory-maps. Words missing from the lexicon are encoded on the fly, so the
token ids never depend on the lexicon's contents.
"""

import atexit
import re
import string
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.errors import InputError
from wiresift.llm.arrays import lengths_to_offsets, pack, unpack
from wiresift.llm.bpe import MAX_SHORT_WORD_LENGTH, Vocabulary
from wiresift.llm.corpus import broadcast_model, map_slices, small_batches, store, select_texts
from wiresift.llm.transducer import Transducer, compile_transducer
from wiresift.storage import ScratchFolder, job_scope

MAX_LEXICON_WORDS = 100_000
# Words are deduplicated within each slice before lookup, so larger slices do less work but use more memory.
_SLICE_BYTES = 3 << 20
_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
# Matches letters that normalization only lowercases, followed by ASCII punctuation other than the apostrophe. Most
# whitespace-delimited chunks have this form and can skip the tokenizer's own normalizer and pre-tokenizer.
_SIMPLE_CHUNK_PATTERN = "^([A-Za-zÀ-ÖØ-öø-ÿА-я]*)([!-&(-/:-@\\[-`{-~]*)$"
_PUNCTUATION = string.punctuation.replace("'", "")
# Prefix that identifies special tokens; regular words never contain whitespace.
_SPECIAL_TOKEN_MARKER = b" "


def _gather_and_concat(lists: pa.ListArray, indices: pa.Array, offsets: pa.Array) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them within each range defined by `offsets`."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _replace_rows(lists: pa.ListArray, row_indices: pa.Array, replacements: pa.ListArray) -> pa.ListArray:
    source_indices = np.arange(len(lists))
    source_indices[row_indices] = len(lists) + np.arange(len(row_indices))
    return pa.concat_arrays([lists, replacements]).take(source_indices)


def _pretokenize_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> pa.ListArray:
    """Split each whitespace-delimited chunk into words."""

    def split_chunk(chunk: bytes) -> list[bytes]:
        segment, *rest = vocabulary.specials.split(chunk)
        words = vocabulary.words(segment.decode())
        for special_token, segment in zip(rest[::2], rest[1::2], strict=True):
            words += _SPECIAL_TOKEN_MARKER + special_token, *vocabulary.words(segment.decode())
        return words

    lowercased = pc.utf8_lower(chunks)
    data, offsets = unpack(lowercased)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[:-1] + pc.binary_length(pc.ascii_rtrim(lowercased, _PUNCTUATION))] = True
    word_offsets = np.flatnonzero(is_boundary)
    fast_path_words = pa.ListArray.from_arrays(np.searchsorted(word_offsets, offsets), pack(data, word_offsets))
    fallback_indices = pc.indices_nonzero(pc.invert(pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN)))
    fallback_words = [split_chunk(chunk) for chunk in chunks.take(fallback_indices).cast(pa.binary()).to_pylist()]
    return _replace_rows(fast_path_words, fallback_indices, pa.array(fallback_words, fast_path_words.type))


def _pretokenize(vocabulary: Vocabulary, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words in `texts`, and each text as a list of indices into those words."""
    text_chunks = pc.ascii_split_whitespace(texts)
    chunks = text_chunks.flatten().dictionary_encode()
    chunk_words = _pretokenize_chunks(vocabulary, chunks.dictionary)
    words = chunk_words.flatten().dictionary_encode()
    chunk_word_indices = pa.ListArray.from_arrays(chunk_words.offsets, words.indices)
    return words.dictionary, _gather_and_concat(chunk_word_indices, chunks.indices, text_chunks.offsets)


def _supports_fast_pretokenize(vocabulary: Vocabulary) -> bool:
    """Check that `_pretokenize` matches the tokenizer on whitespace and on every fast-path character."""
    characters = "".join(filter(re.compile(_SIMPLE_CHUNK_PATTERN).fullmatch, map(chr, range(0x500))))
    probe_text = " \t\n\v\f\r".join(f"a{character}{character}." for character in characters)
    words, word_indices = _pretokenize(vocabulary, pa.array([probe_text]))
    return words.take(word_indices.values).to_pylist() == vocabulary.words(probe_text)


def _apply_merges(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    ids, special_indices = vocabulary.merge_all(words), pc.indices_nonzero(pc.starts_with(words, _SPECIAL_TOKEN_MARKER))
    special_ids = [[vocabulary.special_ids[word[1:]]] for word in words.take(special_indices).to_pylist()]
    return _replace_rows(ids, special_indices, pa.array(special_ids, ids.type))


def _get_most_frequent_words(word_counts_df: DataFrame, n_words: int) -> pa.Array:
    """Return up to `n_words` words, ordered by descending count and then by word.

    A word needs a relative frequency of at least `1 / (20 * n_words)`. At most `20 * n_words` words can qualify,
    which bounds the final sort.
    """
    min_count = (word_counts_df.agg(F.sum("n")).first()[0] or 0) / max(20 * n_words, 1)
    ranked_df = word_counts_df.where(F.col("n") >= min_count).orderBy(F.desc("n"), "word")
    return ranked_df.limit(n_words).toArrow()["word"].combine_chunks()


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder for tokenizers that drop whitespace and use an end-of-word suffix."""

    vocabulary: Broadcast
    lexicon_file: str

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens` and `ids`, with ids packed as little-endian uint32, the format trainers read.

        No BOS or EOS token is added, and special tokens in the text map to their own ids. Each row is encoded in full
        and independently, regardless of `doc_id`. Null, empty or blank text yields no ids. Other columns are ignored.
        """
        return map_slices(select_texts(docs), self._encode, _ENCODED_SCHEMA, limit=_SLICE_BYTES)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `decoded`, the tokens of the packed `ids` joined by spaces.

        Special tokens are kept, out-of-vocabulary ids are skipped, and null `ids` decode to an empty string.
        """
        return map_slices(
            encoded_df.select("doc_id", "ids"),
            lambda batch: [batch["doc_id"], self._decode(batch["ids"])],
            "doc_id long, decoded string",
            column="ids",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return the `encode` columns plus `decoded`, using one Python worker per task instead of two."""

        def encode_and_decode(batch: pa.RecordBatch) -> list:
            doc_id, n_tokens, ids = self._encode(batch)
            return [doc_id, n_tokens, ids, self._decode(ids)]

        return map_slices(select_texts(docs), encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string", limit=_SLICE_BYTES)

    def _encode(self, batch: pa.RecordBatch) -> list:
        words, word_indices = _pretokenize(self.vocabulary.value, batch["text"])
        lexicon_ids = Transducer.map_file(SparkFiles.get(self.lexicon_file)).look_up(words)
        missing_indices = pc.indices_nonzero(pc.equal(lexicon_ids.value_lengths(), 0))
        word_ids = _replace_rows(lexicon_ids, missing_indices, _apply_merges(self.vocabulary.value, words.take(missing_indices)))
        text_ids = _gather_and_concat(word_ids, word_indices.values, word_indices.offsets)
        offsets = text_ids.offsets.to_numpy().astype(np.int64)
        return [batch["doc_id"], np.diff(offsets), pack(np.asarray(text_ids.values, "<u4"), offsets)]

    def _decode(self, packed_ids: pa.Array) -> pa.Array:
        (ids, offsets), id_to_token = unpack(packed_ids, "<u4"), self.vocabulary.value.spellings
        tokens = id_to_token.take(np.minimum(ids, len(id_to_token) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[offsets]
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.drop_null()), " ")


def compile_codec(docs: DataFrame, tokenizer_file: str, lexicon_words: int = MAX_LEXICON_WORDS) -> BpeCodec:
    """Build a codec, writing a lexicon of the most frequent short words in `docs` to the shared folder.

    `lexicon_words` caps the number of words collected to the driver and affects performance only. An empty DataFrame
    gives an empty lexicon and no encoded rows.
    """
    spark, vocabulary = docs.sparkSession, Vocabulary(tokenizer_file)
    if vocabulary.has_decoder or not _supports_fast_pretokenize(vocabulary):
        raise InputError(f"{tokenizer_file} must lower-case, drop white space and have no decoder of its own.")
    vocabulary_bc = broadcast_model(spark, vocabulary)

    def count_words(batch: pa.RecordBatch) -> list:
        words, word_indices = _pretokenize(vocabulary_bc.value, batch["text"])
        return [words, np.bincount(word_indices.values.to_numpy())]

    partial_counts_df = map_slices(select_texts(docs), count_words, "word binary, n long", limit=_SLICE_BYTES)
    short_words_df = partial_counts_df.where(F.length("word") <= MAX_SHORT_WORD_LENGTH)
    with small_batches(spark), job_scope(spark):
        top_words = _get_most_frequent_words(store(short_words_df.groupBy("word").agg(F.sum("n").alias("n")), "words"), lexicon_words)
    lexicon = dict(zip(top_words.to_pylist(), _apply_merges(vocabulary, top_words).to_pylist(), strict=True))
    folder, file_name = ScratchFolder(spark, "lexicon"), f"lexicon-{uuid.uuid4().hex}.fst"
    # Executors that join later also fetch files added with `addFile`, so the lexicon must outlive any single job.
    atexit.register(folder.remove)
    folder.write(file_name, compile_transducer(lexicon))
    spark.sparkContext.addFile(folder.uri(file_name))
    return BpeCodec(vocabulary_bc, file_name)
