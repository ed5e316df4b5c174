"""Store a corpus as token ids in compact binary files, and read it back.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent tokens take one data byte, and the ranks
are encoded with :mod:`plenaria.llm.varbyte`. A folder contains ``tokens-<n>.svb`` files in ascending ``doc_id`` order
and ``manifest.json``, which is written last and holds the file list and the rank-to-id mapping. Each file is a sequence
of independently decodable blocks. All numbers are little-endian:

    header     "SVB1"; uint32: document count, count of leading null ids, token count, data bytes, CRC-32 of the body
    body       int64 document ids; uint32 token count per document; control bytes; data bytes
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from plenaria.llm import varbyte
from plenaria.llm.batches import (
    to_binary_array,
    offsets,
    cache_per_worker,
    iter_text_chunks,
    to_utf8_buffer,
)
from plenaria.llm.columns import get_shuffle_partitions, sanitized_text
from plenaria.llm.storage import require_empty_folder, open_file, publishing
from plenaria.llm.word_cache import ID_LIST_TYPE, WordCache, find_safe_boundaries
from plenaria.sources.files import Folder

MANIFEST_FILE = "manifest.json"

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4s5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BLOCK_BYTES = 1 << 19
_WORDS_JOINED = 64
_MIN_DOC_ID = -(1 << 63)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    files: int | None = None,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write to the empty folder ``path``.

    No special tokens are added and texts are never truncated. A null or empty text encodes to just ``end_id``. All rows
    are stored, including duplicates. Rows with a null id sort first, and rows with the same id are ordered by their
    encoded bytes. Ties in token frequency are broken by token id. Empty input produces a manifest with no files. At
    most ``files`` files are written (default: one per shuffle partition), with roughly equal document counts.
    """
    spark = docs.sparkSession
    folder, files = require_empty_folder(spark, path), files or get_shuffle_partitions(
        spark
    )
    model = Path(tokenizer_path).read_bytes()
    vocab_size = max(*Tokenizer.from_buffer(model).get_vocab().values(), end_id) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    get_encoder = cache_per_worker(spark, model, _build_text_encoder)

    docs = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    quantiles = [i / files for i in range(1, files + 1)]
    upper_bounds = np.array(
        (
            docs.agg(F.percentile_approx("doc_id", quantiles, 20 * files)).first()[0]
            or [0]
        )[:-1],
        np.int64,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            id_lists = get_encoder()(chunk["text"])
            doc_offsets = id_lists.offsets.to_numpy()
            ids = np.insert(
                id_lists.values.to_numpy().astype(id_dtype), doc_offsets[1:], end_id
            )
            packed = to_binary_array(
                ids, (doc_offsets + np.arange(len(doc_offsets))) * id_dtype.itemsize
            )
            file_index = np.searchsorted(
                upper_bounds, chunk["doc_id"].fill_null(_MIN_DOC_ID)
            ).astype(np.int32)
            yield pa.record_batch(
                {"file": file_index, "doc_id": chunk["doc_id"], "ids": packed}
            )

    def count_tokens(rows: Iterable[Row]) -> Iterator[np.ndarray]:
        return (
            np.bincount(_concat_token_ids(block, id_dtype), minlength=vocab_size)
            for block in _iter_blocks(rows)
        )

    # Counting and writing reuse this RDD's shuffle output, so texts are tokenized once and need no separate cache.
    encoded = docs.mapInArrow(encode_batches, "file int, doc_id long, ids binary")
    sorted_rdd = (
        encoded.repartitionById(files, "file")
        .sortWithinPartitions("doc_id", "ids")
        .drop("file")
        .rdd
    )
    token_counts = sorted_rdd.mapPartitions(count_tokens).treeAggregate(
        np.zeros(vocab_size, np.int64), add, add
    )
    rank_to_id = np.argsort(-token_counts, kind="stable")
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    uri = folder.uri

    def write_partition(partition_id: int, rows: Iterable[Row]) -> Iterator[dict]:
        blocks = _iter_blocks(rows)
        if first_block := next(blocks, None):
            entry = {
                "name": f"tokens-{partition_id:06d}.svb",
                "documents": 0,
                "tokens": 0,
            }
            with publishing(f"{uri}/{entry['name']}") as stream:
                for block in chain([first_block], blocks):
                    ranks = id_to_rank.take(_concat_token_ids(block, id_dtype))
                    stream.write(_encode_block(block, ranks, id_dtype))
                    entry["documents"] += len(block)
                    entry["tokens"] += len(ranks)
            yield entry

    manifest = {
        "end_id": end_id,
        "files": sorted_rdd.mapPartitionsWithIndex(write_partition).collect(),
    }
    manifest["id_of_rank"] = rank_to_id[: np.count_nonzero(token_counts)].tolist()
    folder.publish_text(MANIFEST_FILE, json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read the documents at ``path`` as ``doc_id, start, ids``, where ``start`` is the global token offset.

    ``ids`` is an array, or little-endian 32-bit integers as binary if ``packed``. A corrupt file fails the read.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(MANIFEST_FILE))
    rank_to_id = np.array(manifest["id_of_rank"], "<i4")
    file_offsets = offsets([file["tokens"] for file in manifest["files"]])
    uris = pa.array(
        [f"{folder.uri}/{file['name']}" for file in manifest["files"]], pa.string()
    )
    files_df = spark.createDataFrame(
        pa.table({"uri": uris, "start": file_offsets[:-1], "stop": file_offsets[1:]})
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            start = file["start"]
            for doc_ids, lengths, ranks in _read_blocks(file["uri"]):
                ids = rank_to_id.take(ranks)
                doc_offsets = offsets(lengths)
                column = (
                    to_binary_array(ids, doc_offsets * ids.itemsize)
                    if packed
                    else pa.ListArray.from_arrays(doc_offsets, ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + doc_offsets[:-1],
                        "ids": column,
                    }
                )
                start += len(ids)
            if start != file["stop"]:
                raise ValueError(
                    f"{file['uri']} is damaged: it doesn't hold the tokens that the manifest lists"
                )

    return files_df.repartition(max(len(uris), 1)).mapInArrow(
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _build_text_encoder(model: bytes) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    if not _supports_wordwise_encoding(tokenizer):
        return encode
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode concatenated words and split the ids by byte length, since one call per word costs twice as much."""
        data, word_offsets = to_utf8_buffer(words)
        is_split = ~find_safe_boundaries(data)[word_offsets]
        is_split[::_WORDS_JOINED] = True
        ids = encode(
            to_binary_array(data, word_offsets[is_split]).view(pa.string())
        ).flatten()
        token_offsets = offsets(token_lengths[ids.to_numpy()])
        if token_offsets[-1] != len(data):
            return encode(words)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    return WordCache(encode_words).encode


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_by_regex = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens_safe = all(
        token.content.split() == [token.content] and not token.rstrip
        for token in added_tokens
    )
    return splits_by_regex and added_tokens_safe and tokenizer.normalizer is None


def _iter_blocks(rows: Iterable[Row]) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[1])
        if size >= _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _concat_token_ids(block: list[Row], id_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(ids for _, ids in block), id_dtype)


def _encode_block(block: list[Row], ranks: np.ndarray, id_dtype: np.dtype) -> bytes:
    doc_ids = np.array([doc_id or 0 for doc_id, _ in block], "<i8")
    lengths = np.array([len(ids) // id_dtype.itemsize for _, ids in block], "<u4")
    control, data = varbyte.encode(ranks)
    body = b"".join([doc_ids.tobytes(), lengths.tobytes(), control, data])
    num_null_ids = sum(doc_id is None for doc_id, _ in block)
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(block),
            num_null_ids,
            len(ranks),
            len(data),
            zlib.crc32(body),
        )
        + body
    )


def _read_blocks(uri: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and token ranks of each block in a file."""
    with open_file(uri) as stream:
        while len(header := stream.read(_HEADER_BYTES)) == _HEADER_BYTES:
            magic, num_docs, num_null_ids, num_tokens, data_size, checksum = (
                struct.unpack(_HEADER_FORMAT, header)
            )
            control_offset = 12 * num_docs
            data_offset = control_offset + varbyte.control_size(num_tokens)
            if (
                magic != _MAGIC
                or zlib.crc32(body := stream.read(data_offset + data_size)) != checksum
            ):
                raise ValueError(f"{uri} is damaged: a block fails its checksum")
            doc_ids = pa.array(
                np.frombuffer(body, "<i8", num_docs),
                mask=np.arange(num_docs) < num_null_ids,
            )
            lengths = np.frombuffer(body, "<u4", num_docs, 8 * num_docs)
            yield doc_ids, lengths, varbyte.decode(
                body[control_offset:data_offset], body[data_offset:], num_tokens
            )
