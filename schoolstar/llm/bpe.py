"""Byte-pair encoding and decoding of whole tables by way of their distinct words.

Texts are split at white space, which no token crosses. Neighbouring documents
form blocks of bounded size; a block keeps each of its distinct words once and
its documents as word numbers. A hash deals the words of all blocks to parts of
one table of distinct words, in which each is encoded once, and their token ids
return to their block by position. Documents are stored bucketed by block, so
they never move again. Decoding joins token ids with the pieces they stand for.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from schoolstar.session import scratch_folder

# Characters of text after which a block ends; a longer document is a block of its own.
BLOCK_CHARS = 16_000_000
# Rows of a batch turned into Python text at once.
SLICE_ROWS = 256
# str.split also cuts at these, which the tokenizer takes for ordinary characters.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def split_words(text: str | None) -> list[str]:
    """The parts of a text between white space, each encoded as it would be within the text."""
    if not text:
        return []
    if text.isascii() and "<|" not in text:
        # Case makes no difference to the tokenizer, except in special tokens.
        text = text.lower()
    if SEPARATORS.search(text):
        return [word for word in SPACE.split(text) if word]
    return text.split()


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their equal high bytes side by side."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def document_blocks(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` as stored blocks (block, doc_ids, sizes, codes, words): the number of words of each
    document, all their words as numbers, and the distinct words by part, with the number of each."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pa.list_(pa.struct([("part", pa.int32()), ("at", pa.binary()), ("words", pa.binary())]))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.Array] = []
        sizes: list[int] = []
        codes: list[np.ndarray] = []
        numbers: defaultdict = defaultdict(count().__next__)
        chars = 0

        def block() -> pa.RecordBatch:
            doc_ids, words = pa.concat_arrays(ids), list(numbers)
            part = np.fromiter((crc32(word.encode()) % parts for word in words), np.int64, len(words))
            order = np.argsort(part, kind="stable")
            places = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if words else []
            groups = [
                {"part": part[at[0]], "at": packed(np.diff(at, prepend=0)), "words": zstandard.compress("\n".join([words[i] for i in at]).encode())}
                for at in places
            ]
            data = [
                pa.array([uuid.uuid4().int >> 65], pa.int64()),
                pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                pa.array([sizes], pa.list_(pa.int32())),
                pa.array([packed(np.concatenate(codes))], pa.binary()),
                pa.array([groups], dealt),
            ]
            return pa.RecordBatch.from_arrays(data, ["block", "doc_ids", "sizes", "codes", "words"])

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                first = 0
                for row, text in enumerate(part.column("text").to_pylist()):
                    words = split_words(text)
                    codes.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                    sizes.append(len(words))
                    chars += len(text or "")
                    if chars >= block_chars:
                        ids.append(part.column("doc_id").slice(first, row + 1 - first))
                        yield block()
                        ids, sizes, codes, numbers = [], [], [], defaultdict(count().__next__)
                        first, chars = row + 1, 0
                if first < part.num_rows:
                    ids.append(part.column("doc_id").slice(first))
        if sizes:
            yield block()

    schema = f"block long, doc_ids array<{id_type}>, sizes array<int>, codes binary, words array<struct<part: int, at: binary, words: binary>>"
    return bucketed(docs.select("doc_id", "text").mapInArrow(cut, schema), "block")


def bucketed(frame: DataFrame, key: str) -> DataFrame:
    """``frame`` stored in the shared folder in buckets of ``key``: joins by it don't shuffle these rows."""
    spark = frame.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.write.format("parquet").option("compression", "zstd").option("path", scratch_folder(spark, name))
    writer.bucketBy(buckets, key).saveAsTable(name)
    rows = spark.table(name)
    rows.schema  # resolved before the name goes; the files stay
    spark.sql(f"DROP TABLE {name}")
    return rows


def encode_words(blocks: DataFrame, tokenizer_json: str) -> DataFrame:
    """(block, at, sizes, ids): the numbers of words in their block, how many token ids each has, and these.

    A task reads all words of a part, at most one of a kind from each block,
    and encodes each distinct one once.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Tasks already use all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        part, known = None, {}
        for batch in batches:
            for row in batch.itertuples():
                if row.part != part:
                    part, known = row.part, {}
                words = zstandard.decompress(row.words).decode().split("\n")
                new = [word for word in words if word not in known]
                for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
                    known[word] = np.array(found.ids, "<u4").tobytes()
                ids = [known[word] for word in words]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                data = [row.block, row.at, packed(sizes), packed(np.frombuffer(b"".join(ids), "<u4"))]
                yield pd.DataFrame([data], columns=["block", "at", "sizes", "ids"])

    words = blocks.select("block", F.inline("words")).repartition("part").sortWithinPartitions("part")
    return words.mapInPandas(encode, "block long, at binary, sizes binary, ids binary")


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def encode_documents(docs: DataFrame, tokenizer_path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` as (doc_id, n_tokens, ids), whole texts encoded without added special tokens.

    NULL and empty texts have no tokens; repeated rows are encoded each; an
    empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    blocks = document_blocks(docs, block_chars)

    def assemble(block: pa.Table, words: pa.Table) -> pa.Table:
        parts = [[unpacked(data).astype(np.int64) for data in words.column(name).to_pylist()] for name in ("at", "sizes", "ids")]
        at, sizes, ids = (np.concatenate([np.empty(0, np.int64), *part]) for part in (map(np.cumsum, parts[0]), *parts[1:]))
        # Where the ids of each word of the block begin, and how many there are.
        begins, lengths = np.zeros((2, len(at)), np.int64)
        begins[at], lengths[at] = np.cumsum(sizes) - sizes, sizes
        codes = unpacked(block.column("codes")[0].as_py())
        tokens = ids[spread(begins[codes], lengths[codes])].astype(np.int32)
        word_ends = np.cumsum(np.append(0, block.column("sizes")[0].values.to_numpy()))
        ends = np.append(0, np.cumsum(lengths[codes]))[word_ends]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))
        return pa.table({"doc_id": block.column("doc_ids")[0].values, "n_tokens": np.diff(ends), "ids": lists})

    documents = blocks.select("block", "doc_ids", "sizes", "codes").groupBy("block")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>"
    return documents.cogroup(encode_words(blocks, tokenizer_json).groupBy("block")).applyInArrow(assemble, schema)


def vocabulary_pieces(tokenizer_json: str) -> list[str]:
    """The piece that each token id stands for, by id."""
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, token in vocabulary.items():
        pieces[token] = piece
    return pieces


def decode_documents(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``tokens`` (doc_id, n_tokens, ids) with ``decoded``, the pieces of the ids joined by one space.

    Every task holds the table of pieces in the order of their ids and joins
    the ids of a batch with it by position.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = tokens.sparkSession.sparkContext.broadcast(vocabulary_pieces(file.read()))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                ids = part.column("ids")
                ends = pa.array(np.cumsum(np.append(0, pc.list_value_length(ids).to_numpy())), pa.int32())
                found = pa.ListArray.from_arrays(ends, pieces.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(found, " ")], [*part.schema.names, "decoded"])

    fields = ", ".join(f"{name} {kind}" for name, kind in tokens.select("doc_id", "n_tokens", "ids").dtypes)
    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(decode, f"{fields}, decoded string")


def encoding_report(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of its decoded text.

    NULL and empty texts have no tokens and the digests of an empty text.
    """
    decoded = decode_documents(encode_documents(docs, tokenizer_path), tokenizer_path)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
