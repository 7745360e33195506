"""How likely texts are under an interpolated modified Kneser-Ney model of word pairs.

Neighbouring documents form blocks that keep their words as numbers. Each block
sends its distinct word pairs, with their counts, to shards chosen by a hash of
the first word; the pairs of very common words are dealt over all shards. A
shard counts its pairs and writes them as sorted arrays of hashes to the shared
folder. Scoring tasks map these files into memory, look up the pairs of a block
and return counts by position, from which the block scores its documents. No
task holds more than a block and a shard, however large the corpus.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from schoolstar.llm.bpe import bucketed
from schoolstar.llm.tables import HOT_SHARE, slices, stored
from schoolstar.session import local_path, scratch_folder

# Text bytes after which a block ends; a longer document is a block of its own.
BLOCK_BYTES = 16_000_000
# Stands before the first word of a text and after its last; no word holds white space.
BOUNDARY = b"\n"
# The second words of pairs are told apart by 40 bits of their hash, all others by 64.
SHORT = np.uint64((1 << 40) - 1)


def packed(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Whole numbers, compressed with their equal high bytes side by side."""
    data = np.ascontiguousarray(values.astype(kind))
    return zstandard.compress(data.view(np.uint8).reshape(-1, data.itemsize).T.tobytes())


def unpacked(data: bytes, kind: str = "<u4") -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def word_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (doc_id, text, held_out) as stored blocks: the tokens of each document as numbers of words, and the words' hashes."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in slices(batch, block_bytes):
                waiting.append(part)
                size += part.column("text").nbytes
                if size >= block_bytes:
                    yield block(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
        if size or waiting:
            yield block(pa.Table.from_batches(waiting))

    def block(rows: pa.Table) -> pa.RecordBatch:
        numbers: defaultdict = defaultdict(count().__next__)
        end = np.array([numbers[BOUNDARY]], np.uint32)
        codes, sizes = [], []
        for chunk in rows.column("text").chunks:
            for text in chunk.cast(pa.binary()).to_pylist():
                # Bytes change case and split at ASCII letters and white space only.
                words = text.lower().split() if text else []
                codes += [np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)), end]
                sizes.append(len(words) + 1)
        tokens = np.concatenate(codes)
        hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
        uses = np.bincount(tokens)
        common = [{"word": int(hashes[i].view(np.int64)), "n": int(uses[i])} for i in np.flatnonzero(uses * 2 * HOT_SHARE > len(tokens))]
        ids, held = (rows.column(name).combine_chunks() for name in ("doc_id", "held_out"))
        data = [
            pa.array([uuid.uuid4().int >> 65], pa.int64()), *(pa.ListArray.from_arrays([0, len(ids)], column) for column in (ids, held)),
            pa.array([sizes], pa.list_(pa.int32())), pa.array([packed(tokens)]), pa.array([packed(hashes, "<u8")]),
            pa.array([common], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
        ]
        return pa.RecordBatch.from_arrays(data, ["block", "doc_ids", "held", "sizes", "codes", "words", "common"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block long, doc_ids array<{id_type}>, held array<boolean>, sizes array<int>, codes binary, words binary, "
        "common array<struct<word: long, n: long>>"
    )
    return bucketed(docs.select("doc_id", "text", "held_out").mapInArrow(cut, schema), "block")


def word_pairs(tokens: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second words of the distinct pairs in a block, by number, and the pair that ends at each token."""
    pairs = np.append(0, tokens[:-1]).astype(np.int64) * words + tokens
    distinct, which = np.unique(pairs, return_inverse=True)
    return distinct // words, distinct % words, which


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + second * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def dealt_pairs(blocks: DataFrame, shards: int) -> DataFrame:
    """A row per block and shard: words and pairs of the block that the shard knows, and how often documents to learn from hold them.

    Words that make up over one in HOT_SHARE of all tokens, so fewer than
    HOT_SHARE words, have their pairs dealt over all shards.
    """
    uses = blocks.select(F.inline("common")).groupBy("word").agg(F.sum("n").alias("n"))
    total = blocks.select(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).agg(F.sum("n")).first()[0] or 0
    hot = np.array([r.word for r in uses.where(F.col("n") * HOT_SHARE > total).collect()], np.int64).view(np.uint64)

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens, words = unpacked(row.codes), unpacked(row.words, "<u8")
                first, second, which = word_pairs(tokens, len(words))
                learned = np.repeat(~np.asarray(row.held, bool), row.sizes)
                counts = np.bincount(which[learned], minlength=len(first))
                home = (words & SHORT) % np.uint64(shards)
                keys = pair_keys(words[first], words[second] & SHORT)
                shard = np.where(np.isin(words, hot)[first], keys % np.uint64(shards), home[first])
                order, home_order = np.argsort(shard, kind="stable"), np.argsort(home, kind="stable")
                ends, home_ends = (np.searchsorted(x, np.arange(shards + 1)) for x in (shard[order], home[home_order]))
                for s in range(shards):
                    at = order[ends[s] : ends[s + 1]]
                    known = np.union1d(first[at], home_order[home_ends[s] : home_ends[s + 1]])
                    if len(known):
                        runs = np.bincount(np.searchsorted(known, first[at]), minlength=len(known))
                        columns = [packed(np.diff(known, prepend=0)), packed(words[known], "<u8"), packed(runs), packed(np.diff(at, prepend=0))]
                        columns += [packed(words[second[at]] & SHORT, "<u8"), packed(counts[at])]
                        yield pd.DataFrame([(s, row.block, *columns)], columns=["shard", "block", "known", "words", "runs", "at", "seconds", "counts"])

    schema = "shard int, block long, known binary, words binary, runs binary, at binary, seconds binary, counts binary"
    return bucketed(blocks.select("block", "held", "sizes", "codes", "words").mapInPandas(deal, schema), "shard")


def array_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of ``folder``; files of a mounted one are mapped into memory."""
    path = local_path(folder)
    return (fs.LocalFileSystem(use_mmap=True), path) if path.startswith("/") else fs.FileSystem.from_uri(folder)


def write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Arrays of equal length as one file; a task that is tried again writes the same."""
    files, path = array_folder(folder)
    files.create_dir(path)
    table, attempt = pa.table(arrays), f"{path}/{uuid.uuid4().hex}"
    with files.open_output_stream(attempt) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    files.move(attempt, f"{path}/{name}")


def mapped_arrays(folder: str, name: str) -> list[np.ndarray]:
    files, path = array_folder(folder)
    if files.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
        return []
    table = pa.ipc.open_file(files.open_input_file(f"{path}/{name}")).read_all()
    return [column.combine_chunks().to_numpy() for column in table.columns]


def look_up(arrays: list[np.ndarray], wanted: np.ndarray) -> list[np.ndarray]:
    """The values beside each wanted key in arrays sorted by the first one, 0 where it is missing."""
    if not arrays or not len(arrays[0]):
        return [np.zeros(len(wanted), np.int64) for _ in arrays[1:]]
    at = np.minimum(np.searchsorted(arrays[0], wanted), len(arrays[0]) - 1)
    found = arrays[0][at] == wanted
    return [np.where(found, values[at], 0) for values in arrays[1:]]


def summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, with the sums of their values."""
    distinct, which = np.unique(keys, return_inverse=True)
    return [distinct, *(np.bincount(which, weights=v, minlength=len(distinct)).astype(np.int64) for v in values)]


def joined(table: pa.Table, name: str, kind: str = "<u4") -> np.ndarray:
    return np.concatenate([unpacked(data, kind) for data in table.column(name).to_pylist()])


class PairModel(NamedTuple):
    """Where the shards of a model lie, and its totals: tokens, words, kinds of pairs, and how many
    pairs (words) occur (follow different words) once, twice, three and four times or more."""

    folder: str
    shards: int
    tokens: int
    words: int
    kinds: int
    pairs: tuple[int, ...]
    seconds: tuple[int, ...]
    more: int


def classes(counts: np.ndarray) -> list[int]:
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def learn_pairs(dealt: DataFrame, shards: int) -> PairModel:
    """Count the pairs of each shard, then what is known about each word, and write both as sorted arrays."""
    folder = scratch_folder(dealt.sparkSession, "word-pairs")

    def count_pairs(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        counts = joined(rows, "counts")
        seen = counts > 0
        first = np.repeat(joined(rows, "words", "<u8"), joined(rows, "runs"))[seen]
        second = joined(rows, "seconds", "<u8")[seen]
        keys, index, which = np.unique(pair_keys(first, second), return_index=True, return_inverse=True)
        counts = np.bincount(which, weights=counts[seen], minlength=len(keys)).astype(np.int64)
        once = counts == 1
        write_arrays(folder, f"once-{key[0].as_py()}", {"key": keys[once]})
        write_arrays(folder, f"more-{key[0].as_py()}", {"key": keys[~once], "n": counts[~once].astype(np.uint32)})
        words = summed(first[index], counts, counts == 1, counts == 2, counts > 2)
        seconds = summed(second[index], np.ones(len(index)))
        found = []
        for s in range(shards):
            own, own_seconds = ((x[0] & SHORT) % np.uint64(shards) == s for x in (words, seconds))
            if own.any() or own_seconds.any():
                stats = [packed(words[0][own], "<u8"), *(packed(x[own], "<u8") for x in words[1:])]
                found.append([s, *stats, *(packed(x[own_seconds], "<u8") for x in seconds), *([0] * 4 if found else classes(counts))])
        columns = zip(*found, strict=True) if found else [[]] * len(schema)
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, schema.values(), strict=True)], list(schema))

    stats = ["words", "total", "ones", "twos", "more", "seconds", "n"]
    schema = {"home": pa.int32(), **dict.fromkeys(stats, pa.binary()), **{f"c{i}": pa.int64() for i in range(1, 5)}}
    fields = f"home int, {', '.join(f'{name} binary' for name in stats)}, c1 long, c2 long, c3 long, c4 long"
    found = stored(dealt.groupBy("shard").applyInArrow(count_pairs, fields), "words")

    def count_words(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        words = summed(*(joined(rows, name, "<u8") for name in stats[:5]))
        seconds = summed(joined(rows, "seconds", "<u8"), joined(rows, "n", "<u8"))
        write_arrays(folder, f"words-{key[0].as_py()}", dict(zip(stats[:5], words, strict=True)))
        write_arrays(folder, f"seconds-{key[0].as_py()}", dict(zip(stats[5:], seconds, strict=True)))
        totals = [int(words[1].sum()), len(words[0]), int(seconds[1].sum()), *classes(seconds[1]), int((seconds[1] > 2).sum())]
        return pa.table([pa.array([x]) for x in totals], sums)

    sums = ["tokens", "words", "kinds", "s1", "s2", "s3", "s4", "many"]
    counted = stored(found.groupBy("home").applyInArrow(count_words, ", ".join(f"{name} long" for name in sums)), "totals")
    of_words = [x or 0 for x in counted.agg(*(F.sum(name) for name in sums)).first()]
    of_pairs = [x or 0 for x in found.agg(*(F.sum(f"c{i}") for i in range(1, 5))).first()]
    return PairModel(folder, shards, *of_words[:3], tuple(of_pairs), tuple(of_words[3:7]), of_words[7])


def discounts(classes: tuple[int, ...]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from the numbers of things counted once to four times."""
    if not all(classes):
        # Too few data to estimate them.
        return np.array([0, 0.5, 1, 1.5])
    share = classes[0] / (classes[0] + 2 * classes[1])
    return np.array([0, *(np.clip(n - (n + 1) * share * classes[n] / classes[n - 1], 0, n) for n in (1, 2, 3))])


def score_blocks(blocks: DataFrame, dealt: DataFrame, model: PairModel) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, base_score, score) of all documents in ``blocks``."""

    def answer(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, once, more, of_words, of_seconds = None, [], [], [], []
        for batch in batches:
            for row in batch.itertuples():
                if row.shard != shard:
                    shard = row.shard
                    once, more, of_words, of_seconds = (mapped_arrays(model.folder, f"{name}-{shard}") for name in ("once", "more", "words", "seconds"))
                    once = [*once, np.broadcast_to(1, len(once[0]))] if once else [np.empty(0, np.uint64)] * 2
                words = unpacked(row.words, "<u8")
                keys = pair_keys(np.repeat(words, unpacked(row.runs)), unpacked(row.seconds, "<u8"))
                order = np.argsort(keys)
                counts = np.empty(len(keys), np.int64)
                counts[order] = look_up(once, keys[order])[0] + (look_up(more, keys[order]) or [0])[0]
                own = (words & SHORT) % np.uint64(model.shards) == shard
                stats = [*(look_up(of_words, words[own]) or [np.zeros(own.sum())] * 4), *(look_up(of_seconds, words[own] & SHORT) or [np.zeros(own.sum())])]
                known = np.cumsum(unpacked(row.known))[own]
                data = (row.block, row.at, packed(counts), packed(known), packed(np.concatenate(stats), "<u8"))
                yield pd.DataFrame([data], columns=["block", "at", "counts", "known", "stats"])

    answers = dealt.drop("counts").mapInPandas(answer, "block long, at binary, counts binary, known binary, stats binary")
    off, off_second = discounts(model.pairs), discounts(model.seconds)
    classes_of_seconds = np.array([*model.seconds[:2], model.more])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, sizes = unpacked(block.column("codes")[0].as_py()), block.column("sizes")[0].values.to_numpy()
        words = int(tokens.max()) + 1
        first, second, which = word_pairs(tokens, words)
        counts, stats = np.zeros(len(first), np.int64), np.zeros((5, words), np.int64)
        for row in answers.to_pylist():
            counts[np.cumsum(unpacked(row["at"]), dtype=np.uint32)] = unpacked(row["counts"])
            stats[:, unpacked(row["known"])] = unpacked(row["stats"], "<u8").reshape(5, -1)
        total, *kinds, follows = stats
        rest = off_second[1:] @ classes_of_seconds / (model.words + 1)
        alone = (follows - off_second[np.minimum(follows, 3)] + rest) / model.kinds if model.kinds else np.full(words, 1 / (model.words + 1))
        before = np.maximum(total[first], 1)
        own = (counts - off[np.minimum(counts, 3)]) / before
        weight = np.where(total[first] > 0, (off[1:] @ np.array(kinds))[first] / before, 1)
        starts = np.cumsum(sizes) - sizes
        base = np.log10((total + 1) / (model.tokens + model.words + 1))
        per_token = [(total > 0)[tokens].astype(np.int64), base[tokens], np.log10(own + weight * alone[second])[which]]
        known, base, score = (np.add.reduceat(x, starts) for x in per_token)
        return pa.table([block.column("doc_ids")[0].values, block.column("held")[0].values, sizes.astype(np.int64), known, base, score], columns)

    columns = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    schema = f"doc_id {blocks.schema['doc_ids'].dataType.elementType.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    documents = blocks.select("block", "doc_ids", "held", "sizes", "codes").groupBy("block")
    return documents.cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The log10 probability of each text of ``docs`` (doc_id, text, held_out), learned from those not held out.

    Tokens are words and the end of the text. ``score`` comes from the model of
    word pairs, ``base_score`` from single words with one added to each count;
    ``n_known`` counts tokens that training texts hold, ``train_tokens`` all of
    theirs. NULL and empty texts are an end alone; repeated rows count each. The
    perplexity of a text is 10 to the power of -score / n_tokens.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = word_blocks(docs, block_bytes)
    dealt = dealt_pairs(blocks, shards)
    model = learn_pairs(dealt, shards)
    scored = score_blocks(blocks, dealt, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
