"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are put in order of their key, encoded, and cut into sequences of one length;
a document may go on in the next sequence. Each file is in Arrow's IPC file format with
record batches of a fixed number of sequences, so the place of any sequence follows from
its number, and a reader maps the file and gets ids and masks without copying. Columns:

- ``ids``: fixed-size list of the smallest unsigned type that holds the vocabulary;
- ``mask``: fixed-size list of booleans, false where the file's last sequence is filled up;
- ``documents``: key, first position in the file, and number of ids of every document that
  starts in this sequence.

Each task writes one file, a record batch at a time, under a name that depends only on its
place in the order. A repeated task replaces the file by an equal one.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyroll.llm.storage import checkpointed

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 128
TEXT_BYTES = 4 << 20
WORDS_AT_ONCE = 1000
MOST_WORDS = 1_000_000  # remembered at a time by one task


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it that a URI or a plain path names."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (
        fs.LocalFileSystem(), uri)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``TEXT_BYTES`` of text in its last column, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy()
        group = (np.cumsum(sizes.astype(np.int64)) - sizes) // TEXT_BYTES
        begins = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)


class Encoder:
    """Token ids of texts by a tokenizer given as its JSON definition.

    With ``by_word``, each distinct word reaches the tokenizer once, and its ids are
    remembered. That needs a tokenizer that drops white space, ignores case and never joins
    letters with a full stop or comma; the result is then the same as for whole texts.
    """

    def __init__(self, definition: str, by_word: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = by_word
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, self.type), np.zeros(0, np.int64)
        self.starts = self.lengths

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        found = [e.ids for text in texts
                 for e in self.tokenizer.encode_batch_fast([text], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), self.type, int(lengths.sum())), lengths

    def learn(self, words: list[str]) -> None:
        """Encode new words, many in one text, and tell by the offsets which ids are whose."""
        ids, lengths = [self.ids], [self.lengths]
        for begin in range(0, len(words), WORDS_AT_ONCE):
            some = words[begin:begin + WORDS_AT_ONCE]
            starts = np.cumsum([0, *[len(word) + 1 for word in some]])
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            offsets = np.fromiter((offset[0] for offset in found.offsets), np.int64, len(found))
            owners = np.searchsorted(starts, offsets, side="right") - 1
            ids.append(np.array(found.ids, self.type))
            lengths.append(np.bincount(owners, minlength=len(some)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return self.whole(texts.to_pylist())
        # Fewer distinct words, same ids. The names of special tokens keep their case.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,])", r"\1 \2")
        lists = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))
        # A text with white space at an end, and an empty one, give empty words: they have no ids.
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > MOST_WORDS:
            self.forget()
        if new := [word for word in distinct if word not in self.known]:
            self.learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        at = numbers[words.indices.to_numpy()]
        sizes, starts = self.lengths[at], self.starts[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        spread = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
        return self.ids[spread], np.diff(ends[bounds])


class SequenceWriter:
    """Collects documents and writes them as record batches of whole sequences."""

    def __init__(self, sink: pa.NativeFile, ids: np.dtype, key: pa.DataType, length: int) -> None:
        documents = pa.struct([("key", key), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(ids), length)),
                                 ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(documents))])
        self.writer = ipc.new_file(sink, self.schema)
        self.length, self.type = length, ids
        self.waiting, self.written, self.total = [], 0, 0
        self.documents = []

    def add(self, key: object, ids: np.ndarray) -> None:
        self.documents.append({"key": key, "start": self.total, "n_tokens": len(ids)})
        self.waiting.append(ids)
        self.total += len(ids)
        if self.total - self.written >= self.length * SEQUENCES_PER_BATCH:
            self.flush(SEQUENCES_PER_BATCH)

    def flush(self, sequences: int) -> None:
        """Write all complete batches of so many sequences; keep the rest."""
        ids = np.concatenate([*self.waiting, np.zeros(0, self.type)])
        size = sequences * self.length
        while len(ids) >= size > 0:
            self.write(ids[:size], size)
            ids = ids[size:]
        self.waiting = [ids]

    def write(self, ids: np.ndarray, real: int) -> None:
        rows = len(ids) // self.length
        here = [d for d in self.documents if d["start"] < self.written + len(ids)]
        self.documents = self.documents[len(here):]
        sequence = np.array([(d["start"] - self.written) // self.length for d in here], dtype=np.int64)
        offsets = np.searchsorted(sequence, np.arange(rows + 1)).astype(np.int32)
        type_ = self.schema.field("documents").type
        self.writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < real), self.length),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(here, type_.value_type))], schema=self.schema))
        self.written += real

    def close(self) -> None:
        """Write what is left, its last sequence filled up with zeros."""
        ids = np.concatenate([*self.waiting, np.zeros(0, self.type)])
        if len(ids):
            self.write(np.concatenate([ids, np.zeros(-len(ids) % self.length, self.type)]), len(ids))
        self.writer.close()


def write_token_files(docs: DataFrame, key_col: str, text_col: str, tokenizer: str, folder: str,
                      end_id: int, length: int = SEQUENCE, by_word: bool = False) -> DataFrame:
    """Encode every text, add ``end_id`` to each, and write all ids in order of the key.

    ``tokenizer`` is the JSON definition of a tokenizer of the ``tokenizers`` library, and
    ``folder`` a folder that all executors reach. A null text counts as empty. Null keys
    come first; rows that share a key follow each other by text. Other columns are
    ignored. An empty table gives no file.

    Returns ``file`` and ``n_tokens`` for each file; files in order of name hold the corpus
    in order.
    """
    rows = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    # Rows that share a key, or are equal, are told apart, so that they can't fill one task.
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text"), F.col("row")]
    ordered = (rows.select("key", F.monotonically_increasing_id().alias("row"), "text")
               .repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text"))
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = runs(batches)
        first = next(batches, None)
        if first is None:
            return
        encoder = Encoder(definition.value, by_word)
        system, path = located(folder)
        name = f"part-{TaskContext.get().partitionId():06d}.arrow"
        system.create_dir(path, recursive=True)
        unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
        with system.open_output_stream(unfinished) as sink:
            writer = SequenceWriter(sink, encoder.type, first.column(0).type, length)
            for batch in chain([first], batches):
                ids, lengths = encoder.encode(batch.column(1))
                ends = np.cumsum(lengths)
                for key, begin, end in zip(batch.column(0).to_pylist(), ends - lengths, ends):
                    writer.add(key, np.append(ids[begin:end], encoder.type(end_id)))
            writer.close()
        system.move(unfinished, f"{path}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "n_tokens": [writer.total]})

    return checkpointed(ordered.mapInArrow(write, "file string, n_tokens long"))


class SequenceFile:
    """Random access to the sequences of one file. A local file is mapped, not copied."""

    def __init__(self, uri: str) -> None:
        system, path = located(uri)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))

    def batch(self, number: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Ids as a matrix of sequences, masks, and documents of record batch ``number``."""
        batch = self.reader.get_batch(number)
        ids = batch.column("ids")
        return (ids.flatten().to_numpy(zero_copy_only=True).reshape(len(ids), -1), batch.column("mask"),
                batch.column("documents"))

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence of the file."""
        ids, masks, _ = self.batch(number // SEQUENCES_PER_BATCH)
        return ids[number % SEQUENCES_PER_BATCH], masks[number % SEQUENCES_PER_BATCH].values

    def documents(self) -> Iterator[tuple[object, int, Iterator[np.ndarray]]]:
        """Key, start in the file, and ids in parts, of every document in order."""
        def parts(start: int, size: int) -> Iterator[np.ndarray]:
            for number in count(start // batch_size):
                if size <= 0:
                    return
                begin = start - number * batch_size
                part = self.batch(number)[0].ravel()[begin:begin + size]
                yield part
                start, size = start + len(part), size - len(part)

        if self.reader.num_record_batches:
            batch_size = self.batch(0)[0].shape[1] * SEQUENCES_PER_BATCH
        for number in range(self.reader.num_record_batches):
            for document in self.batch(number)[2].flatten().to_pylist():
                yield document["key"], document["start"], parts(document["start"], document["n_tokens"])


def read_documents(spark: SparkSession, files: DataFrame, key_type: str) -> DataFrame:
    """Per document of token files: key, ``start`` among all ids, ``n_tokens``, and ``ids_crc32``,
    the unsigned CRC-32 of its ids as little-endian 32-bit integers.

    ``files`` is what :func:`write_token_files` returned: one small row per file.
    """
    starts, total = [], 0
    for row in files.orderBy("file").collect():
        starts.append((row["file"], total))
        total += row["n_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(*(c.to_pylist() for c in batch.columns)):
                found = []
                for key, start, parts in SequenceFile(uri).documents():
                    size = checksum = 0
                    for part in parts:
                        size += len(part)
                        checksum = zlib.crc32(part.astype("<u4").tobytes(), checksum)
                    found.append((key, before + start, size, checksum))
                    if len(found) == 10000:
                        yield rows(found)
                        found = []
                yield rows(found)

    schema = f"key {key_type}, start long, n_tokens long, ids_crc32 long"
    empty = spark.createDataFrame([], schema)
    arrow_schema = to_arrow_schema(empty.schema)

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, row)) for row in found],
                                          schema=arrow_schema)

    if not starts:
        return empty
    listed = spark.createDataFrame(starts, "file string, before long")
    return listed.repartition(len(starts), "file").mapInArrow(read, schema)
