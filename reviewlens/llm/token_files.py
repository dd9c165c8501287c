"""Write a corpus as token ids in Arrow files of equal-length sequences, and read them back.

Documents are put in order of their id and encoded; each one ends with the
end id. The ids of a file form one stream that is cut into sequences of equal
length. A record batch holds them as two fixed-size-list columns, ``ids`` and
``mask``, which is false for the padding of a file's last sequence. A third
column, ``documents``, lists the documents that end in each sequence and
where. All batches but the last have the same number of rows, so any sequence
is found by two divisions and used where it lies in a mapped file.

Each task writes its own files under new names and reports them. The table
``files`` beside them lists those of the tasks that count; what a lost or
repeated task left behind is in no list and never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import map_batches
from reviewlens.llm.words import Words, text_slices

# Ids in a sequence, sequences in a record batch, and ids in a file before the next one begins.
SEQUENCE = 2048
BATCH_SEQUENCES = 256
FILE_IDS = 1 << 26

# Between words.
BLANKS = b" \t\n\r"
# Kinds of ASCII characters: letters 1, digits 2, symbols 3. Apostrophes begin endings such as 's, and bars
# stand in special tokens, so neither separates anything; nor does what isn't ASCII.
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[c for c in range(0x21, 0x7F) if c not in b"'|"]] = 3
KINDS[list(range(0x30, 0x3A))] = 2
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
PLAIN = bytes(np.flatnonzero(KINDS).tolist())
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
# Text bytes that are encoded at once; most pieces of a longer slice repeat.
SLICE_BYTES = 1 << 21
# Ids that an encoder remembers before it starts anew.
MEMORY = 1 << 23

FILES = "file string, partition int, part int, sequences long, tokens long, documents long"


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of consecutive spans, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Encoder:
    """Token ids of texts under a vocabulary that lower-cases, drops white space and never joins letters, digits and symbols.

    Such a vocabulary gives a text the ids of its pieces, so each distinct
    piece is encoded once and remembered. Its tokens at the end of a word have
    the suffix ``</w>``.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.id_type = pa.uint16() if self._tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        self._closes = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._closes[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._end = end_id
        self._forget()

    def _forget(self) -> None:
        """Remember nothing but the end id, as piece 0."""
        self._known: dict[bytes, int] = {}
        self._ids = np.array([self._end], dtype=np.uint32)
        self._begin = np.array([0, 1], dtype=np.int64)

    def _encoded(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and their number per text."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=lengths.sum()), lengths

    def _learn(self, pieces: list[bytes]) -> None:
        # A piece of letters, one digit or symbols is one word, so many go together and word ends part them again.
        plain = [p for p in pieces if not p.translate(None, PLAIN)]
        others = [p for p in pieces if p.translate(None, PLAIN)]
        ids, _ = self._encoded([b" ".join(plain[k : k + 256]) for k in range(0, len(plain), 256)])
        lengths = np.diff(np.flatnonzero(self._closes[ids]), prepend=-1)
        if len(lengths) != len(plain):
            raise ValueError("the vocabulary joins or splits words")
        more_ids, more_lengths = self._encoded(others)
        count = len(self._begin) - 1
        self._known.update(zip(plain + others, range(count, count + len(pieces)), strict=True))
        self._ids = np.concatenate((self._ids, ids, more_ids))
        self._begin = np.concatenate((self._begin, self._begin[-1] + np.cumsum(np.concatenate((lengths, more_lengths)))))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive texts, each with the end id, and their number per text."""
        if b"<|" not in data.tobytes():  # special tokens are told apart by case
            data = LOWER[data]
        kinds = KINDS[data]
        cuts = np.flatnonzero((kinds[1:] > 0) & (kinds[:-1] > 0) & ((kinds[1:] != kinds[:-1]) | (kinds[1:] == 2))) + 1
        pieces = Words(data, np.union1d(offsets, cuts), BLANKS)
        codes, distinct = pieces.codes()
        if len(self._ids) > MEMORY:
            self._forget()
        new = [p for p in distinct if p not in self._known]
        if new:
            self._learn(new)
        known = np.fromiter(map(self._known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        last = np.searchsorted(pieces.starts, offsets[1:])
        codes = np.insert(known[codes], last, 0)
        sizes = np.diff(self._begin)[codes]
        ids = self._ids[spans(self._begin[codes], sizes)]
        return ids, np.diff(np.cumsum(sizes)[last + np.arange(len(last))], prepend=0)


class SequenceWriter:
    """Writes a stream of documents into one file."""

    def __init__(self, folder: str, name: str, doc_type: pa.DataType, id_type: pa.DataType, sequence: int, rows: int):
        self.path = f"{folder}/{name}"
        system, path = fs.FileSystem.from_uri(self.path)
        self._sequence, self._rows, self._dtype = sequence, rows, id_type.to_pandas_dtype()
        self._document = pa.struct([("doc_id", doc_type), ("end", pa.int32())])
        self._schema = pa.schema([("ids", pa.list_(id_type, sequence)), ("mask", pa.list_(pa.bool_(), sequence)), ("documents", pa.list_(self._document))])
        self._sink = system.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, self._schema)
        self._ids: list[np.ndarray] = []
        self._docs = [pa.array([], doc_type)]
        self._ends = [np.zeros(0, dtype=np.int64)]  # counted from the first waiting id
        self._waiting = 0
        self.tokens = self.documents = self.sequences = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append whole documents."""
        self._ids.append(ids.astype(self._dtype))
        self._docs.append(doc_ids)
        self._ends.append(self._waiting + np.cumsum(lengths))
        self._waiting += len(ids)
        self.tokens += len(ids)
        self.documents += len(doc_ids)
        if self._waiting >= self._rows * self._sequence:
            self._write(self._waiting - self._waiting % (self._rows * self._sequence))

    def _write(self, count: int) -> None:
        """Write the first ``count`` waiting ids, padded to whole sequences."""
        ids, docs, ends = np.concatenate(self._ids), pa.concat_arrays(self._docs), np.concatenate(self._ends)
        rows = -(-count // self._sequence)
        in_row = np.searchsorted(ends, np.arange(rows + 1) * self._sequence, side="right")
        done = in_row[-1]
        self._ids, self._docs, self._ends, self._waiting = [ids[count:]], [docs.slice(done)], [ends[done:] - count], len(ids) - count
        places = pa.array((ends[:done] - 1) % self._sequence + 1, pa.int32())
        batch = pa.RecordBatch.from_arrays(
            [
                pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids[:count], (0, rows * self._sequence - count))), self._sequence),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * self._sequence) < count), self._sequence),
                pa.ListArray.from_arrays(pa.array(in_row, pa.int32()), pa.StructArray.from_arrays([docs.slice(0, done), places], fields=list(self._document))),
            ],
            schema=self._schema,
        )
        for at in range(0, rows, self._rows):
            self._writer.write_batch(batch.slice(at, self._rows))
        self.sequences += rows

    def close(self) -> None:
        if self._waiting:
            self._write(self._waiting)
        self._writer.close()
        self._sink.close()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, sequence: int = SEQUENCE, rows: int = BATCH_SEQUENCES, file_ids: int = FILE_IDS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into new files under ``path``, in ascending order of ``doc_id``.

    ``path`` is a new folder that all executors reach. ``tokenizer_file`` is a
    vocabulary of the tokenizers library as :class:`Encoder` takes it; the
    driver reads it. A sequence has ``sequence`` ids and a record batch ``rows``
    sequences; a file ends with the document that takes it to ``file_ids`` or
    soon after. Null and empty texts give the end id alone. Null ids come first;
    repeated ids are ordered by a hash of their text and equal rows all stay.
    An empty table gives no files.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, part = None, None, 0
        partition = TaskContext.get().partitionId()

        def finish() -> pa.RecordBatch:
            writer.close()
            row = {"file": writer.path, "partition": partition, "part": part, "sequences": writer.sequences, "tokens": writer.tokens, "documents": writer.documents}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([("file", pa.string()), ("partition", pa.int32()), ("part", pa.int32()), ("sequences", pa.int64()), ("tokens", pa.int64()), ("documents", pa.int64())]))

        for batch in batches:
            for some, data, offsets in text_slices(batch, size=SLICE_BYTES):
                if encoder is None:
                    encoder = Encoder(vocabulary, end_id)
                if writer is None:
                    fs.FileSystem.from_uri(path)[0].create_dir(fs.FileSystem.from_uri(path)[1], recursive=True)
                    writer = SequenceWriter(path, f"ids-{partition:05d}-{part:04d}-{uuid.uuid4().hex}.arrow", some.column("doc_id").type, encoder.id_type, sequence, rows)
                writer.add(some.column("doc_id"), *encoder.encode(data, offsets))
                if writer.tokens >= file_ids:
                    yield finish()
                    writer, part = None, part + 1
        if writer is not None:
            yield finish()

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    map_batches(ordered, write, FILES).write.parquet(f"{path}/files")


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` in order, with ``start``, the number of ids before each.

    One row per file of about ``FILE_IDS`` ids, so a single task adds them up.
    """
    files = spark.read.schema(FILES).parquet(f"{path}/files")
    before = F.sum("tokens").over(Window.orderBy("partition", "part")) - F.col("tokens")
    return files.withColumn("start", before)


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file of sequences; a local one is mapped into memory and not read ahead."""
    system, name = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name))


class Sequences:
    """Random access to the sequences of one file, without copying them."""

    def __init__(self, path: str):
        self._file = open_file(path)
        count = self._file.num_record_batches
        self._rows = self._file.get_batch(0).num_rows if count else 0
        self._length = (count - 1) * self._rows + self._file.get_batch(count - 1).num_rows if count else 0

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of one sequence, as views of the file's own bytes."""
        if not 0 <= number < self._length:
            raise IndexError(number)
        batch = self._file.get_batch(number // self._rows)
        row = number % self._rows
        return batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values


def _documents(path: str, start: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Per record batch: the documents that end in it, the first id of each and one past the last, and their ids."""
    file = open_file(path)
    rest = np.zeros(0, dtype="<u4")
    for number in range(file.num_record_batches):
        batch = file.get_batch(number)
        ids, mask, documents = (batch.column(name).flatten() for name in ("ids", "mask", "documents"))
        row = np.repeat(np.arange(batch.num_rows), batch.column("documents").value_lengths().to_numpy())
        ends = len(rest) + row * batch.schema.field("ids").type.list_size + documents.field("end").to_numpy()
        bounds = np.concatenate(([0], ends))
        ids = np.concatenate((rest, ids.to_numpy()[: mask.true_count].astype("<u4")))
        yield documents.field("doc_id"), start + bounds, ids[: bounds[-1]]
        start, rest = start + bounds[-1], ids[bounds[-1] :]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit little-endian integers, the end id included. Each file is read by
    one task, a record batch at a time.
    """
    files = token_files(spark, path).select("file", "start")
    count = files.count()
    if not count:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids binary")
    doc_type = open_file(files.first()["file"]).schema.field("documents").type.value_type.field("doc_id").type

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for doc_ids, bounds, ids in _documents(row["file"], row["start"]):
                    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc_ids), [None, pa.py_buffer(4 * (bounds - bounds[0])), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(bounds[:-1]), pa.array(np.diff(bounds)), texts.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    from pyspark.sql.pandas.types import from_arrow_type

    schema = f"doc_id {from_arrow_type(doc_type).simpleString()}, start long, n_tokens long, ids binary"
    return map_batches(files.repartition(count), read, schema)
