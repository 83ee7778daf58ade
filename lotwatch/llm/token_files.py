"""Token ids of a corpus as flat binary files.

Documents lie in ascending order of ``doc_id``. Each partition writes three files: ``.ids`` with the
token ids of its documents one after another as little-endian unsigned 16-bit integers (32-bit for
larger vocabularies), ``.idx`` with the 64-bit offset at which each document starts and, last, the
number of ids, and ``.doc`` with the 64-bit document ids. The ids before a partition are the sum of
the earlier partitions' counts, so partitions are written at the same time and read back by mapping
the files into memory.

A task writes under a name of its own and reports it when it is done. Files of tasks that were lost
or ran twice are named by no row and are never read.
"""

from __future__ import annotations

import json
import os
import string
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwatch.llm.words import WHITE_SPACE, text_buffers, text_slices
from lotwatch.session import new_run_folder
from lotwatch.sources.tables import read_table

END_ID = 2
CACHE_UNITS = 400_000
READ_IDS = 1 << 20
LETTERS = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
# Last bytes of characters that are not white space in any pattern library.
SOLID = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0x8B, 0x9F), *range(0xA1, 0xA8), *range(0xAA, 0xAF),
                                 *range(0xB0, 0xC0)])


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct unit only once.

    A unit is white space and the word after it. A tokenizer that splits at white space treats units
    alike wherever they stand. The usual byte-level pattern also splits between a letter and a
    punctuation mark, so there the marks after a word are a unit of their own.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.code = np.dtype(dtype).char
        self.units: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        rules = json.loads(tokenizer_json)
        pattern = rules["pre_tokenizer"] or {}
        splits_at_marks = (
            rules["normalizer"] is None and pattern.get("type") == "ByteLevel"
            and pattern.get("use_regex", True) and not pattern["add_prefix_space"]
        )
        # Added tokens are found before any splitting, so no unit may begin within one.
        whole = set("".join(token["content"] for token in rules["added_tokens"]).encode())
        self.white = np.isin(np.arange(256), list(set(WHITE_SPACE) - whole))
        self.marks = np.isin(np.arange(256), list(set(string.punctuation.encode()) - whole)) & splits_at_marks

    def _starts(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First byte of each unit. Every text that isn't empty begins one."""
        padded = np.append(np.zeros(2, np.uint8), data)
        lead, last = padded[:-2], padded[1:-1]
        # Of the characters of two bytes, those from U+00C0 are no white space, and those up to U+027F
        # are letters but for the signs of multiplication and division.
        solid = SOLID[last] | ((lead >= 0xC3) & (lead < 0xE0))
        letter = LETTERS[last] | ((lead == 0xC3) & (last != 0x97) & (last != 0xB7)) | ((lead > 0xC3) & (lead < 0xCA))
        begins = (self.white[data] & solid) | (self.marks[data] & letter)
        begins[at[:-1][np.diff(at) > 0]] = True
        return np.flatnonzero(begins)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text, the same as for encoding it as a whole; null is empty."""
        if len(self.units) > CACHE_UNITS:
            # Units that are met again move on; the others are forgotten the next time.
            self.units, self.earlier = {}, self.units
        data, at = text_buffers(texts)
        starts = self._starts(data, at)
        units = pa.Array.from_buffers(
            pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        unmet = [unit for unit in distinct if unit not in self.units]
        self.units.update((unit, self.earlier[unit]) for unit in unmet if unit in self.earlier)
        new = [unit for unit in unmet if unit not in self.earlier]
        for unit, found in zip(
            new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True
        ):
            self.units[unit] = array(self.code, found.ids).tobytes()
        ids = pa.array([self.units[unit] for unit in distinct], pa.large_binary()).take(units.indices)
        _, offsets, packed = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, at)].tolist()
        packed = memoryview(packed or b"")
        return [bytes(packed[first:end]) for first, end in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, dtype: str) -> Encoder:
    """One encoder per worker process, whose tasks share what it has encoded."""
    return Encoder(tokenizer_json, dtype)


def _write(folder: str, tokenizer_json: str, dtype: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(tokenizer_json, dtype)
        end = np.array([end_id], dtype).tobytes()
        part = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex}"
        lengths, documents = [], []
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in text_slices(batches):
                for ids in encoder.encode(batch["text"]):
                    out.write(ids + end)
                    lengths.append((len(ids) + len(end)) // len(end))
                documents.append(batch["doc_id"].fill_null(-1).to_numpy())
        offsets = np.append(0, np.cumsum(lengths, dtype=np.int64)).astype("<i8")
        for suffix, values in (("idx", offsets), ("doc", np.concatenate(documents or [offsets[:0]]))):
            with store.open_output_stream(f"{path}/{name}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "name": [name], "documents": [len(lengths)], "ids": [int(offsets[-1])]}
        )

    return write


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID
) -> DataFrame:
    """Encode every text, add ``end_id`` after each, and write the files to a new folder.

    Returns a row per partition, in order: part, name (of its files, without suffix), documents,
    ids, and ``base``, the number of ids before it. Null texts count as empty and have the end id
    only. Documents without an id come first and are written with id -1; rows with equal ids are
    neighbours in any order. An empty table gives parts without documents. Other columns are not
    read.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = "<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    parts = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(_write(folder, tokenizer.to_str(), dtype, end_id),
                    "part long, name string, documents long, ids long")
        .checkpoint()
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("ids").over(before), F.lit(0)).cast("long")
    return parts.select("*", base.alias("base"), F.lit(dtype).alias("dtype"))


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's values: mapped into memory where the store is a file system, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            file = f"{path}/{part['name']}"
            offsets, documents = _mapped(store, f"{file}.idx", "<i8"), _mapped(store, f"{file}.doc", "<i8")
            ids = _mapped(store, f"{file}.ids", part["dtype"])
            row = 0
            while row < len(documents):
                stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + READ_IDS)) - 1)
                own = range(row, min(stop, len(documents)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": documents[own.start : own.stop],
                    "start": part["base"] + offsets[own.start : own.stop],
                    "ids": [ids[offsets[i] : offsets[i + 1]].astype("<u4").tobytes() for i in own],
                })
                row = own.stop

    return read


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Documents of the files: doc_id, start (ids before it) and ids, packed as unsigned 32-bit."""
    return parts.select("name", "base", "dtype").repartition("name").mapInArrow(
        _read(folder), "doc_id long, start long, ids binary"
    )


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and describe each document's ids."""
    folder = new_run_folder(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file)
    return read_token_files(parts, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
