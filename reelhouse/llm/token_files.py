"""Token ids as length-delimited binary records.

A data file is a run of records, one per document, all little-endian:

    u64  payload length in bytes
    u32  masked CRC-32 of the eight length bytes
    ...  payload: the token ids, u16 if the vocabulary allows it, else u32
    u32  masked CRC-32 of the payload

A mask rotates a checksum right by 15 bits and adds 0xA282EAD8, so that a
checksum of data which itself holds checksums stays sound.  Beside each
``<n>.records`` file lies ``<n>.offsets`` with an i64 document id and the u64
position of each record, for readers that visit records in shuffled order.
File numbers follow the order of document ids.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelhouse.llm.common import stored, table, worker_cache, worker_model
from reelhouse.session import new_work_dir

END_ID = 1
NO_ID = -(1 << 63)
CACHED_WORDS = 1_000_000
CHARACTERS_AT_ONCE = 2_000_000


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around a payload."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def read_record(file) -> bytes | None:
    """The next record's payload, None at the end of the file.  Raises
    ValueError when a length or a checksum is wrong."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    payload = file.read(struct.unpack("<Q", head[:8])[0])
    if struct.pack("<I", masked_crc(payload)) != file.read(4):
        raise ValueError("damaged record")
    return payload


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


def id_width(vocabulary: int) -> int:
    """Bytes that an id of a vocabulary of this size takes."""
    return 2 if vocabulary <= 1 << 16 else 4


class WordEncoder:
    """Whole texts as ids, through a tokenizer that never joins words across
    spaces.  Each distinct word is encoded once per worker."""

    def __init__(self, tokenizer_json: str):
        self.name = f"words-{zlib.crc32(tokenizer_json.encode())}"
        self.tokenizer = worker_model(self.name, lambda: self.load(tokenizer_json))
        self.width = id_width(self.tokenizer.get_vocab_size())

    @staticmethod
    def load(tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        return tokenizer

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, little-endian, ``width`` bytes each."""
        known = worker_cache(self.name, CACHED_WORDS)
        split = [(text or "").encode().lower().replace(b"\n", b" ").split(b" ") for text in texts]
        new = list(set().union(*split).difference(known))
        found = self.tokenizer.encode_batch_fast(list(map(bytes.decode, new)), add_special_tokens=False)
        code = "H" if self.width == 2 else "I"
        known.update(zip(new, (struct.pack(f"<{len(ids)}{code}", *ids) for ids in (x.ids for x in found))))
        return [b"".join(map(known.__getitem__, words)) for words in split]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, *, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, append ``end_id``, and write the records in
    ascending order of id (a whole number).  Returns one row per file:
    ``file``, ``records``, ``ids`` and the ``width`` of an id in bytes.  NULL
    texts count as empty; NULL ids come first.  The tokenizer must lower-case
    and split at spaces and line breaks.

    Each task writes under a name of its own and then renames, so a repeated
    task replaces its file with an equal one."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        name, own = f"{TaskContext.get().partitionId():07d}", uuid.uuid4().hex
        encoder = WordEncoder(tokenizer.value)
        end = end_id.to_bytes(encoder.width, "little")
        records = ids = position = 0
        with (store.open_output_stream(f"{root}/.{own}.records") as data,
              store.open_output_stream(f"{root}/.{own}.offsets") as offsets):
            for batch in batches:
                length = batch["text"].map(lambda text: len(text or ""))
                for _, part in batch.groupby(length.cumsum() // CHARACTERS_AT_ONCE):
                    for key, payload in zip(part["id"], encoder.encode(list(part["text"]))):
                        record = frame(payload + end)
                        data.write(record)
                        offsets.write(struct.pack("<qQ", key, position))
                        position += len(record)
                        records += 1
                        ids += len(payload) // encoder.width + 1
        for kind in ("records", "offsets"):
            store.move(f"{root}/.{own}.{kind}", f"{root}/{name}.{kind}")
        yield pd.DataFrame({"file": [name], "records": [records], "ids": [ids], "width": [encoder.width]})

    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id")
    ordered = documents.select(key, F.col(text_column).alias("text")).repartitionByRange("id")
    return ordered.sortWithinPartitions("id").mapInPandas(write, "file string, records long, ids long, width int")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read records back, checking every checksum: one row per document with
    ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as u32).  ``files`` is what ``write_token_files`` returned, stored."""
    before = F.sum("ids").over(W.orderBy("file").rowsBetween(W.unboundedPreceding, -1))
    numbered = files.where("records > 0").select("file", "width", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(folder)
        for name, width, start in (row for batch in batches for row in batch.itertuples(index=False)):
            with store.open_input_stream(f"{root}/{name}.offsets") as file:
                index = np.frombuffer(file.read(), dtype=[("id", "<i8"), ("position", "<u8")])
            found = []
            with store.open_input_stream(f"{root}/{name}.records", buffer_size=1 << 20) as file:
                while (payload := read_record(file)) is not None:
                    ids = np.frombuffer(payload, f"<u{width}")
                    found.append((start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
            if len(found) != len(index):
                raise ValueError(f"{name}: {len(found)} records, {len(index)} offsets")
            out = pd.DataFrame(found, columns=["start", "n_tokens", "ids_crc32"])
            out.insert(0, "id", pd.Series(index["id"]).astype("Int64").mask(index["id"] == NO_ID))
            yield out

    return numbered.repartition(max(1, files.count()), "file").mapInPandas(
        read, "id long, start long, n_tokens long, ids_crc32 long")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to record files and describe what they hold."""
    return token_id_records(table(spark, folder, "documents"))


def token_id_records(documents: DataFrame) -> DataFrame:
    """``documents`` written as record files in the shared work folder, with
    the word tokenizer of folder ``TOKENIZER_DIR``, and read back."""
    folder = new_work_dir(documents.sparkSession, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = stored(write_token_files(documents, folder, tokenizer), "token-file-list")
    return read_token_files(files, folder).withColumnRenamed("id", "doc_id")
