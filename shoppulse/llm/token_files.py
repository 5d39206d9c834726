"""Token ids in binary files: fixed-width bit packing with block offsets.

A file holds the token ids of consecutive documents. Every id takes the same
number of bits, the least that the vocabulary needs. Ids lie in blocks that
start on a byte, so any range of ids is read by unpacking only its blocks.

Layout, little-endian: the packed blocks; the byte offset of each block and
the end of the last (unsigned 64-bit); the document ids and the place of each
document's first id plus the end (signed 64-bit); then the footer: number of
blocks, documents and ids, ids in a block, bits of an id, and the magic
number (signed 64-bit each).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.pieces import largest_id, library_encoder
from shoppulse.llm.ranges import range_starts, shuffle_partitions
from shoppulse.session import new_work_dir, with_scheme

BLOCK_IDS = 1 << 16
MAGIC = 0x5344494B4F54
FOOTER = np.dtype([(n, "<i8") for n in ("blocks", "documents", "ids", "block_ids", "bits", "magic")])


def bits_needed(vocabulary: int) -> int:
    """Bits that hold every id below the vocabulary's size."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a run of bits-wide little-endian integers, padded to whole bytes."""
    octets = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first count ids of a packed run, as unsigned 32-bit integers."""
    octets = np.zeros((count, 4), np.uint8)
    raw = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        octets[:, : bits // 8] = raw[: count * bits // 8].reshape(count, bits // 8)
    else:
        flags = np.zeros((count, 32), np.uint8)
        flags[:, :bits] = np.unpackbits(raw, count=count * bits, bitorder="little").reshape(count, bits)
        octets = np.packbits(flags, axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


def _open(path: str):
    """The file system of a path or URI, as pyarrow knows it, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Writes one file, block by block; nothing but the current block and the index stays in memory."""

    def __init__(self, path: str, bits: int, block_ids: int = BLOCK_IDS):
        store, place = _open(path)
        store.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self.out = store.open_output_stream(place)
        self.bits, self.block_ids = bits, block_ids
        self.offsets, self.doc_ids, self.starts = [0], [], [0]
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def _write(self, ids: np.ndarray) -> None:
        for at in range(0, len(ids), self.block_ids):
            data = pack(ids[at : at + self.block_ids], self.bits)
            self.out.write(data)
            self.offsets.append(self.offsets[-1] + len(data))

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.block_ids:
            ready = np.concatenate(self.waiting)
            whole = len(ready) // self.block_ids * self.block_ids
            self._write(ready[:whole])
            self.waiting, self.held = [ready[whole:]], len(ready) - whole

    def close(self) -> int:
        """Finish the file; returns its number of ids."""
        if self.held:
            self._write(np.concatenate(self.waiting))
        for part, kind in ((self.offsets, "<u8"), (self.doc_ids, "<i8"), (self.starts, "<i8")):
            self.out.write(np.array(part, kind).tobytes())
        counts = (len(self.offsets) - 1, len(self.doc_ids), self.starts[-1], self.block_ids, self.bits, MAGIC)
        self.out.write(np.array([counts], FOOTER).tobytes())
        self.out.close()
        return self.starts[-1]


class TokenFile:
    """Random access to the ids of a file."""

    def __init__(self, path: str):
        store, place = _open(path)
        self.file = store.open_input_file(place)
        end = self.file.size() - FOOTER.itemsize
        self.footer = np.frombuffer(self.file.read_at(FOOTER.itemsize, end), FOOTER)[0]
        if self.footer["magic"] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        blocks, documents = int(self.footer["blocks"]), int(self.footer["documents"])
        index = self.file.read_at(8 * (blocks + 2 * documents + 2), end - 8 * (blocks + 2 * documents + 2))
        self.offsets = np.frombuffer(index, "<u8", blocks + 1).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", documents, 8 * (blocks + 1))
        self.starts = np.frombuffer(index, "<i8", documents + 1, 8 * (blocks + 1 + documents))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids start to stop (not included), reading only the blocks that hold them."""
        if stop <= start:
            return np.empty(0, np.uint32)
        size, bits = int(self.footer["block_ids"]), int(self.footer["bits"])
        first, last = start // size, (stop - 1) // size
        data = self.file.read_at(int(self.offsets[last + 1] - self.offsets[first]), int(self.offsets[first]))
        parts = []
        for b in range(first, last + 1):
            count = min(size, int(self.footer["ids"]) - b * size)
            at = int(self.offsets[b] - self.offsets[first])
            parts.append(unpack(data[at : at + -(-count * bits // 8)], count, bits))
        return np.concatenate(parts)[start - first * size : stop - first * size]

    def documents(self, at_once: int = 16 * BLOCK_IDS) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, place of its first id, its ids) in file order, reading many documents at once."""
        i, n = 0, len(self.doc_ids)
        while i < n:
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + at_once, side="right")) - 1)
            j = min(j, n)
            ids = self.ids(int(self.starts[i]), int(self.starts[j]))
            for k in range(i, j):
                yield int(self.doc_ids[k]), int(self.starts[k]), ids[self.starts[k] - self.starts[i] : self.starts[k + 1] - self.starts[i]]
            i = j


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files, in ascending doc_id order.

    docs has doc_id and text (null: empty); other columns are not read. Every
    text is encoded whole and ends in end_id; rows with equal doc_id follow
    each other. Returns one row per file, in the order of their first
    documents: file, path, documents, ids, and start, the number of ids in all
    earlier files. An empty table gives no files.

    A task writes under a name of its own, and only files of finished tasks
    are listed, so a lost executor leaves at most files that nothing names.
    """
    spark = docs.sparkSession
    # Executors open the files without Spark, which alone knows the default file system of a path.
    folder = with_scheme(spark, folder or new_work_dir(spark, "token-files"))
    n = shuffle_partitions(docs)
    starts = range_starts(docs, "doc_id", n)
    bits = bits_needed(max(largest_id(tokenizer), end_id) + 1)

    bounds, lowest = np.array(starts[1:], np.int64), np.iinfo(np.int64).min

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = library_encoder(tokenizer, False)
        last = np.array([end_id], np.uint32)
        for batch in batches:
            packed = [(len(ids) + 1, pack(np.append(ids, last), bits)) for ids in encoder.texts(batch["text"].tolist())]
            rows = pd.DataFrame(packed, columns=["n", "packed"])
            file = np.searchsorted(bounds, batch["doc_id"].fillna(lowest).to_numpy(np.int64), side="right")
            yield rows.assign(file=file, doc_id=batch["doc_id"].to_numpy())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, done, number, path = None, [], None, ""
        for batch in batches:
            for file, doc_id, n_ids, data in zip(batch["file"], batch["doc_id"], batch["n"], batch["packed"]):
                if file != number:
                    if writer:
                        done.append((number, path, len(writer.doc_ids), writer.close()))
                    number, path = file, f"{folder}/{file:06d}-{uuid.uuid4().hex}.ids"
                    writer = TokenFileWriter(path, bits)
                writer.add(doc_id, unpack(data, n_ids, bits))
        if writer:
            done.append((number, path, len(writer.doc_ids), writer.close()))
        yield pd.DataFrame(done, columns=["file", "path", "documents", "ids"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    packed = rows.mapInPandas(encode, "file int, doc_id long, n long, packed binary")
    sorted_rows = packed.repartitionById(n, F.col("file")).sortWithinPartitions("file", "doc_id")
    files = sorted_rows.mapInPandas(write, "file int, path string, documents long, ids long").collect()
    listed, start = [], 0
    for f in sorted(files, key=lambda f: f["file"]):
        listed.append((f["file"], f["path"], f["documents"], f["ids"], start))
        start += f["ids"]
    return spark.createDataFrame(listed, "file int, path string, documents long, ids long, start long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start, n_tokens and the CRC-32 of its ids.

    start counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["start"]):
                rows = []
                for doc_id, start, ids in TokenFile(path).documents():
                    rows.append((doc_id, before + start, len(ids), zlib.crc32(ids.astype("<u4"))))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    n = shuffle_partitions(files)
    return files.repartitionById(n, F.col("file")).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
