"""Token ids in compact binary files, in the order of doc_id.

A file holds the ids of a range of documents, each closed by an end id. Ids are cut into chunks
of fixed size; a chunk's 32-bit ids are transposed into four byte planes, and each plane is
compressed with Zstandard by itself, where the high bytes shrink to almost nothing. The index at
the end of the file says where each chunk and plane lies and which documents there are.

Layout: planes of all chunks; the index, a Zstandard frame with int64 values (number of chunks,
ids per chunk; per chunk: offset and four plane lengths; per document: doc_id, whether it has
one, number of ids); the index's length as 8 bytes; ``OMTOK001``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import batched, pairwise
from string import punctuation
from struct import pack
from typing import IO
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import staging
from ordermill.llm import files

MAGIC = b"OMTOK001"
CHUNK_IDS = 65_536
END_ID = 1
REMEMBERED = 600_000
LATIN = "".join(filter(str.isalpha, map(chr, range(0x250))))  # letters that never merge with each other
PORTION = 4_000_000


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    For tokenizers that ignore case and drop white space, as ``word_bpe_49k.json`` does, a text's
    ids are those of its pieces between white space. Each distinct piece is encoded once and
    remembered. Words of Latin letters go straight to the tokenizer's model, spelled as it sees
    them; other words of letters only are encoded together, in one text."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.splitter = Tokenizer.from_str(tokenizer_json)
        self.splitter.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        spelled = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(normal(c)) for c in LATIN}
        self.spelling = {ord(c): parts[0][0] for c, parts in spelled.items() if len(parts) == 1}
        self.latin = frozenset(map(chr, self.spelling))
        self.known: dict[str, bytes] = {}

    def _one(self, piece: str) -> bytes:
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def _latin(self, word: str) -> bytes:
        ids = [token.id for token in self.tokenizer.model.tokenize(word.translate(self.spelling))]
        return pack(f"<{len(ids)}I", *ids)

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words``, which are all letters."""
        encoded = self.splitter.encode(" ".join(words), add_special_tokens=False)
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words)) * 4
        ids, ends = np.array(encoded.ids, "<u4").tobytes(), np.cumsum(counts).tolist()
        return [ids[low:high] for low, high in zip([0, *ends], ends)]

    def _learn(self, pieces: list[str]) -> None:
        words: dict[str, bytes] = {}
        others: dict[str, None] = {}
        marked: list[tuple[str, str]] = []
        for piece in pieces:
            word = piece.rstrip(punctuation)
            if word and self.latin.issuperset(word):
                if word not in words:
                    words[word] = self._latin(word)
            elif word.isalpha() and normalize("NFC", word).lower().isalpha():  # some letters fall apart
                others[word] = None
            else:
                self.known[piece] = self._one(piece)
                continue
            if len(word) < len(piece):
                marked.append((piece, word))
        for some in batched(others, 1000):
            words.update(zip(some, self._words(list(some)), strict=True))
        marks = {mark: self._one(mark) for mark in {piece[len(word) :] for piece, word in marked}}
        self.known.update(words)
        self.known.update((piece, words[word] + marks[piece[len(word) :]]) for piece, word in marked)

    def ids(self, texts: pa.Array) -> list[bytes]:
        # Special tokens are matched as they are written, all others in lower case.
        folded = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(folded)
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, pieces))
        if new := [piece for piece, ids in zip(pieces, found, strict=True) if ids is None]:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = pieces
            self._learn(new)
            found = list(map(self.known.__getitem__, pieces))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        firsts, which = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        places = np.repeat(firsts[which] - ends[:-1], sizes[which])
        places += np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[places]
        bounds = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))]
        return [ids[low:high].tobytes() for low, high in pairwise(bounds.tolist())]


_ENCODERS: dict[str, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder. Workers outlive a task, and the next ones know its words already; only
    the encoder of the latest tokenizer is kept."""
    if tokenizer_json not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[tokenizer_json] = Encoder(tokenizer_json)
    return _ENCODERS[tokenizer_json]


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where to cut ``texts`` so that a part holds about ``PORTION`` bytes, or one longer text."""
    part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // PORTION
    return pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)])


class ChunkWriter:
    """Writes the file format to ``out``."""

    def __init__(self, out: IO[bytes], chunk_ids: int = CHUNK_IDS) -> None:
        self.out, self.chunk_ids = out, chunk_ids
        self.at, self.held = 0, bytearray()
        self.chunks: list[int] = []
        self.docs: list[int] = []
        self.zstd = zstandard.ZstdCompressor(level=3)

    def _chunk(self, ids: bytes) -> None:
        planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
        packed = [self.zstd.compress(plane.tobytes()) for plane in planes]
        self.chunks += [self.at, *map(len, packed)]
        for plane in packed:
            self.out.write(plane)
            self.at += len(plane)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs += [doc_id or 0, doc_id is not None, len(ids) // 4]
        self.held += ids
        size = self.chunk_ids * 4
        full = len(self.held) // size * size
        for low in range(0, full, size):
            self._chunk(bytes(self.held[low : low + size]))
        del self.held[:full]

    def close(self) -> None:
        if self.held:
            self._chunk(bytes(self.held))
        index = self.zstd.compress(np.array([len(self.chunks) // 5, self.chunk_ids, *self.chunks, *self.docs], "<i8").tobytes())
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_documents(file: IO[bytes]) -> Iterator[tuple[int | None, int, int]]:
    """(doc_id, number of ids, their CRC-32) of each document, holding a chunk at a time."""
    end = file.seek(0, 2)
    file.seek(end - 16)
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a complete token file")
    size = int.from_bytes(tail[:8], "little")
    file.seek(end - 16 - size)
    zstd = zstandard.ZstdDecompressor()
    index = np.frombuffer(zstd.decompress(file.read(size)), "<i8")
    n = int(index[0])
    chunks, docs = index[2 : 2 + 5 * n].reshape(-1, 5).tolist(), index[2 + 5 * n :].reshape(-1, 3).tolist()

    def chunk(offset: int, *lengths: int) -> bytes:
        file.seek(offset)
        planes = [np.frombuffer(zstd.decompress(file.read(length)), np.uint8) for length in lengths]
        return np.stack(planes, axis=1).tobytes()

    following, held, at = iter(chunks), b"", 0
    for doc_id, named, n_ids in docs:
        crc, left = 0, n_ids * 4
        while left:
            if at == len(held):
                held, at = chunk(*next(following)), 0
            some = held[at : at + left]
            crc, at, left = zlib.crc32(some, crc), at + len(some), left - len(some)
        yield doc_id if named else None, n_ids, crc


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (doc_id, text) to files under ``folder``; return (part, path, n_ids), a row
    for each file in order."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        encoder, last = _encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        path, total = f"{folder}/part-{part:06d}.tokens", 0
        with files.written(path) as out:
            writer = ChunkWriter(out)
            while first is not None:
                doc_ids, texts = first.columns
                for low, high in _portions(texts):
                    for doc_id, ids in zip(doc_ids[low:high].to_pylist(), encoder.ids(texts[low:high]), strict=True):
                        writer.add(doc_id, ids + last)
                        total += len(ids) // 4 + 1
                first = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [total]})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return staging.staged_texts(ordered.mapInArrow(run, "part long, path string, n_ids long"), "token-file-list")


def read_token_files(written: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files that
    ``write_token_files`` listed; ``start`` counts the ids of all documents before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values(), strict=True):
                with files.seekable(path) as file:
                    found = list(read_documents(file))
                ids, counts, crcs = (list(column) for column in zip(*found, strict=True))
                starts = start + np.cumsum([0, *counts[:-1]])
                columns = [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(crcs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.select("path", "start").repartition(max(1, written.count()), "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Write the token files of ``docs`` and describe what they hold: one row per row of
    ``docs`` with doc_id, start, n_tokens (end id included) and ids_crc32 (of the ids as
    little-endian 32-bit integers).

    A null or empty text has the end id only. Rows without doc_id come first; rows that repeat
    one follow each other. No rows make no files. Other columns are ignored. ``folder``, where
    the files stay, is a folder of the session's shared one unless given.
    """
    folder = folder or staging.new_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer_path, end_id))
