"""Tokenising whole texts, and token files with random access to equal-length sequences.

A token file is an Arrow file whose batches hold the columns ``tokens`` and
``mask`` as fixed-size lists, so that a memory-mapped reader gets any sequence
and its mask without a copy.  Ids take 16 bits where the vocabulary allows it,
otherwise 32.  The column ``documents`` says which part of a
sequence belongs to which document.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendwise.llm.common import documents, in_parts, saved, shared_folder

SEQUENCE_TOKENS = 2048
END_ID = 2
CACHED_WORDS = 200_000
_BATCH_ROWS = 64
_PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32()), ("length", pa.int32()), ("start", pa.int64())]))
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Within these letters, digits and signs, patterns and lower case mean the same to Python as to the library.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN = re.compile(rf"[ \n!-~{_LATIN}]*")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Many plain words are cut at once; this character, which none of them has, stands before each.
_MARK = "\0"
_WORD_PIECES = re.compile(rf"\0|'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^\s\x000-9{_LATIN}]+")
_BYTE_PIECES = re.compile(rf"\0|'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\s\x000-9{_LATIN}]+|\s+(?![^\s\0])|\s+")
# Byte-level vocabularies write these bytes as characters from 256 on, and all others as themselves.
_HIDDEN_BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_BYTE_CHARACTERS = "".join(chr(_HIDDEN_BYTES.get(b, b)) for b in range(256))
_WORDS_AT_ONCE = 20_000
_tokenizers: dict[str, tuple[Tokenizer, tuple[str, ...]]] = {}

Encoder = Callable[[list[str | None]], list[bytes]]


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _load(path: str) -> tuple[Tokenizer, tuple[str, ...]]:
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        _tokenizers[path] = tokenizer, tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
    return _tokenizers[path]


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    # The library's results take a hundred times the memory of the ids, so only a few are held at a time.
    parts = (texts[at : at + 2000] for at in range(0, len(texts), 2000))
    return [np.array(e.ids, np.uint32) for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]


def _byte_characters(pieces: list[str]) -> list[str]:
    """Plain pieces as byte-level vocabularies write them."""
    return _MARK.join(pieces).encode().decode("latin-1").translate(_BYTE_CHARACTERS).split(_BYTE_CHARACTERS[0])


def _stretches(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` that begin at ``first``, one after the other."""
    ends = np.cumsum(size)
    return ids[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def _plain_cut(tokenizer: Tokenizer) -> Callable[[str], list[str]] | None:
    """How a tokenizer cuts marked plain words into the pieces that its model encodes; None if it is of another kind."""
    state = lambda part: json.loads(part.__getstate__()) if part else None
    bytes_only = lambda regex: {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": regex}
    split = {"type": "Split", "pattern": {"Regex": _SPLIT}, "behavior": "Removed", "invert": True}
    lower = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
    kind = state(tokenizer.normalizer), state(tokenizer.pre_tokenizer)
    if kind == (None, bytes_only(True)):
        return _BYTE_PIECES.findall
    if kind == ({"type": "Sequence", "normalizers": lower}, {"type": "Sequence", "pretokenizers": [split, bytes_only(False)]}):
        return lambda words: _WORD_PIECES.findall(words.lower())
    return None


class _Words:
    """The ids of words met before, side by side in one array; a full memory is emptied first.

    Each encoder has its own, which ends with its task, as workers live on and would keep it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._cut = _plain_cut(tokenizer)
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words side by side, and how many each word has.

        A call of the library costs several times what its model needs for a word,
        so plain words are cut here and only their distinct pieces go to the model.
        """
        pieces, which = _numbered(pa.array(self._cut(_MARK + _MARK.join(words)), pa.string()))
        encode = self.tokenizer.model.tokenize
        found = [[], *([t.id for t in encode(p)] for p in _byte_characters(pieces[1:]))]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())
        first, size = (np.cumsum(sizes) - sizes)[which], sizes[which]
        return _stretches(ids, first, size), np.add.reduceat(size, np.flatnonzero(which == 0))

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = _ids(self.tokenizer, words)
        return np.concatenate(found), np.array(list(map(len, found)))

    def _add(self, words: list[str], first: int) -> np.ndarray:
        """Store the ids of words from place ``first`` on, and return each word's place."""
        plain = np.fromiter((self._cut is not None and _PLAIN.fullmatch(w) is not None for w in words), bool, len(words))
        places = np.zeros(len(words), np.int64)
        for own, ids_of in ((plain, self._plain_ids), (~plain, self._other_ids)):
            own = np.flatnonzero(own)
            for at in range(0, len(own), _WORDS_AT_ONCE):
                part = own[at : at + _WORDS_AT_ONCE]
                ids, sizes = ids_of([words[i] for i in part.tolist()])
                last = first + len(part)
                if last >= len(self.ends):
                    self.ends = np.resize(self.ends, 2 * last)
                self.ends[first + 1 : last + 1] = self.ends[first] + np.cumsum(sizes)
                if self.ends[last] > len(self.ids):
                    self.ids = np.resize(self.ids, 2 * self.ends[last])
                self.ids[self.ends[first] : self.ends[last]] = ids
                places[part] = np.arange(first, last)
                first = last
        return places

    def encode(self, distinct: list[str], which: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Ids of texts that consist of the words ``distinct[which]``, cut at ``bounds``; each word is looked up once.

        Words that occur only once here are seldom met again, so the next call writes over their ids.
        """
        if len(self.places) > CACHED_WORDS:
            self._clear()
        places = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        again = np.bincount(which, minlength=len(distinct)) > 1
        new = np.flatnonzero((places < 0) & again)
        words = [distinct[i] for i in new.tolist()]
        places[new] = self._add(words, len(self.places))
        self.places.update(zip(words, places[new].tolist(), strict=True))
        new = np.flatnonzero(places < 0)
        places[new] = self._add([distinct[i] for i in new.tolist()], len(self.places))
        places = places[which]
        first, size = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(size)])
        data = _stretches(self.ids, first, size).tobytes()
        cuts = (4 * ends[bounds]).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _numbered(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct words, and the number of each word among them."""
    coded = words.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()


def _apart(texts: list[str | None], marked: np.ndarray, encode: Encoder, encode_others: Encoder) -> list[bytes]:
    """Encode the texts that are ``marked`` in one way and the others in another."""
    found, others = (iter(f([t for t, m in zip(texts, marked, strict=True) if m == own])) for f, own in ((encode, True), (encode_others, False)))
    return [next(found) if m else next(others) for m in marked]


def byte_level_encoder(path: str) -> Encoder:
    """Encode texts with a byte-level tokenizer as little-endian 32-bit ids, null as no ids.

    Such a tokenizer never joins what lies on both sides of a single space
    between two words, so each word is encoded once, with the space before it,
    and then looked up.  The ids are those of the whole text.
    """
    tokenizer, special = _load(path)
    words = _Words(tokenizer)

    def one(text: str | None) -> bytes:
        return _ids(tokenizer, [text or ""])[0].tobytes()

    def spaced(texts: list[str]) -> list[bytes]:
        """Texts with other white space than single spaces between words."""
        cut = [_BETWEEN_WORDS.split(t) for t in texts]
        named = [w for first, *rest in cut for w in (first, *(" " + r for r in rest))]
        return words.encode(*_numbered(pa.array(named, pa.string())), np.cumsum([0, *map(len, cut)]))

    def many(texts: list[str]) -> list[bytes]:
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        bounds = cut.offsets.to_numpy()
        distinct, which = _numbered(cut.flatten())
        # A text that begins or ends a word with white space, or has two spaces, is cut with more care.
        loose = np.fromiter((not w or w != w.strip() for w in distinct), bool, len(distinct))
        plain = ~np.logical_or.reduceat(loose[which], bounds[:-1]) if texts else np.zeros(0, bool)
        if not plain.all():
            return _apart(texts, plain, many, spaced)
        starts = np.zeros(len(which), bool)
        starts[bounds[:-1]] = True
        # First words have no space before them and are words of their own.
        which = which + len(distinct) * starts
        used, which = np.unique(which, return_inverse=True)
        named = [distinct[i - len(distinct)] if i >= len(distinct) else " " + distinct[i] for i in used.tolist()]
        return words.encode(named, which, bounds)

    def encode(texts: list[str | None]) -> list[bytes]:
        whole = np.array([t is None or any(s in t for s in special) for t in texts], bool)
        return _apart(texts, ~whole, many, lambda others: list(map(one, others)))

    return encode


def word_encoder(path: str) -> Encoder:
    """Encode texts with a tokenizer that drops white space, as little-endian 32-bit ids, null as no ids.

    Each word is encoded once and then looked up; the ids are those of the whole text.
    """
    tokenizer, special = _load(path)
    words = _Words(tokenizer)

    def one(text: str | None) -> bytes:
        return _ids(tokenizer, [text or ""])[0].tobytes()

    def many(texts: list[str]) -> list[bytes]:
        cut = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        return words.encode(*_numbered(cut.flatten()), cut.offsets.to_numpy())

    def encode(texts: list[str | None]) -> list[bytes]:
        whole = np.array([t is None or any(s in t for s in special) or bool(_SEPARATORS.search(t)) for t in texts], bool)
        return _apart(texts, ~whole, many, lambda others: list(map(one, others)))

    return encode


def _id_type(tokenizer: str, end_id: int) -> np.dtype:
    """The narrowest type that holds every id of a tokenizer and the end id."""
    return np.min_scalar_type(max(_load(tokenizer)[0].get_vocab_size() - 1, end_id, 256))


def _file_schema(size: int, id_type: np.dtype) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(id_type), size)), ("mask", pa.list_(pa.uint8(), size)), ("documents", _PIECES)])


class _SequenceFile:
    """Writes the ids of one document after the other as sequences of ``size`` ids."""

    def __init__(self, folder: str, size: int, id_type: np.dtype):
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.arrow"
        self.path, self.size, self.total = f"{folder}/{name}", size, 0
        self._sink = files.open_output_stream(f"{path}/{name}", compression=None)
        self._id_type, self._schema = id_type, _file_schema(size, id_type)
        self._writer = pa.ipc.new_file(self._sink, self._schema)
        self._clear()

    def _clear(self) -> None:
        self._tokens, self._used = np.zeros(_BATCH_ROWS * self.size, self._id_type), 0
        self._pieces = [[] for _ in range(_BATCH_ROWS)]

    def _flush(self) -> None:
        rows = -(-self._used // self.size)
        mask = (np.arange(rows * self.size) < self._used).astype(np.uint8)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.size) for x in (self._tokens[: rows * self.size], mask)]
        self._writer.write_batch(pa.RecordBatch.from_arrays([*lists, pa.array(self._pieces[:rows], _PIECES)], schema=self._schema))
        self._clear()

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.total += len(ids)
        start = 0
        while len(ids):
            row, offset = divmod(self._used, self.size)
            part = ids[: self.size - offset]
            self._tokens[self._used : self._used + len(part)] = part
            self._pieces[row].append((doc_id, offset, len(part), start))
            start += len(part)
            self._used += len(part)
            ids = ids[len(part) :]
            if self._used == len(self._tokens):
                self._flush()

    def close(self) -> None:
        if self._used:
            self._flush()
        self._writer.close()
        self._sink.close()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Write all documents in ascending id order as token files below the URI ``folder``.

    Every text is followed by ``end_id``; null is written as an empty text.
    Returns a row per file: ``path, first_id, n_tokens, before``, where
    ``before`` counts the ids in the files before it.  A task that runs again
    writes a new file, and only finished files are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, first = word_encoder(tokenizer), None, None
        end = np.array([end_id], "<u4").tobytes()
        for part in chain.from_iterable(map(in_parts, batches)):
            keys, texts = (c.to_pylist() for c in part.columns)
            for key, ids in zip(keys, encode(texts), strict=True):
                if out is None:
                    out, first = _SequenceFile(folder, size, _id_type(tokenizer, end_id)), key
                out.add(key, np.frombuffer(ids + end, "<u4"))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [out.path], "first_id": [first], "n_tokens": [out.total]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), text_col).repartitionByRange(parts, "id").sortWithinPartitions("id")
    files = saved(ordered.mapInArrow(write, "path string, first_id bigint, n_tokens bigint"), "token-files")
    earlier = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def open_token_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a token file by its URI; local files are memory-mapped, so that sequences are not copied."""
    files, inner = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(inner) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(inner))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    Documents that share an id, or have none, keep a row each.
    ``start`` counts the ids of all documents before it.  ``files`` has the
    columns ``path`` and ``before`` of ``write_token_files``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, position in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                reader, rows = open_token_file(path), []
                for k in range(reader.num_record_batches):
                    part = reader.get_batch(k)
                    tokens, size = part.column("tokens"), part.schema.field("tokens").type.list_size
                    ids = tokens.flatten().to_numpy()
                    for row, pieces in enumerate(part.column("documents").to_pylist()):
                        for piece in pieces:
                            at = row * size + piece["offset"]
                            data = ids[at : at + piece["length"]].astype("<u4", copy=False)
                            if piece["start"] == 0:
                                rows.append([piece["doc_id"], position, 0, 0])
                            rows[-1][2] += piece["length"]
                            rows[-1][3] = zlib.crc32(data, rows[-1][3])
                            position += piece["length"]
                    if len(rows) > 1:
                        yield _rows(rows[:-1])
                        rows = rows[-1:]
                if rows:
                    yield _rows(rows)

    def _rows(rows: list[list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("path", "before").repartition(parts, "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document into token files and return what the files hold of each."""
    folder = shared_folder(spark, "tokens")
    return read_token_files(write_token_files(documents(spark, tables_dir), folder, tokenizer_file("word_bpe_49k.json")))
