"""SentencePiece encoding that knows where in the source every piece comes from.

A text is normalised from left to right: at every place the longest prefix
listed in the model's compiled character map is replaced.  Each byte written
remembers the source byte it stands for, so pieces of the normalised text can
be projected back to spans of the original one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from pricepaths.llm.texts import int_lists, utf8

SPACE = "▁".encode()
#: A unit is a run of letters with the space symbols before it.  No piece may reach over the end of
#: a unit, so each is merged by itself.  The second kind also ends where Latin letters meet others.
_WORDS = re.compile("▁*[^▁]+|▁+")
_LATIN = "A-Za-zÀ-ɏ"
_SCRIPTS = re.compile(f"▁*[{_LATIN}]+|▁*[^▁{_LATIN}]+|▁+")
_MIXED = re.compile(f"[{_LATIN}][^{_LATIN}]|[^▁{_LATIN}][{_LATIN}]")

NUMBERS = T.ArrayType(T.IntegerType(), False)


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i], first[i] + 1, ...``, ``count[i]`` of them, for every i."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class CharacterMap:
    """A compiled character map: a double-array trie of UTF-8 prefixes, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        self.texts = np.frombuffer(compiled[4 + size :], np.uint8)
        self.ends = np.flatnonzero(self.texts == 0)

    @staticmethod
    def _below(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & (1 << 9)) >> 6)

    def longest(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest known prefix at every start (0: none), and where its replacement begins."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if not len(self.units):
            return length, value
        row, node, depth = np.arange(len(starts)), np.repeat(self._below(self.units[:1]), len(starts)), 0
        while len(row):
            inside = starts[row] + depth < len(data)
            row, node = row[inside], node[inside]
            byte = data[starts[row] + depth]
            node = node ^ byte
            unit = self.units[node]
            known = (unit & (1 << 31 | 0xFF)) == byte
            row, node, unit = row[known], node[known], unit[known]
            node, depth = node ^ self._below(unit), depth + 1
            whole = (unit >> 8 & 1).astype(bool)
            length[row[whole]] = depth
            value[row[whole]] = self.units[node[whole]] & 0x7FFFFFFF
        return length, value


class _Units(dict):
    """The pieces of every unit seen so far; a new unit is merged when it is first looked up."""

    def __init__(self, merges: SentencePieceProcessor):
        self.merges = merges
        every = range(merges.get_piece_size())
        self.lengths = [len(merges.id_to_piece(i).encode()) for i in every]
        # Pieces that do not stand for their own letters: single bytes and the unknown one.
        self.uneven = {i for i in every if merges.is_byte(i) or merges.is_unknown(i)}
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.widths, self.starts = array("i"), array("i"), array("q", [0])

    def __missing__(self, unit: str) -> int:
        ids = self.merges.encode(unit)
        if self.uneven.isdisjoint(ids):
            widths = [self.lengths[i] for i in ids]
        else:
            widths = [end - begin for begin, end in self.merges.encode(unit.encode(), return_type="offset_mapping")["offsets"]]
        self.ids.extend(ids)
        self.widths.extend(widths)
        self.starts.append(len(self.ids))
        self[unit] = number = len(self)
        return number

    def pieces(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths in bytes of the units' pieces, one unit after the other."""
        starts = np.frombuffer(self.starts, np.int64)
        places = _spread(starts[numbers], starts[numbers + 1] - starts[numbers])
        # Taken out as copies, because the tables cannot grow while arrays look at them.
        return np.frombuffer(self.ids, np.int32)[places], np.frombuffer(self.widths, np.int32)[places]


class PieceModel:
    """A SentencePiece model whose normalisation is done here and whose merges are the library's."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if any(p.type == p.USER_DEFINED for p in spec.pieces) or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined symbols or spaces at the end of words are not supported")
        if not rules.escape_whitespaces or any(re.search("[^▁]▁", p.piece) for p in spec.pieces):
            raise ValueError("models whose pieces reach over a space are not supported")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.characters = CharacterMap(rules.precompiled_charsmap)
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self.merges = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.units = _Units(self.merges)
        mixed = any(p.type == p.NORMAL and _MIXED.search(p.piece) for p in spec.pieces)
        self.split = (_WORDS if mixed else _SCRIPTS).findall

    def normalised(self, text: bytes, part: int = 1 << 20) -> Iterator[tuple[bytes, np.ndarray]]:
        """The normalised text in parts, each with the source place of every byte and of its end."""
        data = np.frombuffer(text, np.uint8)
        start, after_space, prefix = 0, self.squeeze, self.prefix
        while start < len(data):
            out, origin, start = self._replaced(data, start, part)
            if self.squeeze and len(out):
                blank = out == 0x20
                more = blank & np.concatenate(([after_space], blank[:-1]))
                after_space = bool(blank[-1])
                out, origin = out[~more], origin[~more]
            if prefix and len(out):
                out, origin, prefix = np.concatenate(([np.uint8(0x20)], out)), np.concatenate((origin[:1], origin)), False
            yield out.tobytes().replace(b" ", SPACE), np.append(np.repeat(origin, np.where(out == 0x20, len(SPACE), 1)), start)

    def _replaced(self, data: np.ndarray, start: int, part: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The next ``part`` bytes or so with known prefixes replaced, where each byte is from, and what comes next."""
        stop = start + part
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        stop = min(stop, len(data))
        if not len(self.characters.units):
            return data[start:stop], np.arange(start, stop), stop
        starts = start + np.flatnonzero((data[start:stop] & 0xC0) != 0x80)
        sizes = np.diff(starts, append=stop)
        length, value = self.characters.longest(data, starts)
        kept = np.ones(len(starts), bool)
        for i in np.flatnonzero(length > sizes):  # a prefix of several characters hides those after the first
            if kept[i]:
                kept[i + 1 : np.searchsorted(starts, starts[i] + length[i])] = False
        starts, sizes, length, value = starts[kept], sizes[kept], length[kept], value[kept]
        ends = self.characters.ends
        mapped = length > 0
        pool = np.concatenate((self.characters.texts, data[start:stop]))
        first = np.where(mapped, value, len(self.characters.texts) + starts - start)
        count = sizes.copy()
        count[mapped] = ends[np.searchsorted(ends, value[mapped])] - value[mapped]
        return pool[_spread(first, count)], np.repeat(starts, count), int(starts[-1] + max(length[-1], sizes[-1]))

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids and the source bytes, from ``begins`` up to ``ends``, behind every piece.

        A character without a piece of its own becomes several byte pieces;
        the last of them has the character's span, the others an empty one.
        """
        found, tail, places = [], "", np.zeros(1, np.int64)
        for part, origin in self.normalised(text):
            places = np.concatenate((places[:-1], origin))
            units = self.split(tail + part.decode())
            if origin[-1] < len(text):
                # The last unit may go on in the next part.
                tail = units.pop() if units else ""
            elif self.squeeze and units:
                units[-1] = units[-1].rstrip("▁")
            if len(self.units) > 1 << 19:
                self.units.clear()
            ids, widths = self.units.pieces(np.fromiter(map(self.units.__getitem__, units), np.int64, len(units)))
            ends = np.cumsum(widths)
            found.append((ids, places[ends - widths], places[ends]))
            places = places[len(places) - 1 - len(tail.encode()) :]
        return tuple(np.concatenate([f[i] for f in found]).astype(np.int32) if found else np.zeros(0, np.int32) for i in range(3))


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> tuple[PieceModel, SentencePieceProcessor]:
    """Kept by a worker for its next task, with the units merged so far."""
    return PieceModel(model), SentencePieceProcessor(model_proto=model)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``; by default the 32,000-piece BPE model of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep: Sequence[str] | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with a struct column ``pieces``: ids and source spans of every text's pieces.

    ``begins`` and ``ends`` are byte places in the UTF-8 text.  With
    ``decoded``, the struct also has the text that the ids decode to.  A null
    or empty text has no pieces.  Malformed UTF-8 is read as U+FFFD, and spans
    then refer to that.  ``keep`` names the columns that the result needs, by
    default all; an existing column ``pieces`` is replaced.

    Long texts are normalised and merged part by part, and results leave the
    task a few megabytes at a time.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c != "pieces"]
    rows = docs.select(
        F.struct(*columns, F.lit(0).alias("_")).alias("row"), utf8(F.make_valid_utf8(F.col(text).cast("string"))).alias("text")
    )
    fields = [T.StructField(name, NUMBERS) for name in ("ids", "begins", "ends")]
    pieces = T.StructType(fields + [T.StructField("decoded", T.StringType())] * decoded)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = _loaded(shared.value)
        for batch in batches:
            start, size, encoded = 0, 0, []
            for place, value in enumerate(batch.column(1), 1):
                encoded.append(encoder.encode(value.as_py() or b""))
                size += len(encoded[-1][0])
                if size >= 1 << 19 or place == batch.num_rows:
                    found = [int_lists(column) for column in zip(*encoded)]
                    if decoded:
                        found.append(pa.array([library.decode(ids) if len(ids) else "" for ids, _, _ in encoded], pa.string()))
                    struct = pa.StructArray.from_arrays(found, pieces.fieldNames())
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, place - start), struct], ["row", "pieces"])
                    start, size, encoded = place, 0, []

    schema = T.StructType([rows.schema["row"], T.StructField("pieces", pieces)])
    return rows.mapInArrow(run, schema).select(*[F.col("row")[c].alias(c) for c in columns], "pieces")


def decoder(docs: DataFrame, model: bytes) -> Callable[[Column], Column]:
    """A column function that turns piece ids back into text; no ids (or null) give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, processor = _loaded(shared.value)
        for batch in batches:
            yield pa.array([processor.decode(ids.as_py() or []) or "" for ids in batch], pa.string())

    return F.arrow_udf(run, T.StringType())
