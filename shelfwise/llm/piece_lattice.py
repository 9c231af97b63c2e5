"""SentencePiece encoding by a lattice of pieces, and decoding.

The edges of a word's lattice are its substrings that are pieces.  The scores
of a BPE model say in which order characters are merged; they don't add up to
a best path.  So a piece is only accepted if the merges would leave it and the
piece before it apart.  That leaves one path, and its ids are exactly those of
the SentencePiece library.  Each task remembers the words it has encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.staging import read_table

SPACE = "▁"
# Parts of a text that no piece of a model crosses: letters or other characters with the
# spaces before them ("²" goes with the others), else everything up to the next space.
PARTS = [re.compile(rf"{SPACE}*[^\W\d_²]+|{SPACE}*(?:[^\w{SPACE}]|[\d_²])+|{SPACE}+"), re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")]
# Words whose ids a task remembers, and texts it handles at a time.
REMEMBERED_WORDS = 1 << 18
TEXTS_AT_ONCE = 1000
_NEVER = (float("inf"), 0)


class PieceModel:
    """The pieces of a BPE model file and the order of its merges.

    A merge's time is (when both its parts are there, its own rank): the
    merge of the lowest rank goes first, but not before its parts exist.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        bytes_of = {i: int(model.id_to_piece(i)[3:5], 16) for i in ids if model.is_byte(i)}
        normal = [i for i in ids if not (i in bytes_of or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        # By id: the piece, or the byte it stands for.
        self.texts = [bytes_of.get(i, model.id_to_piece(i)) for i in ids]
        self.byte_ids = sorted(bytes_of, key=bytes_of.get)
        self.ids = {model.id_to_piece(i): i for i in normal}
        self._part = next((p for p in PARTS if all(len(p.findall(piece)) == 1 for piece in self.ids)), re.compile("(?s).+"))
        self._ranks = {model.id_to_piece(i): -model.get_score(i) for i in normal}
        self._times: dict[str, tuple[float, float]] = {}
        self._halves: dict[str, tuple[str, str]] = {}
        # Lengths of the pieces with the same last two characters, longest first.
        self._lengths: dict[str, tuple[int, ...]] = {}
        for piece in sorted(self.ids, key=len):
            parts = self._merge(piece)
            if len(parts) == 1:
                self._times[piece] = (0, 0) if len(piece) == 1 else self._time(*parts[0])
                self._halves[piece] = parts[0]
                if len(piece) > 1:
                    found = self._lengths.get(piece[-2:], ())
                    self._lengths[piece[-2:]] = found if len(piece) in found else (len(piece), *found)
        self.forget()

    def _ends(self, piece: str, side: int) -> Iterator[tuple[str, tuple[float, float]]]:
        """What stands at the left (0) or right (1) end of ``piece`` while it is being merged, and until when."""
        until = _NEVER
        while piece:
            yield piece, until
            until, piece = self._times[piece], self._halves[piece][side]

    def _time(self, left: str, right: str) -> tuple[float, float]:
        rank = self._ranks[left + right]
        return max(rank, self._times[left][0], self._times[right][0]), rank

    def _merge(self, piece: str) -> list[tuple[str, str]]:
        """What the merges make of ``piece``: (left, right) halves of each part that remains."""
        parts = [("", c) for c in piece]
        while len(parts) > 1:
            texts = ["".join(p) for p in parts]
            ranks = [(self._ranks[a + b], k) for k, (a, b) in enumerate(zip(texts, texts[1:])) if a + b in self._ranks]
            if not ranks:
                break
            k = min(ranks)[1]
            parts[k : k + 2] = [(texts[k], texts[k + 1])]
        return [("", "")] if len(piece) == 1 else parts

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether the merges leave ``before`` and ``piece`` as they are, side by side."""
        starts = list(self._ends(piece, 0))
        for left, left_until in self._ends(before, 1):
            for right, right_until in starts:
                if left + right in self._ranks:
                    time = self._time(left, right)
                    # Of equal merges the leftmost goes first.
                    if time < left_until and time <= right_until:
                        return False
        return True

    def split(self, text: str) -> list[str]:
        """``text`` in parts that are encoded apart; a space comes before the first, and an empty text has none."""
        return self._part.findall(f"{SPACE}{text}".replace(" ", SPACE)) if text else []

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids as 32-bit numbers; a character that no piece covers becomes its bytes.

        What the lattice says up to a character depends only on what comes
        before it, so in sorted order each word starts where it parts from the last.
        """
        pieces, apart, lengths, ids = self._halves, self._apart, self._lengths, self.ids
        last: list[str | None] = [None]
        origin = [0]
        former = ""
        for word in sorted(words):
            shared = 0
            for one, other in zip(former, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1 :], origin[shared + 1 :]
            former = word
            for end in range(shared + 1, len(word) + 1):
                best, begin = None, end - 1
                for length in (*lengths.get(word[end - 2 : end], ()), 1) if end > 1 else (1,):
                    start = end - length
                    if start < 0:
                        continue
                    piece = word[start:end]
                    if piece in pieces:
                        before = last[start]
                        if before is None:
                            best, begin = piece, start
                            break
                        known = apart.get(before)
                        if known is None:
                            known = apart[before] = {}
                        fits = known.get(piece)
                        if fits is None:
                            fits = known[piece] = self._stay_apart(before, piece)
                        if fits:
                            best, begin = piece, start
                            break
                last.append(best)
                origin.append(begin)
            path, end = [], len(word)
            while end:
                piece = last[end]
                if piece is None:
                    path.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode()))
                else:
                    path.append(ids[piece])
                end = origin[end]
            path.reverse()
            yield word, array("i", path).tobytes()

    def forget(self) -> None:
        """Drop what was remembered about pairs of pieces."""
        self._apart: dict[str, dict[str, bool]] = {}


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``ids``, SentencePiece's ids of each whole ``text`` (none for a NULL or empty one).

    A column ``ids`` that ``docs`` already has is replaced; all others pass
    through.  A task holds one text and its words at a time, about 15 times the
    text's size, besides a bounded number of remembered words.
    """
    docs = docs.drop("ids")
    names, text_at = docs.columns, docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = shared.value, {}
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows, ids = batch.slice(first, TEXTS_AT_ONCE), []
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                    pieces.forget()
                texts = [pieces.split(text.as_py() or "") for text in rows.column(text_at)]
                known.update(pieces.encode_words(set(chain.from_iterable(texts)).difference(known)))
                for words in texts:
                    ids.append(b"".join(map(known.__getitem__, words)))
                bounds = pa.array([0, *accumulate(len(packed) // 4 for packed in ids)], pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*names, "ids"])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for, without the space that encoding put before it.

    A column ``decoded`` that ``encoded`` already has is replaced.
    """
    encoded = encoded.drop("decoded")
    names, texts = encoded.columns, model.texts

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = pa.array([bytes([p]) if isinstance(p, int) else p.replace(SPACE, " ").encode() for p in texts], pa.large_binary())
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(first, TEXTS_AT_ONCE)
                ids = rows.column(names.index("ids"))
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
                pieces = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts, dtype=np.int64))), parts.take(ids.flatten()))
                joined = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))
                try:
                    found = joined.cast(pa.large_string())
                except pa.ArrowInvalid:  # ids that end within a character
                    found = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.large_string())
                found = pc.utf8_slice_codeunits(found, 1).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, found], names=[*names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def piece_model(path: str | None = None) -> PieceModel:
    """The model at ``path``, by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, ids, n_pieces, decoded) of the ``documents`` table; ``decoded`` is the text made from the ids."""
    model = piece_model()
    encoded = encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), model)
    return decode_documents(encoded, model).select("doc_id", "ids", F.size("ids").alias("n_pieces"), "decoded")
