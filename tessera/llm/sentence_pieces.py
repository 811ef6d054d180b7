"""SentencePiece ids of texts by a weighted finite-state transducer, and back.

The transducer is compiled from the normaliser (a space in front, every space as a letter of its own), the
vocabulary's pieces, and bytes for characters that no piece has.  A path through it reads a text and writes
pieces.  The step from one piece to the next weighs 0 if the vocabulary's merges keep the two apart and
infinity if they would join them differently, so exactly one path has a finite weight, the library's own
result.  Composed with a text, the shortest path in the tropical semiring is found from left to right: the
longest piece first, with a step back where no piece may follow.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import batches_of

#: Words kept with their ids, and the longest of them, in each Python worker.
MAX_KNOWN_WORDS = 1_000_000
MAX_KNOWN_LENGTH = 64

_SPACE = "▁"
_MARKS = ".,;:!?|&*%$#()[]{}\"'/=+<>"


class PieceTransducer:
    """Encoder and decoder for a SentencePiece model of merges (BPE) with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        model, spec = SentencePieceProcessor(model_file=path), proto.ModelProto()
        spec.ParseFromString(model.serialized_model_proto())
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback \
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError(f"{path} is not a merge model with byte fallback and an identity normaliser")
        self.prefix = " " if rules.add_dummy_prefix else ""
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        self.pieces = {model.id_to_piece(i).replace(_SPACE, " "): i for i in ids
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any("\n" in p or " " in p.lstrip(" ") for p in self.pieces):
            raise ValueError(f"{path} has pieces that span words")
        # A merge joins a letter to a mark after it only if a piece holds both; other words of letters end there.
        joined = {a for p in self.pieces for a, b in zip(p, p[1:]) if a.isalnum() and b in _MARKS}
        apart = f"(?<![{re.escape(''.join(sorted(joined)))}])" if joined else ""
        self.words = re.compile(rf" *[^\W_]+{apart}(?=[{re.escape(_MARKS)}])| *[^ \n]+| +|\n").findall
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        self.lengths = self._lengths()
        self.written = [b""] * len(ids)
        for piece, i in self.pieces.items():
            self.written[i] = piece.encode()
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.growths: dict[str, tuple | None] = {}
        self.steps: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.n_steps = 0
        self.known: dict[str, bytes] = {}

    def _lengths(self) -> dict[str, tuple[int, ...]]:
        """The lengths of the pieces that begin with the same three letters or, of one or two, with fewer."""
        lengths = defaultdict(set)
        for piece in self.pieces:
            lengths[piece[:3]].add(len(piece))
        for begin in list(lengths):
            lengths[begin].update(k for k in (1, 2) if k == 1 or len(begin) > 2 and begin[:2] in self.pieces)
        return {begin: tuple(sorted(found, reverse=True)) for begin, found in lengths.items()}

    def _growth(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging the letters of ``piece``, best score first, builds it: the score of each merge, and the
        first and last part before each and at the end.  None if the merges end in something else."""
        if piece not in self.growths:
            parts, scores, firsts, lasts = list(piece), [], [piece[0]], [piece[-1]]
            while len(parts) > 1:
                joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                scores.append(max(joined))
                at = joined.index(scores[-1])
                if scores[-1] == -np.inf:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self.growths[piece] = (scores, firsts, lasts) if len(parts) == 1 else None
        return self.growths[piece]

    def _free(self, left: str, right: str) -> bool:
        """Whether both pieces grow side by side without a better merge across their border."""
        one, two = self._growth(left) if left else ([], [""], [""]), self._growth(right)
        free = bool(one and two)
        i = j = 0
        while free and left:
            across = self.scores.get(one[2][i] + two[1][j], -np.inf)
            ahead = one[0][i] if i < len(one[0]) else -np.inf
            behind = two[0][j] if j < len(two[0]) else -np.inf
            if ahead == behind == -np.inf:
                free = across == -np.inf
                break
            if ahead >= behind:  # of equal scores the leftmost merges first
                free, i = across <= ahead, i + 1
            else:
                free, j = across < behind, j + 1
        self.steps[left][right] = free
        self.n_steps += 1
        return free

    def path(self, word: str) -> list[str]:
        """The pieces on the shortest path through ``word``; a character without a piece stands for itself.

        Only one path of finite weight leads to any position.  A position that none leaves is a dead end; the
        search then goes back and tries shorter pieces.
        """
        pieces, lengths, steps = self.pieces, self.lengths, self.steps
        out, dead, at, below = [], set(), 0, len(word) + 1  # below: pieces to try are shorter than this
        before, after = "", steps[""]
        while at < len(word):
            for length in lengths.get(word[at:at + 3]) or lengths.get(word[at:at + 2], (1,)):
                if length < below:
                    piece = word[at:at + length]
                    free = after.get(piece)
                    if free is None and (length == 1 or piece in pieces):
                        free = self._free(before, piece)
                    if free and at + length not in dead:
                        out.append(piece)
                        at += length
                        below = len(word) - at + 1
                        break
            else:
                dead.add(at)
                below = len(out.pop())
                at -= below
            before = out[-1] if out else ""
            after = steps[before]
        return out

    def _word(self, word: str) -> bytes:
        ids = []
        for piece in self.path(word):
            ids += [self.pieces[piece]] if piece in self.pieces else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as 32-bit integers; null and empty texts have none."""
        if not text:
            return b""
        words = self.words(self.prefix + text.replace(_SPACE, " "))
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > MAX_KNOWN_WORDS:
                known.clear()
            if self.n_steps > MAX_KNOWN_WORDS:
                self.steps.clear()
                self.growths.clear()
                self.n_steps = 0
            out = []
            for word in words:
                ids = known.get(word)
                if ids is None:
                    ids = self._word(word)
                    if len(word) <= MAX_KNOWN_LENGTH:
                        known[word] = ids
                out.append(ids)
            return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")
        return text[len(self.prefix):] if text.startswith(self.prefix) else text


_transducers: dict[str, PieceTransducer] = {}


def _transducer(path: str) -> PieceTransducer:
    if path not in _transducers:
        _transducers[path] = PieceTransducer(path)
    return _transducers[path]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids`` (array of int) to ``docs``, the ids of each whole ``text``; null and empty texts have none.

    A column of that name is replaced.  ``model_file`` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _transducer(model_file)
        for whole in batches:
            for batch in batches_of(whole, "text"):
                ids = [model.encode(text) for text in batch["text"].to_pylist()]
                ends = np.cumsum([0, *[len(x) // 4 for x in ids]]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "piece_ids"])

    docs = docs.drop("piece_ids").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))]))


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded`` to ``rows``, the text behind ``piece_ids``; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _transducer(model_file)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                texts = [model.decode(np.zeros(0, np.int32) if ids.values is None else ids.values.to_numpy(zero_copy_only=False))
                         for ids in part["piece_ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))
