"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are compiled from a model file: the normaliser (spaces become a visible
mark, one is put in front), the pieces, and a byte fallback for characters without a
piece. Composed with a text they give a graph whose arcs are pieces; the ids are those of
its shortest path, where weights add and the smallest sum wins (the tropical semiring).
A model of merges allows two pieces to stand side by side only if no merge crosses their
border; such a border weighs nothing, any other is infinitely far. So the path is the
one that merging pair by pair gives. The composed machine is made deterministic as texts
lead through it: places of texts that are alike in all that matters later are one state."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import accumulate
from operator import getitem

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.llm import textbytes

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
# Judgements on borders that a task remembers since it last forgot, and their longest.
REMEMBERED, LONGEST_REMEMBERED = 15_000, 64
# Places that a task remembers, and characters of a text that it encodes at a time.
PLACES, PART = 120_000, 1 << 16


class Place(dict):
    """A place in a text, as far as it matters later: the characters before it with which a longer piece may
    begin (``open``), and the piece before each of them (``before``; empty if any may follow). ``code`` and
    ``length`` are those of the piece that ends here. By character, it has the place that follows."""

    __slots__ = ("follow", "open", "before", "code", "length")

    def __init__(self, follow, open: str, before: tuple, code: bytes, length: int) -> None:
        self.follow, self.open, self.before, self.code, self.length = follow, open, before, code, length

    def __missing__(self, c: str) -> Place:
        place = self.follow(self, c)
        self[c] = place
        return place


class Transducer:
    """Encodes and decodes texts with the pieces of a SentencePiece merge model."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float], byte_ids: list[int], size: int) -> None:
        self.ids, self.scores, self.byte_ids = ids, scores, byte_ids
        self.written = [b""] * size
        for piece, i in ids.items():
            self.written[i] = piece.encode()
        for byte, i in enumerate(byte_ids):
            self.written[i] = bytes([byte])
        self.code = [np.int32(i).tobytes() for i in range(size)]
        # What longer pieces begin with, and the best score of those pieces.
        self.begun: dict[str, float] = {}
        for piece, score in scores.items():
            for k in range(1, len(piece)):
                self.begun[piece[:k]] = max(score, self.begun.get(piece[:k], score))
        self.joined = {p[k:k + 2] for p in ids for k in range(len(p) - 1)}
        self.places, self.halves = {}, {}
        self.borders, self.matter = Remembered(self._free), Remembered(self._matters)

    @classmethod
    def load(cls, path: str) -> Transducer:
        """Compiles a model file. Only merge models whose normaliser marks spaces and
        changes nothing else are supported; others raise."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = " Åﬁ  b\t\n "
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{path}: its normaliser isn't supported")
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        scores = {p: model.get_score(i) for p, i in ids.items()}
        found = {model.id_to_piece(i): i for i in range(size) if model.is_byte(i)}
        if len(found) != 256:
            raise ValueError(f"{path}: a model with byte fallback is needed")
        return cls(ids, scores, [found[f"<0x{b:02X}>"] for b in range(256)], size)

    def __reduce__(self):
        return Transducer, (self.ids, self.scores, self.byte_ids, len(self.written))

    def _merged(self, piece: str) -> list[str]:
        """The two parts that the last merge of a piece joins (none for a character or a piece that no merge makes): merges
        take the best pair first, the leftmost of equals."""
        parts = self.halves.get(piece)
        if parts is None:
            parts = list(piece)
            while len(parts) > 2 and (pairs := [(-self.scores[p], k) for k in range(len(parts) - 1)
                                                if (p := parts[k] + parts[k + 1]) in self.scores]):
                k = min(pairs)[1]
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            parts = self.halves[piece] = parts if len(parts) == 2 else []
        return parts

    def _free(self, border: tuple[str, str]) -> bool:
        """Whether the second piece may follow the first: no merge crosses their border. Their own
        merges are undone from the last to the first; one across would have to come before those undone."""
        a, b = border
        undone = (-np.inf, 0)
        while True:
            across = self.scores.get(a + b)
            if across is not None and (across, 1) > undone:
                return False
            left, right = self._merged(a), self._merged(b)
            if left and (not right or self.scores[a] < self.scores[b]):
                undone, a = (self.scores[a], 1), left[1]
            elif right:
                undone, b = (self.scores[b], 0), right[0]
            else:
                return True

    def _matters(self, border: tuple[str, str]) -> bool:
        """Whether some piece that begins with the second text may not follow the first piece: a merge
        across their border could come before one of the first piece's own."""
        (piece, text), undone = border, -np.inf
        while True:
            across = max(self.begun.get(piece + text, -np.inf),
                         *(self.scores.get(piece + text[:k], -np.inf) for k in range(1, len(text) + 1)))
            if -np.inf < across >= undone:
                return True
            parts = self._merged(piece)
            if not parts:
                return False
            undone, piece = self.scores[piece], parts[1]

    def _place(self, open: str, before: tuple) -> Place:
        """The place with these characters and pieces; the last piece ends there."""
        place = self.places.get((open, before))
        if place is None:
            if len(self.places) >= PLACES:
                for known in self.places.values():
                    known.clear()
                self.places.clear()
            last = before[-1]
            code = [self.ids[last]] if last in self.ids else [self.byte_ids[b] for b in last.encode("utf-8", "replace")]
            place = Place(self._follow, open, before, b"".join([self.code[i] for i in code]), len(last))
            self.places[open, before] = place
        return place

    def _follow(self, place: Place, c: str) -> Place:
        """The place after one more character. Borders weigh nothing or are infinitely far, so
        just one of the pieces that end there is on a finite path."""
        text, before = place.open + c, place.before
        last = next(p for k, b in enumerate(before) if (p := text[k:]) == c or p in self.ids and self._merged(p)
                    if not b or self.borders[b, p])
        going = [text[k:] in self.begun for k in range(len(text))]
        first = going.index(True) if True in going else len(text)
        kept = [b if b and going[k] and self.matter[b, text[k:]] else "" for k, b in enumerate(before)]
        return self._place(sys.intern(text[first:]), (*kept[first:], sys.intern(last)))

    def _parts(self, text: str) -> Iterator[str]:
        """Parts of a text that no piece crosses, so that their paths are independent."""
        first = 0
        while first < len(text):
            end = first + PART
            while end < len(text) and text[end - 1:end + 1] in self.joined:
                end += 1
            yield text[first:end]
            first = end

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none for an empty one."""
        if not text:
            return np.zeros(0, np.int32)
        codes = []
        for part in self._parts(SPACE + text.replace(" ", SPACE)):
            places = list(accumulate(part, getitem, initial=self._place("", ("",))))
            at, path = len(part), []
            while at:
                place = places[at]
                path.append(place.code)
                at -= place.length
            codes.append(b"".join(reversed(path)))
        return np.frombuffer(b"".join(codes), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids. Marks that stood in the encoded text come back as spaces."""
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


class Remembered(dict):
    """Results of a function of one value. When there are too many, those not asked for
    since the last time are forgotten."""

    def __init__(self, of) -> None:
        self.of, self.earlier = of, {}

    def __missing__(self, value):
        if len(value) > LONGEST_REMEMBERED:
            return self.of(value)
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        out = self.earlier.get(value)
        if out is None:
            out = self.of(value)
        self[value] = out
        return out


def encode(docs: DataFrame, model: Transducer, kept: list[str] | None = None) -> DataFrame:
    """Adds ``n_tokens``, ``token_ids`` and ``decodes`` (whether the ids decode to the
    text, with spaces for any marks in it) to the columns ``kept`` of ``docs`` (by default
    all); column ``text`` is encoded. A null text is encoded as an empty one. Columns of
    ``docs`` with these names are replaced. Texts that aren't kept needn't be copied back."""
    new = ["n_tokens", "token_ids", "decodes"]
    names = [c for c in (docs.columns if kept is None else kept) if c not in new]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            texts = batch.column("__t")
            for first, end, _, _ in textbytes.blocks(texts):
                own = texts.slice(first, end - first).to_pylist()
                ids = [model.encode(t) for t in own]
                same = [model.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, own)]
                size = np.array([len(i) for i in ids], np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)),
                                                 pa.array(np.concatenate(ids)))
                rest = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rest.columns[:-1], pa.array(size), lists, pa.array(same)],
                                                 names=[*rest.schema.names[:-1], "__n", "__i", "__d"])

    rows = docs.select(*names, F.coalesce("text", F.lit("")).alias("__t"))
    schema = rows.drop("__t").withColumns({"__n": F.lit(0).cast("long"), "__i": F.array(F.lit(0)), "__d": F.lit(True)}).schema
    return rows.mapInArrow(run, schema).withColumnsRenamed(dict(zip(["__n", "__i", "__d"], new)))


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of every document: doc_id, n_tokens, token_ids, decodes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode(docs, Transducer.load(model_path()), ["doc_id"])
