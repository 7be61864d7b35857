"""SentencePiece encoding and decoding of whole texts, for models of the merge (BPE) type.

The encoder finds the one token sequence in which every two neighbours are compatible, which is
what merging pairs by rank would give. An Aho-Corasick automaton finds the longest piece that starts
at a character, from which the shorter ones follow. From left to right the longest piece is taken
whose pair with the token before it survives merging again; where none fits, the encoder steps back
and marks the position as failed in a bitfield, so no position is tried in vain twice and the work
stays linear in the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

SPACE = "▁"
#: Words remembered by each Python worker, the longest word that is remembered, and token pairs. Together
#: they take some 150 MB at most.
REMEMBERED, REMEMBERED_CHARS, REMEMBERED_PAIRS = 300_000, 40, 1 << 17


class PieceEncoder:
    """Encodes with the pieces and scores of a SentencePiece model of the merge type.

    The model may normalise text and fall back to bytes; it may not define symbols of its own.
    """

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_byte(i) or self.library.is_unused(i)}
        self.piece = [self.library.id_to_piece(i) for i in range(size)]
        self.rank = {self.piece[i]: -self.library.get_score(i) for i in range(size) if i not in special}
        self.ids = {self.piece[i]: i for i in range(size) if i not in special}
        self.bytes = {int(self.piece[i][3:5], 16): i for i in range(size) if self.library.is_byte(i)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.rank:
            if len(piece) > 1:  # single characters always match
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        #: For each piece the longest other piece that it starts with; single characters always match.
        self.shorter = {piece: next(piece[:k] for k in range(len(piece) - 1, 0, -1) if k == 1 or piece[:k] in self.rank)
                        for piece in self.rank if len(piece) > 1}
        # A piece with a space inside could join two words; then a text is one unit.
        self.whole = any(SPACE in piece.lstrip(SPACE) for piece in self.rank)
        # Splits at the first space of each run, so that the others stay with the word after them.
        self.runs = re.compile(f"(?<!{SPACE}){SPACE}").split
        self.fits = lru_cache(REMEMBERED_PAIRS)(self._fits)
        self.decimal = {piece: str(i) for piece, i in self.ids.items()}
        self.known: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """Merge the best-ranked neighbours, leftmost first, until none can be merged."""
        parts, rank, never = list(text), self.rank.get, float("inf")
        ranks = [rank(a + b, never) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def _fits(self, before: str, token: str) -> bool:
        """True if merging the two tokens' text again gives these two tokens."""
        return self.merge(before + token) == ([before, token] if before else [token])

    def split(self, text: str) -> list[str]:
        """The pieces of a text that has its spaces escaped."""
        size, fits, shorter = len(text), self.fits, self.shorter
        tokens: list[str] = []
        failed = bytearray()
        at, before = 0, ""
        matches, start, match = self.automaton.iter_long(text), -1, ""
        while at < size:
            if start < at:
                end, match = next(matches, (size, ""))
                start = end + 1 - len(match)
            longest = piece = match if start == at else text[at]
            while piece and not (fits(before, piece) and not (
                    failed and failed[at + len(piece) >> 3] >> (at + len(piece) & 7) & 1)):
                piece = shorter.get(piece, "")
            if piece:
                tokens.append(piece)
                at += len(piece)
                before = piece
                if piece is longest:
                    continue
            else:
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(tokens.pop())
                before = tokens[-1] if tokens else ""
            # Matches follow on the longest piece, so any other place needs a new search.
            matches, start = self.automaton.iter_long(text, at), -1
        return tokens

    def to_ids(self, tokens: Iterable[str]) -> tuple[int, ...]:
        """Piece ids; a character without a piece gives its bytes, or the unknown id."""
        out: list[int] = []
        for token in tokens:
            if token in self.ids:
                out.append(self.ids[token])
            elif self.bytes:
                out.extend(self.bytes[b] for b in token.encode())
            elif not out or out[-1] != self.library.unk_id():
                out.append(self.library.unk_id())
        return tuple(out)

    def unit(self, word: str) -> str:
        """Ids of a space and a word in decimal, joined by commas; short words are remembered."""
        found = self.known.get(word) or self.older.get(word) or self.written(SPACE + word)
        if len(word) < REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED // 2:
                # Words in use move on to the new table before the older one is dropped.
                self.older, self.known = self.known, {}
            self.known[word] = found
        return found

    def written(self, text: str) -> str:
        """Ids of a text that has its spaces escaped, in decimal and joined by commas."""
        tokens = self.split(text)
        found = list(map(self.decimal.get, tokens))
        return ",".join(map(str, self.to_ids(tokens)) if None in found else found)

    def encode(self, text: str) -> tuple[list[int], str]:
        """All ids of a text, and the same in decimal joined by commas."""
        text = self.library.normalize(text)
        if self.whole:
            found = [self.written(text)] if text else []
        else:
            start, *words = text.split(SPACE) if SPACE * 2 not in text else self.runs(text)
            found = list(map(self.known.get, words))
            if None in found:
                found = [f or self.unit(word) for f, word in zip(found, words, strict=True)]
            if start:
                found.insert(0, self.written(start))
        written = ",".join(found)
        return np.fromstring(written, np.int32, sep=",").tolist() if written else [], written


@lru_cache(2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text",
                  with_ids: bool = True) -> DataFrame:
    """Encode and decode each whole text.

    Returns the id column, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text) and, if asked for, the ids. A null text counts as empty
    and has no ids. Rows are independent, so repeated rows give repeated results. The model
    travels with the tasks; it is a vocabulary of fixed size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = source.select("id").schema.add("n_tokens", "long").add("ids_sha256", "string") \
        .add("decoded_sha256", "string")
    schema = schema.add("ids", ArrayType(IntegerType())) if with_ids else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                counts, digests, decoded, lists = [], [], [], []
                for text in part.column(1).to_pylist():
                    ids, written = encoder.encode(text or "")
                    counts.append(len(ids))
                    digests.append(hashlib.sha256(written.encode()).hexdigest())
                    decoded.append(hashlib.sha256(encoder.library.decode(ids).encode()).hexdigest())
                    lists.append(ids if with_ids else None)
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                           pa.array(decoded, pa.string())]
                columns += [pa.array(lists, pa.list_(pa.int32()))] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_pieces(docs, read_model(), with_ids=False)
