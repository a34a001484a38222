"""SentencePiece BPE encoding by backtracking, and decoding.

A sequence of pieces is the merge-order encoding of a text exactly when each adjacent
pair is what merging the two pieces' joint text gives.  So the encoder takes the longest
piece at each position, checks it against the piece before, and steps back where no
piece fits, marking positions from which no encoding can follow.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
MODEL_FILE = "piece_bpe_32k.model"
# Bounds the memory of each Python worker; frequent words come back at once.
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 100_000


class KnownWords(dict):
    """Ids of the words met so far; very long words are not kept."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word)
        if len(word) <= 100:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(len(self.names))]
        byte = [model.is_byte(i) for i in range(len(self.names))]
        self.bytes = {i: int(self.names[i][3:5], 16) for i, is_byte in enumerate(byte) if is_byte}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        self.special = {i for i, is_special in enumerate(special) if is_special}
        self.unknown = model.unk_id()
        self.ids = {n: i for i, n in enumerate(self.names) if not special[i] and not byte[i]}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for name in self.ids:
            self.automaton.add_word(name, len(name))
        self.automaton.make_automaton()
        # Where no piece joins two characters, the text can be cut and its parts encode
        # independently: before spaces, and mostly also where a mark follows a letter.
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in self.ids):
            raise ValueError("the model has pieces that span words")
        marks_apart = not any(re.search(f"[{LATIN}][^{LATIN}{SPACE}]", name) for name in self.ids)
        self.part = re.compile(
            f"{SPACE}*[^{SPACE}{LATIN}]*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+"
            if marks_apart else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
        )
        self.fits = lru_cache(REMEMBERED_PAIRS)(self._fits)
        self.whole = lru_cache(REMEMBERED_PAIRS)(lambda piece: self.merge(piece) == [piece])
        self.known = KnownWords(self._word)
        self.numbers = [str(i) for i in range(len(self.names))]
        self.plain = [name.replace(SPACE, " ") for name in self.names]
        # An ASCII byte is a character whatever stands beside it.
        for i, value in self.bytes.items():
            self.plain[i] = chr(value)
        self.not_plain = self.special | {i for i, value in self.bytes.items() if value > 127}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging its best-scored neighbours in turn."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                break
            _, i = min(joined)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        # Two pieces that form a third would merge further.
        return left + right not in self.scores and self.merge(left + right) == [left, right]

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, by backtracking."""
        # Matches come in order of their ends, so the longest from each start stays.
        longest = {last - length + 1: length for last, length in self.automaton.iter(text)}
        closed = bytearray(len(text) + 1)
        taken: list[str] = []
        position, length = 0, longest.get(0, 1)
        while position < len(text):
            while length:
                piece = text[position:position + length]
                # A character that is no piece stands for itself.
                if (length == 1 or piece in self.scores) and not closed[position + length]:
                    if self.fits(taken[-1], piece) if taken else self.whole(piece):
                        break
                length -= 1
            if length:
                taken.append(piece)
                position += length
                length = longest.get(position, 1)
            else:
                closed[position] = 1
                piece = taken.pop()
                position, length = position - len(piece), len(piece) - 1
        return taken

    def _word(self, text: str) -> tuple[int, ...]:
        found: list[int] = []
        for piece in self.split(text):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.byte_ids[b] for b in piece.encode()]
        return tuple(found)

    def words(self, text: str) -> list[str]:
        """The text with its spaces marked, cut into parts that encode independently."""
        return self.part.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        """Piece ids of ``text``; none for an empty text."""
        return list(chain.from_iterable(map(self.known.__getitem__, self.words(text))))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        if self.not_plain.isdisjoint(ids):
            return "".join(map(self.plain.__getitem__, ids)).removeprefix(" ")
        out: list[str] = []
        run = bytearray()
        for i in ids:
            if i in self.bytes:
                run.append(self.bytes[i])
                continue
            if run:
                out.append(run.decode("utf-8", "replace"))
                run.clear()
            if i not in self.special:
                out.append(self.names[i])
            elif i == self.unknown:
                out.append(" ⁇ ")
        if run:
            out.append(run.decode("utf-8", "replace"))
        text = "".join(out).replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, made once per Python worker."""
    return PieceCodec(model_file)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_all(texts: pd.Series, pieces: PieceCodec) -> pd.Series:
    """The ids of every text as an array of four bytes an id, as many texts are held at once."""
    return pd.Series([np.array(pieces.encode(text or ""), np.int32) for text in texts], dtype=object)


def encode_texts(docs: DataFrame, model_file: str, column: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of the whole text; null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return encode_all(texts, codec(model_file))

    return docs.withColumn("piece_ids", encode(F.col(column).cast("string")))


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text decoded from them."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(encoded: pd.Series) -> pd.DataFrame:
        pieces = codec(model_file)
        return pd.DataFrame(
            [
                (
                    len(ids),
                    hashlib.sha256(",".join(map(pieces.numbers.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(pieces.decode(ids).encode()).hexdigest(),
                )
                for ids in (row.tolist() for row in encoded)
            ],
            columns=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    encoded = encode_texts(docs.select("doc_id", "text"), model_file)
    return encoded.select("doc_id", digest("piece_ids").alias("d")).select("doc_id", "d.*")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to piece ids and decoded again."""
    return piece_digests(spark.read.parquet(f"{tables}/documents.parquet"), model_path())
