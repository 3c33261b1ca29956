"""Encodes texts with a BPE vocabulary, each shared stretch only once.

Texts are cut where a rolling hash of the last bytes hits a mask, so copies of
a passage are cut alike wherever they stand, and a chunk met again takes its
ids from a store.  A cut may part a word.  At every joint the parted word is
encoded anew as a whole; all other words lie inside a chunk, and their ids
don't depend on what is around them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from partsflow.llm.words import mixed, utf8

# Lower-case letters that stay as they are when a text is normalised.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(f"[{_LETTERS}]+")
_GEAR = mixed(np.arange(1, 257)).astype(np.uint32)


def chunk_edges(data: bytes, bits: int = 8) -> list[int]:
    """0, the places where the hash of the last 16 bytes ends in ``bits``
    zeros (one in 2**bits on average), and the length."""
    rolled = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        rolled[width:] += rolled[:-width] << np.uint32(width)
    cuts = np.flatnonzero(rolled[15:] >> np.uint32(32 - bits) == 0) + 16
    return [0, *cuts[cuts < len(data)].tolist(), len(data)]


class _Store(dict):
    """Keeps what ``make`` returned per key; a full store drops its older half."""

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        if len(self) >= self.size:
            for old in list(islice(self, self.size // 2)):
                del self[old]
        made = self[key] = self.make(key)
        return made


class ChunkEncoder:
    """Encodes and decodes with stores of chunks and words met before.

    Serves vocabularies that drop white space and decode to tokens parted by
    blanks.  ``store_size`` bounds the words kept.  Results don't depend on
    what the stores hold.
    """

    def __init__(self, vocabulary: str, store_size: int = 400_000):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {}
        a, b, both = (self._whole(x) for x in (b"a", b"b", b" a\n b "))
        if both != (a[0] + b[0], a[1] + b" " + b[1]):
            raise ValueError("the vocabulary must drop white space and decode to tokens parted by blanks")
        stand_for = {ord(c): pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in _LETTERS}
        if self._plain(_LETTERS, stand_for) == self._whole(_LETTERS.encode()) and self._whole(b"Ab.,") == self._whole(b"ab .,"):
            self.letters = stand_for
        self.words = _Store(self._word, store_size)
        self.chunks = _Store(self._chunk, store_size // 16)

    def _whole(self, word: bytes) -> tuple[bytes, bytes]:
        """Ids and decoded text by the tokenizer's own steps."""
        ids = self.tokenizer.encode(word.decode("utf-8", "surrogatepass"), add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids), self.tokenizer.decode(ids, skip_special_tokens=False).encode()

    def _plain(self, word: str, letters: dict[int, str]) -> tuple[bytes, bytes]:
        """The same for a word of plain letters, which needs no normalising."""
        tokens = self.tokenizer.model.tokenize(word.translate(letters))
        return pack(f"<{len(tokens)}I", *[x.id for x in tokens]), " ".join([x.value for x in tokens]).encode()

    def _word(self, word: bytes) -> tuple[bytes, bytes]:
        if self.letters:
            core = word.lower().rstrip(b".,;:!?")
            if core and _PLAIN.fullmatch(text := core.decode("utf-8", "surrogatepass")):
                if core == word:
                    return self._plain(text, self.letters)
                first, end = self.words[core], word[len(core):]
                second = self.words[end] if end else (b"", b"")
                return first[0] + second[0], b" ".join(filter(None, (first[1], second[1])))
        return self._whole(word)

    def _words(self, words: list[bytes]) -> tuple[bytes, bytes]:
        """Ids and decoded text of whole words in order."""
        found = list(map(self.words.__getitem__, words))
        return b"".join([x[0] for x in found]), b" ".join([x[1] for x in found if x[1]])

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes, bytes] | None:
        """What comes before the first white space and after the last one, and
        ids and text of the words between; None if there is no white space."""
        words = (b"." + chunk + b".").split()
        if len(words) < 2:
            return None
        return words[0][1:], *self._words(words[1:-1]), words[-1][:-1]

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and the text they decode to."""
        data = utf8(text)
        edges = chunk_edges(data)
        ids, texts, parted = [], [], []
        for a, b in zip(edges, edges[1:]):
            chunk = data[a:b]
            known = self.chunks[chunk] if len(chunk) < 4096 else self._chunk(chunk)
            if known is None:
                parted.append(chunk)
                continue
            head, inner, decoded, tail = known
            joint = self._joint([*parted, head])
            ids += (joint[0], inner)
            texts += (joint[1], decoded)
            parted = [tail]
        joint = self._joint(parted)
        return b"".join([*ids, joint[0]]), b" ".join(filter(None, [*texts, joint[1]])).decode()

    def _joint(self, parts: list[bytes]) -> tuple[bytes, bytes]:
        word = b"".join(parts)
        if not word:
            return b"", b""
        return self._words([word]) if len(word) < 256 else self._whole(word)


@lru_cache(1)
def _encoder(vocabulary: str) -> ChunkEncoder:
    return ChunkEncoder(vocabulary)


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian 32-bit integers) and the decoded
    text of every row.  ``vocabulary`` is the content of a tokenizer file.

    A null or blank text has no tokens; ids are those of the whole text with
    no special tokens added; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at:at + 512]
                found = [encoder.encode(x) for x in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_tokens": [len(ids) // 4 for ids, _ in found],
                                    "ids": [ids for ids, _ in found], "decoded": [text for _, text in found]})

    rows = docs.select("doc_id", "text")
    return rows.mapInPandas(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary, decoded string")


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content; by default of the lower-case word
    vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoding_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for the whole
    ``documents`` table, to compare encodings without keeping them."""
    found = encoded(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary(vocabulary))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
