"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

The merges of a word are chosen by a segment tree over its adjacent pairs.  A
leaf holds the rank and place of a pair, a node the least of its leaves, so
the root is always the leftmost pair of the lowest rank.  A merge changes
three leaves at most, and each change climbs to the root in logarithmic
time, so one word of a million letters is no harder per letter than a short
one.

The tokenizer's file also says how texts are split into words.  Words repeat,
so each task keeps the ids of those it has met.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, pre_tokenizers

from requestscope.llm.storage import documents, in_small_batches
from requestscope.llm.words import is_latin

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000
CACHED_LETTERS = 64


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, and the other bytes,
    in order, for the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder(dict):
    """Maps a word to its token ids, as the bytes of 32-bit numbers."""

    def __init__(self, model: dict):
        super().__init__()
        vocab = self.vocab = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode([self.letters[b] for b in word.encode()]), np.int32).tobytes()
        if len(word) <= CACHED_LETTERS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, word: list[str]) -> list[int]:
        """Token ids of a word given as the letters of its bytes."""
        vocab, merges = self.vocab, self.merges
        ids = [vocab[c] for c in word[:-1]]
        ids.append(vocab[word[-1] + self.word_end])
        n = len(ids)
        if n == 1:
            return ids
        leaves = 1 << (n - 2).bit_length() if n > 2 else 1
        none = len(merges) * n
        tree = [none] * (2 * leaves)
        for i in range(n - 1):
            pair = merges.get((ids[i], ids[i + 1]))
            if pair:
                tree[leaves + i] = pair[0] * n + i
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        while tree[1] < none:
            i = tree[1] % n
            j = after[i]
            ids[i] = merges[ids[i], ids[j]][1]
            ids[j] = -1
            k = after[i] = after[j]
            changed = [(j, none)]
            if k < n:
                before[k] = i
                pair = merges.get((ids[i], ids[k]))
                changed.append((i, pair[0] * n + i if pair else none))
            else:
                changed.append((i, none))
            h = before[i]
            if h >= 0:
                pair = merges.get((ids[h], ids[i]))
                changed.append((h, pair[0] * n + h if pair else none))
            for at, value in changed:
                node = leaves + at
                if at >= n - 1 or tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    if other < value:
                        value = other
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [x for x in ids if x >= 0]


@lru_cache(maxsize=1)
def recent_letters() -> frozenset[str]:
    """Letters, digits and marks that Unicode has gained since version 3.2, and all free places.

    Libraries built on different Unicode versions disagree about these alone.
    """
    def kind(category: str) -> str:
        return category[0] if category[0] in "LNM" else ""

    old = unicodedata.ucd_3_2_0
    return frozenset(c for c in map(chr, range(0x110000))
                     if kind(old.category(c)) != kind(now := unicodedata.category(c)) or now == "Cn" and c < "\U00032000")


def latin_pattern(pattern: str) -> str:
    """The pattern with the characters below U+0100 in place of its classes of characters."""
    def members(kind: str) -> str:
        return "".join(re.escape(c) for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)

    return pattern.replace(r"\p{L}", members("L")).replace(r"\p{N}", members("N")).replace(r"\s", r"\t-\r \x85\xa0")


class TextCodec:
    """Encodes and decodes whole texts.

    Reads tokenizer files that normalise by NFC and lower case, split texts
    into the matches of one pattern, and write words as byte letters.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        split, letters = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or letters["type"] != "ByteLevel":
            raise ValueError(f"{path} prepares texts in a way that is not supported")
        white = r"\p{White_Space}"
        self.library = Tokenizer.from_file(path).normalizer
        self.library_split = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.recent = recent_letters()
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"\s", white))
        self.latin_word = re.compile(latin_pattern(split["pattern"]["Regex"]))
        self.words = WordEncoder(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = np.array([""] * (1 + max([*self.words.vocab.values(), *self.special.values()])), object)
        for token, i in [*self.words.vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def encode(self, text: str) -> np.ndarray:
        parts = self.marks.split(text) if any(mark in text for mark in self.special) else [text]
        return np.frombuffer(b"".join(
            np.int32(self.special[part]).tobytes() if part in self.special else
            b"".join(map(self.words.__getitem__, self.split(part))) for part in parts), np.int32)

    def split(self, text: str) -> list[str]:
        """Words of the text: composed characters, in lower case letter by letter (a final sigma is like any other)."""
        if is_latin(text):
            return self.latin_word.findall(text.lower())
        if not self.recent.isdisjoint(text):
            return [word for word, _ in self.library_split.pre_tokenize_str(self.library.normalize_str(text))]
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by blanks, as the vocabulary names no other way."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def codec(path: str) -> TextCodec:
    return TextCodec(path)


def encoder(path: str):
    """A function of a text column that gives its token ids; null is an empty text."""
    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(text: pa.Array) -> pa.Array:
        coder, ids, ends = codec(path), [], [0]
        for value in text:
            own = coder.encode(value.as_py() or "")
            ids.append(own)
            ends.append(ends[-1] + len(own))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids]))
    # Keeps Spark from encoding once for each use of the ids.
    return encode.asNondeterministic()


def decoder(path: str):
    """A function of a column of token ids that gives their text; null ids give null."""
    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        coder = codec(path)
        return pa.array([None if x.as_py() is None else coder.decode(x.values.to_numpy()) for x in ids], pa.string())
    return decode


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc`` (the whole row) and ``token_ids`` of its whole text."""
    return in_small_batches(docs).select(F.struct("*").alias("doc"), encoder(path)("text").alias("token_ids"))


def token_digests(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for every document.

    ``path`` is the tokenizer's file, by default the production vocabulary in
    the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ids = encode_texts(documents(spark, tables_dir).select("doc_id", "text"), path).select("doc.doc_id", "token_ids")
    both = ids.withColumn("decoded", decoder(path)("token_ids"))
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
