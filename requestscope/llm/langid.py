"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of the letters within
words, learned from a bounded sample of labelled documents.  The models lie
in sorted arrays of n-gram hashes with one column per language, so one binary
search serves all of them.  A text takes the language whose model needs the
fewest bits per letter; texts that even the best model finds strange, by the
standard of held-back sample documents, are marked as rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestscope.llm.storage import documents, in_small_batches, stored
from requestscope.llm.words import is_latin, mix

ORDER = 4
DISCOUNT = 0.75
SAMPLE_DOCS = 400
SAMPLE_CHARS = 20_000
CACHED_WORDS = 300_000
MEASURED_WORDS = 10_000
STRANGE = 0.005
UNKNOWN = "und"
HELD_OUT = 2

_WORD = regex.compile(r"[\p{L}\p{M}]*\p{L}[\p{L}\p{M}]*")
# The same for texts below U+0100 in lower case, which hold no marks.
_LATIN_WORD = re.compile(r"[a-zªµºß-öø-ÿ]+")
_EDGE = " "


def words_of(text: str) -> list[str]:
    text = text.lower()
    return (_LATIN_WORD if is_latin(text) else _WORD).findall(text)


def ngrams(words: list[str], order: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For n from 1 to ``order``: hashes of the n letters up to each letter, and of the n - 1 before it.

    A word is its letters and one closing edge, after order - 1 opening edges.
    """
    text = "".join(_EDGE * (order - 1) + w + _EDGE for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    lengths = np.array([len(w) + 1 for w in words])
    at = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(words) + 1) * (order - 1), lengths)
    grams, contexts = [mix(codes[at])], [np.zeros(len(at), np.uint64)]
    for n in range(1, order):
        code = codes[at - n] * np.uint64(2 * n + 3)
        grams.append(mix(grams[-1] + code))
        contexts.append(mix(contexts[-1] + code))
    return grams, contexts


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key in a sorted array; its length where there is none."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return np.where(keys[at] == wanted, at, len(keys)) if len(keys) else np.zeros(len(wanted), int)


@dataclass
class Models:
    """All languages' models: per order, sorted n-gram and context hashes with a column per language.

    The last row of ``own`` and ``left`` stands for what was never seen.
    """
    langs: list[str]
    grams: list[np.ndarray]
    own: list[np.ndarray]
    contexts: list[np.ndarray]
    left: list[np.ndarray]
    letters: int
    limits: np.ndarray | None = None
    scale: float = 1.0

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits that each model needs for each word."""
        order = len(self.grams)
        p = np.full((1, len(self.langs)), 1.0 / self.letters)
        for n, (gram, context) in enumerate(zip(*ngrams(words, order))):
            p = self.own[n][_find(self.grams[n], gram)] + self.left[n][_find(self.contexts[n], context)] * p
        starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])[:-1]])
        return np.add.reduceat(-np.log2(p), starts, axis=0)


def train(texts: dict[str, list[str]], order: int = ORDER) -> Models:
    """Interpolated Kneser-Ney models of each language's texts.

    The highest order counts n-grams; a lower one counts the distinct letters
    before each.  Each count loses ``DISCOUNT``, and a context hands what its
    letters lose to the next lower order.
    """
    seen = []
    for lang in texts:
        words = [w for t in texts[lang] for w in words_of(t)] or [""]
        seen.append(ngrams(words, order))
    model = Models(list(texts), [], [], [], [], 1 + len({c for ts in texts.values() for t in ts for c in t.lower()}))
    for n in range(order):
        tables = []
        for gram, context in seen:
            _, first, times = np.unique(gram[min(n + 1, order - 1)], return_index=True, return_counts=True)
            keys, which = np.unique(gram[n][first], return_inverse=True)
            counts = np.bincount(which, times if n == order - 1 else None)
            place = np.zeros(len(keys), int)
            place[which] = first
            heads, head = np.unique(context[n][place], return_inverse=True)
            total = np.bincount(head, counts)
            tables.append((keys, (counts - DISCOUNT) / total[head], heads, DISCOUNT * np.bincount(head) / total))
        all_keys = np.unique(np.concatenate([t[0] for t in tables]))
        all_heads = np.unique(np.concatenate([t[2] for t in tables]))
        own, left = np.zeros((len(all_keys) + 1, len(tables))), np.ones((len(all_heads) + 1, len(tables)))
        for i, (keys, p, heads, rest) in enumerate(tables):
            own[np.searchsorted(all_keys, keys), i] = p
            left[np.searchsorted(all_heads, heads), i] = rest
        model.grams.append(all_keys)
        model.own.append(own)
        model.contexts.append(all_heads)
        model.left.append(left)
    return model


class Identifier(dict):
    """Finds the language of texts; keeps the bits of the words it has met."""

    def __init__(self, models: Models):
        super().__init__()
        self.models, self.new = models, []
        self.table = np.zeros((1 << 12, len(models.langs) + 1))

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at

    def measure_new_words(self) -> None:
        """Fill in the rows of the words met since the last call."""
        if len(self) > len(self.table):
            larger = np.zeros((2 * len(self), self.table.shape[1]))
            larger[:len(self.table)] = self.table
            self.table = larger
        at = len(self) - len(self.new)
        for first in range(0, len(self.new), MEASURED_WORDS):
            words = self.new[first:first + MEASURED_WORDS]
            rows = self.table[at + first:at + first + len(words)]
            rows[:, :-1], rows[:, -1] = self.models.bits(words), [len(w) + 1 for w in words]
        self.new = []

    def rates(self, texts: list[str]) -> list[np.ndarray | None]:
        """Bits per letter of each text under each model; None for a text without letters."""
        if len(self) > CACHED_WORDS:
            self.clear()
        places = [np.fromiter(map(self.__getitem__, words_of(text)), np.int32) for text in texts]
        self.measure_new_words()
        totals = [self.table[at].sum(axis=0) if len(at) else None for at in places]
        return [None if total is None else total[:-1] / total[-1] for total in totals]

    def calibrate(self, texts: dict[str, list[str]]) -> None:
        """Set the rejection limits and the steepness of scores from texts the models haven't seen."""
        rows = [(i, r) for i, lang in enumerate(self.models.langs) for r in self.rates(texts.get(lang, [])) if r is not None]
        self.models.limits = np.array([np.quantile([r[i] for j, r in rows if i == j] or [np.inf], 1 - STRANGE)
                                       for i in range(len(self.models.langs))])
        loss = {s: -sum(np.log(max(_shares(r, s)[i], 1e-9)) for i, r in rows) for s in (1, 2, 4, 8, 16, 32)}
        self.models.scale = min(loss, key=loss.get)

    def identify(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """For each text: language, score from 0 to 1, and whether it is too strange to trust them."""
        found = []
        for rates in self.rates([text or "" for text in texts]):
            if rates is None:
                found.append((UNKNOWN, 0.0, True))
                continue
            best = int(np.argmin(rates))
            found.append((self.models.langs[best], float(_shares(rates, self.models.scale)[best]),
                          bool(rates[best] > self.models.limits[best])))
        return found


def _shares(rates: np.ndarray, scale: float) -> np.ndarray:
    x = np.exp2(-(rates - rates.min()) * scale)
    return x / x.sum()


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> Models | None:
    """Models from (doc_id, text, lang), fitted on at most ``sample_docs`` documents a language.

    The sample takes the documents with the smallest hashes, and of each at most
    ``sample_chars`` characters from a place that the hash picks.  Only hashes
    are ranked; texts are fetched for those chosen.  Four fifths train the
    models and the rest calibrate them.  Repeated rows count once.  Rows without
    letters or language teach nothing; None if there are no others.
    """
    keyed = labelled.where(F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}"))).select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("key"))
    place = F.dense_rank().over(Window.partitionBy("lang").orderBy("key"))
    # Stored, this short list has a known size, and no text needs to be shuffled to meet it.
    chosen = stored(keyed.select("lang", "key", place.alias("place")).where(F.col("place") <= sample_docs).distinct(), "language_sample")
    room = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    piece = F.substring("text", (F.pmod("key", room) + 1).cast("int"), F.lit(sample_chars))
    sample = (keyed.join(chosen, ["lang", "key"]).select("lang", "place", piece.alias("text")).dropDuplicates(["lang", "place"])
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("texts")).orderBy("lang").collect())
    if not sample:
        return None
    texts = {row["lang"]: [x["text"] for x in row["texts"]] for row in sample}
    held_back = {lang: own[::5] for lang, own in texts.items()}
    identifier = Identifier(train({lang: [t for i, t in enumerate(own) if i % 5] or own for lang, own in texts.items()}))
    identifier.calibrate(held_back)
    return identifier.models


def language(text: Column, models: Models | None) -> Column:
    """Struct of lang, score (0 to 1) and rejected for each whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when there are no models.  Equal rates go to the language that
    sorts first.
    """
    fields = [("lang", T.StringType()), ("score", T.DoubleType()), ("rejected", T.BooleanType())]
    if models is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    shared = SparkSession.active().sparkContext.broadcast(models)
    own: list[Identifier] = []  # one for each task

    @F.arrow_udf(T.StructType([T.StructField(*f) for f in fields]))
    def identify(texts: pa.Array) -> pa.Array:
        if not own:
            own.append(Identifier(shared.value))
        found = own[0].identify(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(
            (pa.string(), pa.float64(), pa.bool_()))], [name for name, _ in fields])

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters of them that are not held out."""
    docs = in_small_batches(documents(spark, tables_dir)).withColumn(
        "held_out", F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == HELD_OUT)
    models = learn(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language(F.col("text"), models).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
