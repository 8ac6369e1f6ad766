"""Toxicity by compression distance.

Two zstandard dictionaries are trained from labelled documents, one on
ordinary text and one on toxic text. A short window of words that compresses
better with the toxic dictionary than with the ordinary one reads like toxic
text; how often that happens, and by how much, gives a document's score.

* Text is compared as word stems: letters only, lower case. A long word gives
  stems of ``STEM`` bytes that cover all of it. The last one ends where the word
  ends and is written backwards, so that endings are compared with endings only;
  a short word is repeated up to that length. Whole stems then match or
  don't, and a chance match of a few letters saves nothing. Scripts without
  spaces between words give a stem for every two neighbouring characters.
* The ordinary dictionary holds the stems that most ordinary documents use,
  without those that tell toxic documents apart. The toxic one holds the same
  and the stems that toxic documents use significantly more often, so the two
  differ only in what is telling.
* Every window ends in a fixed carrier that both dictionaries hold.
  Zstandard stores a block raw unless it saves a few bytes overall; the
  carrier's saving keeps the length of every window informative.
* Half of the labelled sample trains the dictionaries, the other half
  calibrates the score (a logistic curve over counts of telling windows), so
  no document calibrates a dictionary that it helped to train.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.textbytes import byte_chunks

STEM = 8
#: Seven stems: with under 64 bytes of literals zstandard skips entropy coding, which would cost four times as much.
WINDOW_WORDS = 7
SAVINGS = (2, 3, 5, 8)
CARRIER = b"#0123456789@ABCDEFGHIJK#"
#: Likelihood-ratio statistic from which a stem counts as telling; by chance one stem in about two million passes.
TELLING = 25.0
COMMON_STEMS = 200
TELLING_STEMS = 500

_LETTER = np.full(256, 32, np.uint8)
for _c in (*range(97, 123), *range(128, 256)):
    _LETTER[_c] = _c
#: Non-letters beyond ASCII, such as curly quotes, long dashes and no-break spaces.
_OTHER = r"[^\x00-\x7F\p{L}\p{M}]+"
#: Thai and Lao, Myanmar, Khmer, kana, Han and its compatibility forms, half-width kana: first and last code point.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F))
#: Row n: the byte positions that fill a stem from a word of n bytes.
_FILL = np.array([[i % max(n, 1) for i in range(STEM)] for n in range(STEM + 1)])


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word, and of each pair of neighbours in scripts without spaces."""
    gap = text == 32
    lead = np.flatnonzero(text >= 0xE0)
    if len(lead):
        # spaces follow the last text, so the bytes after a lead byte exist
        a, b, c = (text[lead + i].astype(np.int32) for i in range(3))
        code = (a & 15) << 12 | (b & 63) << 6 | c & 63
        width = np.where(a >= 0xF0, 4, 3)
        # four bytes from F0 A0 on are rare Han characters
        unspaced = np.where(width == 4, (a == 0xF0) & (b >= 0xA0), np.any([(code >= m) & (code <= n) for m, n in _UNSPACED], 0))
        lead, width = lead[unspaced], width[unspaced]
        for i in range(4):
            gap[lead[width > i] + i] = True
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    if not len(lead):
        return starts, ends
    joined = lead[:-1] + width[:-1] == lead[1:]
    followed, preceded = np.append(joined, False), np.append(False, joined)
    stop = lead + width + np.where(followed, np.append(width[1:], 0), 0)
    own = followed | ~preceded
    starts, ends = np.concatenate([starts, lead[own]]), np.concatenate([ends, stop[own]])
    order = np.argsort(starts)
    return starts[order], ends[order]


def word_stems(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, stems as an n x STEM byte array, number of stems of each row)."""
    lowered = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), _OTHER, " ")
    spaced = pc.binary_join_element_wise(lowered, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    for row, raw, offsets in byte_chunks(spaced):
        text = np.concatenate([[np.uint8(32)], _LETTER[raw], np.full(STEM, 32, np.uint8)])
        starts, ends = _words(text)
        length = ends - starts
        pieces = -(-length // STEM)
        before = np.append(0, np.cumsum(pieces))
        word = np.repeat(np.arange(len(starts)), pieces)
        shift = np.minimum((np.arange(before[-1]) - before[word]) * STEM, np.maximum(length[word] - STEM, 0))
        stems = text[(starts[word] + shift)[:, None] + _FILL[np.minimum(length[word], STEM)]]
        final = np.flatnonzero((shift > 0) & (shift == length[word] - STEM))
        stems[final] = stems[final, ::-1]
        yield row, stems, np.diff(before[np.searchsorted(starts, offsets + 1)])


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration; a few kilobytes, sent with each task."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=6, window_log=12, hash_log=10, chain_log=10,
        search_log=1, target_length=32, write_content_size=0, write_dict_id=0, write_checksum=0)
    trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=trained)


def _lengths(compressor: zstandard.ZstdCompressor, windows: np.ndarray) -> np.ndarray:
    n, width = windows.shape
    segments = np.stack([np.arange(n, dtype=np.uint64) * np.uint64(width), np.full(n, width, np.uint64)], 1)
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(windows.tobytes(), segments.tobytes()))
    return np.fromiter(map(len, packed), np.int64, n)


class _Scorer:
    """Compression lengths of all windows of a batch of texts, summed up per text."""

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = _compressor(model.ordinary), _compressor(model.toxic)
        self.weights = np.array(model.weights)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: windows whose saving reaches each of SAVINGS, bytes saved, windows."""
        out = np.zeros((len(texts), len(SAVINGS) + 2))
        carrier = np.frombuffer(CARRIER, np.uint8)
        for row, stems, words in word_stems(texts):
            windows = -(-words // WINDOW_WORDS)
            total = int(windows.sum())
            if not total:
                continue
            first_word, first_window = np.cumsum(words) - words, np.cumsum(windows) - windows
            slots = np.full((total * WINDOW_WORDS, STEM), 35, np.uint8)
            slots[np.arange(len(stems)) + np.repeat(first_window * WINDOW_WORDS - first_word, words)] = stems
            block = np.concatenate([slots.reshape(total, -1), np.broadcast_to(carrier, (total, len(carrier)))], 1)
            saved = _lengths(self.ordinary, block) - _lengths(self.toxic, block)
            doc = np.repeat(np.arange(len(words)), windows)
            part = out[row:row + len(words)]
            for k, least in enumerate(SAVINGS):
                part[:, k] = np.bincount(doc[saved >= least], minlength=len(words))
            part[:, -2] = np.bincount(doc, np.where(saved >= SAVINGS[0], saved, 0), len(words))
            part[:, -1] = windows
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_design(self.features(texts)) @ self.weights, -30, 30)))


def _design(features: np.ndarray) -> np.ndarray:
    """Counts on a log scale, and relative to the document's length."""
    counts, windows = features[:, :-1], features[:, -1:]
    return np.concatenate([np.ones((len(features), 1)), np.log1p(counts), 10 * counts / (windows + 10)], 1)


def _calibrated(features: np.ndarray, toxic: np.ndarray, importance: np.ndarray) -> tuple[float, ...]:
    """Weights of a ridge logistic regression, by Newton steps."""
    x = _design(features)
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [0.3] * (len(w) - 1))
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (importance * (p - toxic)) + ridge @ w)
        w -= step / max(1.0, float(np.abs(step).max()) / 5)
    return tuple(w)


def _stem_sets(texts: pa.Array) -> pa.Array:
    """The distinct stems of each text, whole and cut to six bytes."""
    sets: list[list[bytes]] = [[]] * len(texts)
    for row, stems, words in word_stems(texts):
        whole = np.ascontiguousarray(stems).view(f"S{STEM}").ravel()
        stop = np.cumsum(words)
        for i, (a, b) in enumerate(zip(stop - words, stop)):
            distinct = set(whole[a:b].tolist())
            sets[row + i] = list(distinct | {s[:6] for s in distinct})
    return pa.array(sets, pa.list_(pa.binary()))


def _telling(counts: list[tuple[bytes, int, int]], toxic_docs: int, ordinary_docs: int) -> list[bytes]:
    """Stems significantly more frequent in toxic documents, most telling first.

    Of stems that begin alike, the one with the strongest evidence stands for all.
    """
    total = toxic_docs + ordinary_docs
    found = []
    for stem, a, b in counts:
        if a * ordinary_docs <= 3 * b * toxic_docs:
            continue
        cells = ((a, toxic_docs, a + b), (b, ordinary_docs, a + b),
                 (toxic_docs - a, toxic_docs, total - a - b), (ordinary_docs - b, ordinary_docs, total - a - b))
        g2 = 2 * sum(o * math.log(o * total / (n * m)) for o, n, m in cells if o)
        if g2 >= TELLING:
            found.append((-round(g2), -len(stem), stem))
    kept: list[bytes] = []
    for _, _, stem in sorted(found):
        if not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.append(stem)
    return kept[:TELLING_STEMS]


def train(labelled: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """Fit a model on rows (doc_id, text, toxic), toxic being 0 or 1.

    Uses at most ``per_class`` documents of each class, picked by a hash of
    their ids; only stem counts and a few numbers per sampled document reach
    Spark's driver. Rows with another or no label are ignored. Without rows of
    both classes every document scores 0.
    """
    spark = labelled.sparkSession
    labels = labelled.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(CARRIER, CARRIER)
    # fixed before the texts are read, so only ids are ranked
    order = F.xxhash64("doc_id", F.lit("toxicity sample"))
    picked = [r for k in (0, 1) for r in labels.filter(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_class).collect()]
    ids = spark.createDataFrame([(r["doc_id"],) for r in picked], labels.select("doc_id").schema).distinct()
    sample = labelled.filter(F.col("toxic").isin(0, 1)).join(F.broadcast(ids), "doc_id", "left_semi")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0

    stem_sets = F.arrow_udf(_stem_sets, "array<binary>")
    learn = sample.filter(half).select(F.col("toxic").cast("int").alias("toxic"), stem_sets("text").alias("stems"))
    docs = {0: 0, 1: 0}
    counted = (learn.select("toxic", F.explode(F.array_append("stems", F.lit(b""))).alias("stem"))
               .groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")))
    # a stem in fewer than four toxic documents can't be significant; the common ones are the ordinary dictionary
    common = [r for r in counted.orderBy(F.desc("b"), "stem").limit(4 * COMMON_STEMS).collect()]
    docs[1], docs[0] = next(((r["a"], r["b"]) for r in common if not r["stem"]), (0, 0))
    skewed = counted.filter((F.col("a") >= 4) & (F.col("a") * max(docs[0], 1) > 3 * F.col("b") * max(docs[1], 1)) & (F.length("stem") > 0))
    rare = skewed.orderBy(F.desc(F.col("a") / (F.col("b") + 1)), F.desc("a"), "stem").limit(20 * TELLING_STEMS).collect()
    telling = _telling([(bytes(r["stem"]), r["a"], r["b"]) for r in rare], max(docs[1], 1), max(docs[0], 1))
    plain = [bytes(r["stem"]) for r in common if len(r["stem"]) == STEM and not bytes(r["stem"]).startswith(tuple(telling))]
    shared = b"".join(plain[:COMMON_STEMS][::-1])
    model = ToxicityModel(shared + CARRIER, b"".join(s.ljust(STEM, b"#") for s in telling[::-1]) + shared + CARRIER)

    rows = sample.filter(~half).select("toxic", _feature_column(model, "text").alias("f")).collect()
    toxic = np.array([r["toxic"] for r in rows], float)
    if len(set(toxic)) < 2:
        return ToxicityModel(CARRIER, CARRIER)
    taken = {k: max(1, int((toxic == k).sum())) for k in (0, 1)}
    importance = np.where(toxic == 1, sizes[1] / taken[1], sizes[0] / taken[0])
    weights = _calibrated(np.array([r["f"] for r in rows]), toxic, importance / importance.mean())
    return ToxicityModel(model.ordinary, model.toxic, weights)


def _feature_column(model: ToxicityModel, text: str) -> Column:
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for texts in batches:
            yield pa.array(list(scorer.features(texts)), pa.list_(pa.float64()))

    features.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(features, "array<double>")(text)


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The probability, 0 to 1, that a text is toxic; from the whole text and nothing else.

    A null or a text without letters is scored as a document without words.
    """
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model) if model.weights else None
        for texts in batches:
            yield pa.array(scorer.scores(texts) if scorer else np.zeros(len(texts)), pa.float64())

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "double")(text)
