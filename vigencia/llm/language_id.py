"""Language of a text by interpolated Kneser-Ney character models.

Each language has a model of the characters of its words: an n-gram's probability
is its discounted count plus the discount's share of the next shorter n-gram's,
and shorter n-grams count the characters they follow, not their occurrences. The
n-grams of all languages stand in one sorted array of hashes for each length, with
a column of log probabilities for each language. A text gets the language with the
lowest cross-entropy in bits a character; when even that is far above what texts
of the language have, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigencia.llm.frames import by_slices, slices
from vigencia.llm.words import coded_words, gram_hashes, ragged, sums_by_text

UNKNOWN = "und"
_VARIES = 10.0  # bits a character that a text of one character may lie above the usual
_ALPHABET = 4096  # characters that a language may still have unseen


def _letters(words: pa.Array) -> pa.Array:
    """Lower-cased words whose runs of other characters than letters and marks became one space inside, none outside."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " ")


@dataclass
class LanguageModels:
    """``grams``, ``logs`` and ``weights`` hold, for each n-gram length, the sorted
    hashes, log2 probabilities and log2 backing-off weights by language; ``floor``
    has the log2 probability of an unknown character, ``usual`` and ``spread`` what
    texts of each language have and how far above it they may lie."""

    languages: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    weights: list[np.ndarray]
    usual: np.ndarray = field(default_factory=lambda: np.zeros(0))
    spread: np.ndarray = field(default_factory=lambda: np.zeros(0))
    floor: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def fit(cls, counts: dict[str, tuple[pa.Array, np.ndarray]], order: int = 5) -> LanguageModels:
        """From each language's distinct words and their counts."""
        languages = sorted(counts)
        seen = []  # by language and length: (hash, log probability, context, suffix, weight of contexts)
        for name in languages:
            words, times = counts[name]
            points, place = ragged(words)
            word = np.cumsum(place == 0) - 1
            hashes = gram_hashes(points, order)
            tables = []
            for k in range(1, order + 1):
                at = np.flatnonzero((place >= k - 1) & (place >= 1))
                gram, first, inverse = np.unique(hashes[k - 1][at], return_index=True, return_inverse=True)
                at0 = at[first]
                # An n-gram at a word's start has nothing before it, so its occurrences count.
                whole = np.bincount(inverse, times[word[at]] * ((place[at] == k - 1) | (k == order)), len(gram))
                context = hashes[k - 2][at0 - 1] if k > 1 else np.zeros(len(gram), np.uint64)
                suffix = hashes[k - 2][at0] if k > 1 else context
                tables.append([gram, whole, context, suffix])
            for k in range(order - 1):  # distinct characters before each shorter n-gram
                longer = tables[k + 1][3]
                tables[k][1] = tables[k][1] + np.bincount(np.searchsorted(tables[k][0], longer), minlength=len(tables[k][0]))
            lower, out = None, []
            for k, (gram, n, context, suffix) in enumerate(tables):
                once, twice = (n == 1).sum(), (n == 2).sum()
                cut = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
                contexts, inverse = np.unique(context, return_inverse=True)
                total = np.bincount(inverse, n, len(contexts))
                weight = cut * np.bincount(inverse, minlength=len(contexts)) / total
                below = 1 / _ALPHABET if lower is None else lower[np.searchsorted(tables[k - 1][0], suffix)]
                lower = np.maximum(n - cut, 0) / total[inverse] + weight[inverse] * below
                out.append((gram, np.log2(lower), context, suffix, contexts, np.log2(weight)))
            seen.append(out)
        grams, logs, weights = [], [], []
        for k in range(order):
            gram, first = np.unique(np.concatenate([s[k][0] for s in seen]), return_index=True)
            context, suffix = (np.concatenate([s[k][i] for s in seen])[first] for i in (2, 3))
            log = np.empty((len(gram), len(languages)), np.float32)
            weight = np.zeros((len(gram), len(languages)), np.float32)
            for j, s in enumerate(seen):
                if k:
                    log[:, j] = logs[k - 1][np.searchsorted(grams[k - 1], suffix), j] + weights[k - 1][np.searchsorted(grams[k - 1], context), j]
                else:
                    log[:, j] = s[0][5][0] - np.log2(_ALPHABET)
                log[np.searchsorted(gram, s[k][0]), j] = s[k][1]
                if k + 1 < order:
                    weight[np.searchsorted(gram, s[k + 1][4]), j] = s[k + 1][5]
            grams.append(gram)
            logs.append(log)
            weights.append(weight)
        model = cls(languages, grams, logs, weights)
        model.floor = np.array([s[0][5][0] - np.log2(_ALPHABET) for s in seen], np.float32)
        return model

    def word_bits(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per word: its bits in each language, and its characters with the space after it."""
        points, place = ragged(words)
        hashes = gram_hashes(points, len(self.grams))
        log = np.tile(self.floor, (len(points), 1))
        before = None
        for k, gram in enumerate(self.grams):
            at = np.flatnonzero((place >= k) & (place >= 1)) if k else np.arange(len(points))
            spot = np.minimum(np.searchsorted(gram, hashes[k][at]), len(gram) - 1)
            found = gram[spot] == hashes[k][at]
            if k:  # back off by the weight of the n-gram's context, if that was seen
                context = before[at - 1]
                known = (context >= 0) & ~found
                log[at[known]] += self.weights[k - 1][context[known]]
            log[at[found]] = self.logs[k][spot[found]]
            before = np.full(len(points), -1)
            before[at[found]] = spot[found]
        log[place == 0] = 0
        starts = np.append(np.flatnonzero(place == 0), len(points))
        return -sums_by_text(log, starts), np.diff(starts) - 1

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text: cross-entropy in bits a character by language, and its characters (0: no letters)."""
        known, codes, starts = coded_words(texts)
        clean = _letters(known)
        distinct = clean.dictionary_encode()
        of_word = distinct.indices.to_numpy(zero_copy_only=False)
        bits, size = self.word_bits(distinct.dictionary)
        blank = pc.index(distinct.dictionary, "").as_py()
        if blank >= 0:
            bits[blank], size[blank] = 0, 0
        codes = of_word[codes] if len(codes) else np.zeros(0, np.int64)
        if not len(bits):
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        n = sums_by_text(size[codes], starts).astype(np.int64)
        return np.maximum(sums_by_text(bits[codes], starts), 0) / np.maximum(n, 1)[:, None], n

    def calibrate(self, texts: pa.Array, languages: list[str], slack: float = 2.0) -> None:
        """Learns from labelled texts, not used for fitting, how far above the usual a text may be.

        Short texts vary more, by ``_VARIES`` over the root of their length. Beyond
        that, the limit lies ``slack`` times as far off as the text in a thousand
        that is furthest off, and 1.5 bits at least.
        """
        some = [self.entropies(texts.slice(at, 100)) for at in range(0, max(len(texts), 1), 100)]
        entropy, n = (np.concatenate(x) for x in zip(*some))
        own = np.array([self.languages.index(x) for x in languages], np.int64)
        self.usual, self.spread = np.zeros(len(self.languages)), np.full(len(self.languages), 1.5)
        for j in range(len(self.languages)):
            mine = np.flatnonzero((own == j) & (n > 0))
            if len(mine):
                self.usual[j] = np.average(entropy[mine, j], weights=n[mine])
                off = entropy[mine, j] - self.usual[j] - _VARIES / np.sqrt(n[mine])
                self.spread[j] = max(1.5, slack * np.quantile(off, 0.999))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: language, score from 0 to 1, whether it is accepted, and the lowest cross-entropy."""
        some = pc.match_substring_regex(pc.fill_null(texts, ""), r"\pL").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), some, np.zeros(len(texts))
        entropy, n = self.entropies(texts)
        n = np.where(some, n, 0)  # marks alone make no language
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        score = 1 / np.exp2(-8 * (entropy - lowest[:, None])).sum(axis=1)
        limit = self.usual[best] + self.spread[best] + _VARIES / np.sqrt(np.maximum(n, 1))
        names = [self.languages[j] if m else UNKNOWN for j, m in zip(best, n)]
        return names, np.where(n > 0, score, 0.0), (n > 0) & (lowest <= limit), lowest


def fit_language_models(
    docs: DataFrame, learn: Column, rows: int = 800, order: int = 5, text_col: str = "text", lang_col: str = "lang", seed: str = "fit"
) -> LanguageModels:
    """Models from about ``rows`` distinct texts of each language, and as many as a quarter of them to calibrate on.

    Only rows where ``learn`` holds, the language is not null and the text has a letter
    count, and copies of a text count once. Which texts are taken follows from their
    hash; with fewer than that, all are taken for both, and without any the model knows
    no language and accepts every text that has a letter. A language of which no text
    was taken to calibrate on is calibrated on those it was fitted on. The words' counts
    of the sample are summed on the executors.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"[\p{L}\p{M}]")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.lit(seed), text_col).alias("key")
    )
    chance = F.shiftrightunsigned("key", 11) / F.lit(float(2**53))
    sizes = known.select("lang", "key").distinct().groupBy("lang").agg(F.count(F.lit(1)), F.min(chance)).collect()  # one row a language
    if not sizes:
        return LanguageModels([], [], [], [])
    quota = F.lit(0.0)
    for name, n, lowest in sizes:  # the text with the lowest hash is always fitted on
        quota = F.when(F.col("lang") == name, F.lit(max(1.25 * rows / n, 2 * lowest))).otherwise(quota)
    few = F.create_map(*[F.lit(x) for name, n, _ in sizes for x in (name, n <= 1.25 * rows)])

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # no larger than the sample
        for batch in slices(batches):
            fresh = []
            for pair in zip(batch["lang"].to_pylist(), batch["key"].to_pylist()):
                fresh.append(pair not in seen)
                seen.add(pair)
            yield batch.filter(pa.array(fresh, pa.bool_()))

    # Each task leaves out its own copies, so a text that fills the table isn't shuffled with them all.
    picked = known.withColumn("at", chance / quota).withColumn("few", few[F.col("lang")]).where("few or at < 1")
    sample = picked.mapInArrow(once, picked.schema).dropDuplicates(["lang", "key"])
    fitted = sample.where("few or at < 0.8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names = batch["lang"].to_pylist()
            for name in sorted(set(names)):
                words, codes, _ = coded_words(batch["text"].filter(pa.array([x == name for x in names])))
                if len(codes):
                    clean = pa.table({"word": _letters(words), "n": np.bincount(codes, minlength=len(words))})
                    clean = clean.filter(pc.not_equal(clean["word"], "")).group_by("word").aggregate([("n", "sum")])
                    columns = [pa.array([name] * len(clean), pa.string()), clean["word"].combine_chunks(), clean["n_sum"].combine_chunks()]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    words = fitted.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    counts = {}
    for name in sorted(set(words["lang"].to_pylist())):
        own = words.filter(pc.equal(words["lang"], name)).sort_by("word")
        counts[name] = own["word"].combine_chunks(), own["n"].to_numpy().astype(np.float64)
    if not counts:
        return LanguageModels([], [], [], [])
    model = LanguageModels.fit(counts, order)
    held = sample.where("few or at >= 0.8").select("lang", "text").toArrow()
    if missing := set(counts) - set(held["lang"].to_pylist()):
        held = pa.concat_tables([held, fitted.where(F.col("lang").isin(list(missing))).select("lang", "text").toArrow()])
    held = held.filter(pc.is_in(held["lang"], pa.array(list(counts), pa.string())))
    model.calibrate(held["text"].combine_chunks(), held["lang"].to_pylist())
    del words, counts, held
    pa.default_memory_pool().release_unused()
    return model


def identify_languages(docs: DataFrame, model: LanguageModels, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score``, ``lang_accepted`` and ``lang_bits`` in place of its text.

    A null text, or one without a letter, gets ``und``, score 0, and is rejected.
    Columns of the input with those names give way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on
    new = ["lang_pred", "lang_score", "lang_accepted", "lang_bits"]
    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new and c != text_col]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, score, accepted, bits = shared.value.predict(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(names, pa.string()), pa.array(score), pa.array(accepted), pa.array(bits)], ["row", *new])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, lang_score double, lang_accepted boolean, lang_bits double"
    return rows.mapInArrow(judge, schema).select("row.*", *new)


def keep_identified(docs: DataFrame, model: LanguageModels, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the model accepts as one of its languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.where(by_slices(lambda texts: shared.value.predict(texts)[2])(text_col))
