"""Language identification by a linear-chain conditional random field over words.

Each word has features: its first and last bytes, the byte pairs and triples inside it, and the word itself (a learned
lexicon). Their weights, and those of the transitions from one word's language to the next one's, are learned together.
Forward-backward then gives each word of a text a probability for each language, so text that switches between languages
is labelled word by word. A document's language is the one with the largest share of its words.

The shares always add up to 1 over the learned languages. Whether a text is in any of them at all is judged apart, by how
often its letters stand between the same neighbours in the sample.

Chains are at most ``CHAIN`` words long; a longer text is several chains. The model is fitted on a bounded sample whose
chains are spliced from pieces of different documents, which shows it how languages alternate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.llm import repeats
from feedprep.llm.hashing import BYTE_SYMBOLS, SliceHashes, scramble, text_blocks, text_words
from feedprep.llm.tables import held_out, read_documents

CHAIN = 512
_TABLE = 1 << 17
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


#: A text is in no learned language if its letters are less likely than usual by this much (mean natural logarithm).
UNUSUAL = 1.25
#: Each text counts as if it had so many letters of usual likelihood besides its own, so that a few odd words do not decide.
_USUAL_LETTERS = 100


def _letters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of a letter, a number for it with its neighbours, and its text; case and signs make no difference."""
    folded = data.copy()
    folded[1:][(data[:-1] == 0xC3) & (data[1:] <= 0x9E)] += 32
    folded = _LOWER[folded].astype(np.uint64)
    letter = (folded >= 97) & (folded <= 122) | (folded >= 128)
    folded = np.pad(folded * letter, 1)
    triple = (folded[:-2] << np.uint64(16) | folded[1:-1] << np.uint64(8) | folded[2:])[letter]
    return (scramble(triple) % np.uint64(_TABLE)).astype(np.int64), np.repeat(np.arange(len(at) - 1), np.diff(at))[letter]


class Spelling:
    """How likely each letter is between its neighbours in a sample of texts, and how unlikely a text's letters may be."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        triple, text = _letters(data, at)
        counts = [np.bincount(triple[text % 2 == half], minlength=_TABLE) for half in (0, 1)]
        # each half is judged by the other one, as new texts are
        sums, n = np.zeros(len(at) - 1), np.bincount(text, minlength=len(at) - 1)
        for half in (0, 1):
            sums[half::2] = np.bincount(text, weights=self._logs(counts[1 - half])[triple], minlength=len(at) - 1)[half::2]
        self.logs, sums, n = self._logs(counts[0] + counts[1]).astype(np.float32), sums[n > 0], n[n > 0]
        self.usual = float(np.median(sums / n)) if len(n) else 0.0
        self.least = min(self.usual - UNUSUAL, float(np.quantile(self._mean(sums, n), 0.01)) if len(n) else 0.0)

    @staticmethod
    def _logs(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.5) / (counts.sum() + 0.5 * _TABLE))

    def _mean(self, sums: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (sums + _USUAL_LETTERS * self.usual) / (n + _USUAL_LETTERS)

    def knows(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each text, whether its letters are about as likely as in the sample."""
        triple, text = _letters(data, at)
        return self._mean(np.bincount(text, weights=self.logs[triple], minlength=len(at) - 1), np.bincount(text, minlength=len(at) - 1)) >= self.least


@dataclass
class LanguageModel:
    """``weights``: feature by language; ``moves``: log score of one word's language after another's."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    spelling: Spelling | None = None


def distinct_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words: feature numbers, the word each belongs to, and each given word's number."""
    hashes = SliceHashes(BYTE_SYMBOLS[_LOWER[data]])
    whole, one, number = np.unique(hashes(start, end), return_index=True, return_inverse=True)
    start, end = start[one], end[one]
    features, owner = [whole], [np.arange(len(whole))]
    for n in (2, 3):
        place, word = repeats.expand(start, end - n)
        features.append(hashes(place, place + n) + np.uint64(n))
        owner.append(word)
    for n in (1, 2, 3, 4):
        word = np.flatnonzero(end - start >= n)
        features += [hashes(start[word], start[word] + n) + np.uint64(10 + n), hashes(end[word] - n, end[word]) + np.uint64(20 + n)]
        owner += [word, word]
    return (scramble(np.concatenate(features)) % np.uint64(_TABLE)).astype(np.int64), np.concatenate(owner), number


def word_scores(weights: np.ndarray, features: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, weights=weights[features, k], minlength=n) for k in range(weights.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, and the expected number of each move, over chains of words."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    go = np.exp(moves)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")  # chains longer than each step
    for t in range(steps):
        at = starts[:active[t]] + t
        a = emit[at] if t == 0 else (ahead[at - 1] @ go) * emit[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    moved = np.zeros_like(go)
    for t in range(steps - 1, 0, -1):
        at = starts[:active[t]] + t
        after = emit[at] * back[at]
        b = after @ go.T
        joint = ahead[at - 1] / np.einsum("nk,nk->n", ahead[at - 1], b)[:, None]
        moved += go * (joint.T @ after)
        back[at - 1] = b / b.sum(axis=1, keepdims=True)
    p = ahead * back
    return p / p.sum(axis=1, keepdims=True), moved


def _chains(first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(first_word)
    start, _ = repeats.expand(np.zeros(len(sizes), dtype=np.int64), -(-sizes // CHAIN) - 1)
    text = np.repeat(np.arange(len(sizes)), -(-sizes // CHAIN))
    start = start * CHAIN + first_word[text]
    return start, np.minimum(first_word[text + 1] - start, CHAIN)


def fit(texts: list[str], labels: list[str], rounds: int = 25, rate: float = 0.5, seed: int = 3) -> LanguageModel:
    """Learn a model from whole texts and their languages by adaptive gradient steps on the chains' likelihood."""
    languages = sorted(set(labels))
    if not texts:
        return LanguageModel(languages, np.zeros((_TABLE, 0)), np.zeros((0, 0)))
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    _, data, at = next(text_blocks(batch, "text", 1 << 40))
    start, end, first_word = text_words(data, at)
    truth = np.repeat(np.searchsorted(languages, labels), np.diff(first_word))
    # splice: cut all texts into pieces of 5 to 60 words and shuffle the pieces
    rng = np.random.default_rng(seed)
    cuts = np.unique(np.concatenate([first_word[:-1], np.cumsum(rng.integers(5, 60, size=len(start) // 5 + 1))]))
    cuts = np.append(cuts[cuts < len(start)], len(start))
    piece = rng.permutation(len(cuts) - 1)
    order, _ = repeats.expand(cuts[piece], cuts[piece + 1] - 1)
    features, owner, number = distinct_words(data, start, end)
    number, truth, n = number[order], truth[order], int(owner.max(initial=-1)) + 1
    model = LanguageModel(languages, np.zeros((_TABLE, len(languages))), np.zeros((len(languages),) * 2), Spelling(data, at))
    if not len(truth) or len(languages) < 2:
        return model
    chains = _chains(np.array([0, len(truth)]))
    inner = np.ones(len(truth), dtype=bool)
    inner[chains[0]] = False
    seen_moves = np.zeros_like(model.moves)
    np.add.at(seen_moves, (truth[np.flatnonzero(inner) - 1], truth[inner]), 1)
    square, square_moves = np.full_like(model.weights, 1e-8), np.full_like(model.moves, 1e-8)
    actual = np.eye(len(languages))[truth]
    for _ in range(rounds):
        p, moved = forward_backward(word_scores(model.weights, features, owner, n)[number], model.moves, *chains)
        error = actual - p
        by_word = np.stack([np.bincount(number, weights=error[:, k], minlength=n) for k in range(len(languages))], axis=1)
        slope = np.stack([np.bincount(features, weights=by_word[owner, k], minlength=_TABLE) for k in range(len(languages))], axis=1) / len(truth) - 1e-6 * model.weights
        slope_moves = (seen_moves - moved) / len(truth)
        square += slope ** 2
        square_moves += slope_moves ** 2
        model.weights += rate * slope / np.sqrt(square)
        model.moves += rate * slope_moves / np.sqrt(square_moves)
    return model


def fit_on_sample(docs: DataFrame, sample_docs: int = 600, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit on at most ``sample_docs`` labelled documents, as many of each language as there are, the same on each run."""
    rows = docs.where(F.col(label_column).isNotNull() & F.col(text_column).rlike(r"\p{L}")).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))
    # labels first, without texts; then only the texts of the chosen documents
    names = sorted(r["label"] for r in rows.select("label").distinct().collect())
    each = -(-sample_docs // max(len(names), 1))
    chosen = None
    for name in names:
        ids = rows.where(F.col("label") == name).select("id", F.xxhash64("id").alias("turn")).orderBy("turn", "id").limit(each).select("id")
        chosen = ids if chosen is None else chosen.union(ids)
    if chosen is None:
        return fit([], [])
    sample = rows.join(F.broadcast(chosen.distinct()), "id").select("text", "label", F.xxhash64("id").alias("turn")).collect()
    sample = sorted(((r["turn"], r["text"], r["label"]) for r in sample))
    return fit([t for _, t, _ in sample], [c for *_, c in sample])


def _label(model: LanguageModel, judged: bool):
    weights, k = model.weights.astype(np.float32), len(model.languages)

    def work(batch: pa.RecordBatch, row: int, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        n = len(at) - 1
        start, end, first_word = text_words(data, at)
        features, owner, number = distinct_words(data, start, end)
        scores = word_scores(weights, features, owner, int(number.max(initial=-1)) + 1)[number]
        p, _ = forward_backward(scores, model.moves, *_chains(first_word))
        lettered = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC3))])
        counts = lettered[end] > lettered[start]
        text = np.repeat(np.arange(n), np.diff(first_word))
        shares = np.stack([np.bincount(text, weights=p[:, i] * counts, minlength=n) for i in range(k)], axis=1)
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
        best = p.argmax(axis=1)
        fresh = np.ones(len(best), dtype=bool)
        fresh[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(fresh)
        runs = pa.StructArray.from_arrays([pa.array((first - first_word[text[first]]).astype(np.int32)), pa.array(best[first].astype(np.int32))], ["first_word", "language"])
        return pa.RecordBatch.from_arrays([
            batch.column("others").slice(row, n), pa.ListArray.from_arrays(pa.array((np.arange(n + 1) * k).astype(np.int32)), pa.array(shares.ravel())),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32)), runs),
            pa.array(model.spelling.knows(data, at) if judged else np.ones(n, dtype=bool))], ["others", "shares", "runs", "known"])
    return repeats.map_blocks(work)


def label_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",), reject_unknown: bool = False) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, its share ``score``, and ``runs``: where each run of one language begins.

    ``runs`` holds the number of a run's first word and its language. A null text, or one without letters, is ``und``
    with score 0, as is every text if the model was fitted on nothing. With ``reject_unknown`` so is a text whose spelling is
    that of no learned language.
    """
    names = F.array(*[F.lit(name) for name in model.languages]) if model.languages else None
    packed = docs.select(F.struct(*keep, F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("_letters")).alias("others"), F.col(text_column).alias("text"))
    kept = [F.col("others")[c].alias(c) for c in keep]
    if names is None:
        return packed.select(*kept, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.expr("cast(array() as array<struct<first_word:int,lang:string>>)").alias("runs"))
    schema = f"others {packed.schema['others'].dataType.simpleString()}, shares array<double>, runs array<struct<first_word:int,language:int>>, known boolean"
    found, known = packed.mapInArrow(_label(model, reject_unknown), schema), F.col("others")["_letters"] & F.col("known")
    best = F.array_max("shares")
    return found.select(*kept, F.when(known, F.get(names, (F.array_position("shares", best) - 1).cast("int"))).otherwise("und").alias("lang_pred"),
                        F.when(known, F.least(best, F.lit(1.0))).otherwise(0.0).alias("score"),
                        F.transform("runs", lambda r: F.struct(r["first_word"].alias("first_word"), F.get(names, r["language"]).alias("lang"))).alias("runs"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from the labelled ones outside the held-out fifth."""
    docs = read_documents(spark, folder)
    model = fit_on_sample(docs.where(~held_out()))
    return label_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
