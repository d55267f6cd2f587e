"""Toxic documents by weak supervision.

Many voters say whether a text looks toxic: lexicons, learned from a bounded
sample of labelled documents, and patterns of writing. A generative label model
estimates from the votes on all documents how often each voter fires on toxic
and on clean ones and how far voters repeat each other, and turns votes into the
probability of a toxic document. A linear classifier trained on these
probabilities gives the scores.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.common import share_code
from ratewise.session import stored
from ratewise.sources.tables import read_table

# Labelled documents that lexicons are learned from, and documents that the
# classifier is fitted on, at about the most.
SAMPLE_ROWS = 20_000
# A term enters the lexicons if it occurs in at least so many toxic documents of
# the sample, and they are this share of all that have it; the clearest are taken.
MIN_TOXIC = 4
MIN_PRECISION = 0.7
MAX_TERMS = 20_000

# Word beginnings catch inflected and compounded forms.
STEM_LETTERS = (4, 5)
LEXICONS = 10
PATTERNS = (
    re.compile(r"[!?]{3,}"),  # shouting punctuation
    re.compile(r"\b[A-Z]{4,} [A-Z]{3,}\b"),  # words in capitals
    re.compile(r"\b\w+[*@#$%]{2,}\w*"),  # masked swear words
    re.compile(r"(\w)\1{3,}"),  # drawn-out letters
)
N_VOTERS = LEXICONS + len(PATTERNS)  # votes are counted by their 2^N_VOTERS combinations
_WORD = re.compile(r"\w+")


def terms(text: str) -> set[str]:
    """The distinct words of a text and, marked by ``*``, their beginnings."""
    words = set(_WORD.findall(" ".join(set(text.lower().split()))))
    stems = {w[:n] + "*" for n in STEM_LETTERS for w in words if len(w) > n}
    return words | stems


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all if it has fewer."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit(1), key), F.lit(1_000_000)) < int(share * 1_000_000))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Terms that mark toxic documents, with their log-odds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows do not count) and
    as many rows as fit in memory.
    """
    share_code(docs.sparkSession)

    def count(batches):
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for term in terms(text or ""):
                    counts.setdefault(term, [0, 0])[toxic] += 1
        names = list(counts)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([counts[t][i] for t in names], pa.int64()) for i in (0, 1))], ["term", "clean", "toxic"])

    known = docs.select("doc_id", "text").join(F.broadcast(labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))), "doc_id")
    n = known.agg(F.count(F.when(F.col("toxic") == 0, 1)), F.count(F.when(F.col("toxic") == 1, 1))).first()
    found = known.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("clean") + 0.5) / (n[0] + 1))
    precise = F.col("toxic") / (F.col("toxic") + F.col("clean") + 1) >= MIN_PRECISION
    chosen = found.where((F.col("toxic") >= MIN_TOXIC) & precise).select("term", odds.alias("odds"))
    return {r.term: r.odds for r in chosen.orderBy(F.desc("odds"), "term").limit(MAX_TERMS).collect()}


def cast_votes(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id``, ``votes`` (a bit for each voter that calls the text toxic) and
    ``hits`` (numbers of the lexicon's terms in the text) of each document."""
    share_code(docs.sparkSession)
    number = {term: i for i, term in enumerate(lexicon)}

    def vote(batches):
        known = number.keys()
        for batch in batches:
            votes, hits = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                own = sorted(number[t] for t in terms(text) & known)
                bits = sum(1 << k for k in {i % LEXICONS for i in own})
                votes.append(bits | sum(1 << (LEXICONS + k) for k, p in enumerate(PATTERNS) if p.search(text)))
                hits.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.int32()), pa.array(hits, pa.list_(pa.int32()))], ["doc_id", "votes", "hits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(vote, "doc_id long, votes int, hits array<int>")


def label_model(votes: np.ndarray, counts: np.ndarray, share: float, rounds: int = 200) -> np.ndarray:
    """The probability of a toxic document for each combination of votes.

    ``votes`` has a row of 0 and 1 per combination and ``counts`` its documents.
    Expectation maximisation estimates how often each voter fires on either
    class, starting from the ``share`` of toxic labels. Voters that still agree
    within a class repeat each other, and share one voice accordingly.
    """
    votes = votes.astype(float)
    fires = np.stack([np.full(votes.shape[1], 0.02), np.full(votes.shape[1], 0.5)])
    voice, base = np.ones(votes.shape[1]), np.array([1 - share, share])
    for step in range(rounds):
        log = np.log(base) + (votes * voice) @ np.log(fires).T + ((1 - votes) * voice) @ np.log1p(-fires).T
        odds = np.exp(log - log.max(axis=1, keepdims=True))
        posterior = odds / odds.sum(axis=1, keepdims=True)
        mass = posterior * counts[:, None]
        size = mass.sum(axis=0) + 2
        fires = (mass.T @ votes + 1) / size[:, None]
        base = size / size.sum()
        if step % 20 == 19:
            shared = np.zeros((votes.shape[1],) * 2)
            for k in (0, 1):
                rest = votes - mass[:, k] @ votes / (mass[:, k].sum() or 1)
                spread = (rest * mass[:, [k]]).T @ rest
                scale = np.sqrt(np.diag(spread) + 1)  # a voter that hardly varies repeats nobody
                shared += base[k] * np.clip(spread / np.outer(scale, scale), 0, 1)
            np.fill_diagonal(shared, 1)
            voice = 1 / shared.sum(axis=1)
    return posterior[:, 1]


def fit_linear(hits: list[list[int]], targets: np.ndarray, size: int, rounds: int = 400, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on term presence with probabilities as targets."""
    rows = np.repeat(np.arange(len(hits)), [len(x) for x in hits])
    columns = np.fromiter((c for x in hits for c in x), np.int64, len(rows))
    n_terms = np.bincount(rows, minlength=len(hits)) + 1
    # Curvature bounds that make every step a descent.
    bound = penalty + 0.25 * np.bincount(columns, n_terms[rows], size)
    weights, bias = np.zeros(size), 0.0
    for _ in range(rounds):
        rest = targets - 1 / (1 + np.exp(-(bias + np.bincount(rows, weights[columns], len(hits)))))
        weights += (np.bincount(columns, rest[rows], size) - penalty * weights) / bound
        bias += rest.sum() / max(1.0, 0.25 * n_terms.sum())
    return weights, float(bias)


@dataclass
class ToxicityModel:
    """Terms, their weights and the bias of the linear classifier."""

    lexicon: dict[str, float]
    weights: np.ndarray
    bias: float


def score_votes(votes: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``cast_votes``."""
    weights, bias = model.weights, model.bias

    def score(batches):
        for batch in batches:
            hits = batch.column(1)
            lengths = np.diff(hits.offsets.to_numpy())
            rows = np.repeat(np.arange(len(lengths)), lengths)
            total = bias + np.bincount(rows, weights[hits.flatten().to_numpy()], len(lengths))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    return votes.select("doc_id", "hits").mapInArrow(score, "doc_id long, score double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row of ``docs``.

    ``labels`` (``doc_id``, ``toxic``) teaches the lexicons; leave out rows that
    are kept for testing. Only texts enter a score. Null texts count as empty and
    get the score of a text without any known term; repeated rows and rows with a
    null ``doc_id`` are each scored; without a toxic label all scores are low.
    """
    known = _sampled(labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["doc_id"]), "doc_id", SAMPLE_ROWS)
    lexicon = learn_lexicon(docs, known)
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    votes = stored(cast_votes(docs, lexicon), "toxicity-votes")

    counted = votes.groupBy("votes").count().collect()  # at most 2^N_VOTERS rows
    patterns = np.array([r.votes for r in counted], np.int64)
    posterior = label_model(patterns[:, None] >> np.arange(N_VOTERS) & 1, np.array([r["count"] for r in counted]), min(max(share, 0.001), 0.5))
    toxic = dict(zip(patterns.tolist(), posterior.tolist())) if lexicon else {}

    sample = _sampled(votes, "doc_id", SAMPLE_ROWS).select("votes", "hits").collect()
    weights, bias = fit_linear([r.hits for r in sample], np.array([toxic.get(r.votes, 0.0) for r in sample]), len(lexicon))
    return score_votes(votes, ToxicityModel(lexicon, weights, bias))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``. Rows that share a
    ``doc_id`` are parts of one document: all go if one of them is toxic. Rows with
    a null ``doc_id`` cannot be matched to their score and stay."""
    toxic = score_toxicity(docs, labels).where(F.col("score") >= threshold).select(F.col("doc_id").alias("_toxic_id"))
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic_id"], "left_anti")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; labels of held-out documents are not learned from."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = score_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
