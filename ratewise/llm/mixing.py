"""Mixing documents so that their tokens meet target shares.

Targets are given for sources, languages and topics separately. Iterative
proportional fitting scales the tokens of each (source, language, topic) cell
until all three sets of shares hold, and documents are then kept with their
cell's probability.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.tokens import default_tokenizer, with_token_counts
from ratewise.sources.tables import read_table

# Default targets: each value's present share to this power, scaled to 1, for
# source, language and topic. Below 1 this evens out a corpus in which one
# source dominates; 1 keeps the shares as they are.
TEMPERATURES = (0.7, 0.7, 1.0)
# Default size of the sample, as a share of all tokens.
KEPT_SHARE = 0.75
SEED = 8
ROUNDS = 1000
TOLERANCE = 1e-9


def text_topic(text: Column) -> Column:
    """A coarse topic by form: records, lists, dialogue or questions, or prose.

    Serves corpora without topic labels; any other ``topic`` column can be used.
    """
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    digits = size - F.length(F.translate(text, "0123456789", ""))
    breaks = size - F.length(F.translate(text, "\n", ""))
    questions = size - F.length(F.translate(text, "?!", ""))
    return F.when(digits * 20 > size, "records").when(breaks * 60 > size, "lists").when(questions * 200 > size, "dialogue").otherwise("prose")


def rake(tokens: dict[tuple, float], targets: list[dict], wanted: float) -> dict[tuple, float]:
    """The share of each cell of ``tokens`` to keep, so that what is kept meets
    ``targets`` and comes to about ``wanted`` tokens.

    ``tokens`` has a positive number for each tuple of feature values, and
    ``targets`` a share for each value of each feature. Shares of values without
    tokens go to the others. A value with fewer tokens than its target asks for
    gives all it has.
    """
    kept = dict.fromkeys(tokens, min(1.0, wanted / max(1.0, sum(tokens.values()))))
    for _ in range(ROUNDS):
        before = dict(kept)
        for i, target in enumerate(targets):
            now = defaultdict(float)
            for cell, n in tokens.items():
                now[cell[i]] += n * kept[cell]
            reachable = sum(target.get(value, 0) for value in now) or 1
            factor = {value: target.get(value, 0) / reachable * wanted / n if n else 0.0 for value, n in now.items()}
            kept = {cell: min(1.0, share * factor[cell[i]]) for cell, share in kept.items()}
        if all(abs(kept[c] - before[c]) <= TOLERANCE for c in kept):
            break
    return kept


def tempered_shares(tokens: dict[tuple, float], temperatures: tuple = TEMPERATURES) -> list[dict]:
    """Target shares for each feature: its present shares, evened out."""
    targets = []
    for i, temperature in enumerate(temperatures):
        now = defaultdict(float)
        for cell, n in tokens.items():
            now[cell[i]] += n
        scaled = {value: n**temperature for value, n in now.items()}
        targets.append({value: n / sum(scaled.values()) for value, n in scaled.items()})
    return targets


def mix_to_targets(docs: DataFrame, targets: list[dict] | None = None, kept_share: float = KEPT_SHARE, seed: int = SEED, tokenizer: str | None = None) -> DataFrame:
    """Sample ``docs`` so that its tokens meet target shares.

    ``targets`` has a dictionary of shares for each of source, language and topic
    (default: ``tempered_shares``). ``docs`` needs ``doc_id``, ``text``,
    ``source`` and ``lang``, and may have ``topic`` (default: ``text_topic``).
    ``kept_share`` is the share of all tokens wanted in the sample. No document is
    taken twice, so a rare value whose target asks for more is kept whole. Tokens
    are counted with the vocabulary file ``tokenizer`` (default:
    ``default_tokenizer``), with an end id for each document.

    Whether a row stays depends on its ``doc_id`` and ``seed`` alone, so repeated
    runs agree and copies of a row share its fate. Null sources, languages and
    topics are values of their own, null texts count as one token, and an empty
    table stays empty. Returns all columns of ``docs`` and ``sample_probability``, in
    place of any column of that name.
    """
    docs = docs.drop("sample_probability")
    topic = F.col("topic") if "topic" in docs.columns else text_topic(F.col("text"))
    cell = [F.col("source").alias("_source"), F.col("lang").alias("_lang"), topic.alias("_topic")]
    # One row for each source, language and topic that occur together.
    counted = with_token_counts(docs.select(*cell, "text"), tokenizer or default_tokenizer())
    sizes = counted.groupBy("_source", "_lang", "_topic").agg(F.sum("n_tokens").alias("n"))
    counts = {tuple(row)[:3]: float(row.n) for row in sizes.collect()}
    kept = rake(counts, targets or tempered_shares(counts), kept_share * sum(counts.values()))
    rows = [(*c, share) for c, share in kept.items()]
    kinds = [docs.select(c).schema.fields[0].dataType.simpleString() for c in cell]
    schema = f"_s {kinds[0]}, _l {kinds[1]}, _t {kinds[2]}, sample_probability double"
    table = docs.sparkSession.createDataFrame(rows, schema)
    same = F.col("_source").eqNullSafe(F.col("_s")) & F.col("_lang").eqNullSafe(F.col("_l")) & F.col("_topic").eqNullSafe(F.col("_t"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 53)) / float(1 << 53)
    mixed = docs.select("*", *cell).join(F.broadcast(table), same)
    return mixed.where(draw < F.col("sample_probability")).select(*docs.columns, "sample_probability")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that make up an evened-out mix of sources, languages and topics."""
    return mix_to_targets(read_table(spark, sf_dir, "documents"))
