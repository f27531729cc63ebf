"""Score documents by masked pseudo-likelihood, using a model trained on the whole corpus.

Each word is masked in turn and predicted from its left and right context, and the
log-probabilities are summed (Salazar et al., "Masked Language Model Scoring", 2020). Words are
lowercased runs of letters or of symbols. The most frequent words get dedicated tokens. The rest
share tokens by suffix, and split a token's probability in proportion to their exact corpus counts.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    length,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tillwise.llm import arrays
from tillwise.llm.tasks import (
    group_by_partition,
    apply_in_slices,
    deduplicate_by_key,
    prepare_workers,
    sanitized_text,
    iter_slices,
    store,
)
from tillwise.llm.window_network import Architecture, WindowNetwork
from tillwise.llm.words import (
    TokenizedTexts,
    classify_letters_and_symbols,
    tokenize_words,
)
from tillwise.operators.joins import skew_safe_lookup

_SUFFIX_BYTES = 2
_WORD_COUNT_SLICE_BYTES = 4 << 20
_ENCODED_SCHEMA = (
    "struct<n_tokens: long, tokens: binary, log_share: double, rare_words: array<long>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for local SGD with model averaging. Every word is predicted once per epoch.

    Documents are hashed into shards of about ``shard_tokens`` tokens, spread across ``rounds``.
    In each round, every shard trains its own replica of the network, and Spark averages them.
    """

    epochs: int = 1
    rounds: int = 4
    shard_tokens: int = 1 << 20
    batch_size: int = 4096
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class Vocabulary:
    """The token ID and log-count of each frequent word, and the total word count per token.

    The first ``endings`` tokens are shared suffix tokens. Each reserves one count for unseen words.
    """

    words: pd.Index
    tokens: np.ndarray
    log_counts: np.ndarray
    token_counts: np.ndarray
    endings: int

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's tokens and the sum of log P(word | token) over its words.

        Rare words, whose counts are not broadcast, are listed and given a placeholder count of 1.
        """
        words = _split_lowercase_words(texts)
        vocab_indices = self.words.get_indexer(words.hashes.view(np.int64))
        rare_indices = np.flatnonzero(vocab_indices < 0)
        tokens = self.tokens[vocab_indices]
        tokens[rare_indices] = _suffix_tokens(words, rare_indices, self.endings)
        log_shares = (
            self.log_counts[vocab_indices] - np.log(self.token_counts.clip(1))[tokens]
        )
        rare_bounds = np.searchsorted(rare_indices, words.bounds)
        return arrays.to_struct_array(
            n_tokens=words.counts,
            tokens=arrays.pack(tokens, words.bounds),
            log_share=arrays.list_sums(log_shares, words.bounds),
            rare_words=arrays.to_list_array(
                words.hashes[rare_indices].view(np.int64), rare_bounds
            ),
        )


def pseudo_log_likelihood(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id, n_tokens, pseudo_log_likelihood, pseudo_perplexity`` per row of ``docs``.

    The model is trained on all of ``corpus``, which defaults to ``docs``. Counts for at most
    ``broadcast_words`` words are broadcast and the rest are joined; this does not affect results.
    The log-likelihood is in nats and the perplexity is per word, with lower perplexity meaning more
    typical text. A text that is null or has no words gets 0 tokens, log-likelihood 0 and a null
    perplexity. Duplicate rows are each scored and counted, but are deduplicated for training.
    """
    training_docs = docs if corpus is None else corpus
    word_counts = _count_words(training_docs, architecture.tokens // 4)
    vocabulary = _build_vocabulary(
        word_counts, architecture.tokens, architecture.tokens // 4, broadcast_words
    )
    encoded = _encode(docs, vocabulary)
    examples = encoded if corpus is None else _encode(corpus, vocabulary)
    network = _train(examples, vocabulary, architecture, training)

    rare_words = encoded.select("row", explode("rare_words").alias("word"))
    repeated_words = word_counts.where(col("count") > 1).select("word", "count")
    rare_words = skew_safe_lookup(
        rare_words, repeated_words, ["word"], "inner"
    ).groupBy("row")
    rare_words = rare_words.agg(F.sum(log("count")).alias("log_counts"))
    predicted = apply_in_slices(
        docs.sparkSession, partial(_predict, network), "double", col("tokens")
    )
    scored = encoded.select(
        "row", "doc_id", "n_tokens", "log_share", predicted.alias("predicted")
    )
    log_likelihood = col("predicted") + col("log_share") + zeroifnull("log_counts")
    return scored.join(rare_words, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        exp(try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )


def _split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    return tokenize_words(pc.utf8_lower(texts), classify_letters_and_symbols)


def _suffix_tokens(
    words: TokenizedTexts, indices: np.ndarray, num_suffix_tokens: int
) -> np.ndarray:
    ends = words.ends[indices]
    starts = np.maximum(words.starts[indices], ends - _SUFFIX_BYTES)
    return (arrays.hash_ranges(words.data, starts, ends) % num_suffix_tokens).astype(
        np.int32
    )


def _count_words(docs: DataFrame, num_suffix_tokens: int) -> DataFrame:
    """Return ``word, ending, count`` for each distinct word, keyed by the word's hash."""

    def count_partition(batches):
        for batch in batches:
            for rows in iter_slices(batch["text"], _WORD_COUNT_SLICE_BYTES):
                words = _split_lowercase_words(batch["text"][rows])
                word_ids, first_indices = arrays.factorize(words.hashes)
                columns = {
                    "word": words.hashes[first_indices].view(np.int64),
                    "ending": _suffix_tokens(words, first_indices, num_suffix_tokens),
                    "count": np.bincount(word_ids),
                }
                yield pa.record_batch(columns)

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "word long, ending int, count long"
    )
    return store(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "words",
    )


def _build_vocabulary(
    word_counts: DataFrame, size: int, num_suffix_tokens: int, limit: int
) -> Vocabulary:
    """Assign dedicated tokens to the most frequent words and collect up to ``limit`` counts."""
    top_words = (
        word_counts.orderBy(desc("count"), "word")
        .limit(size - num_suffix_tokens)
        .toArrow()
    )
    magnitude = length(F.bin("count")).alias("magnitude")
    histogram = (
        word_counts.groupBy(magnitude, "ending")
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    magnitudes, suffix_tokens, num_words, occurrences = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    words_at_or_above = np.bincount(magnitudes, num_words)[::-1].cumsum()[::-1]
    extra_words = word_counts.where(
        magnitude >= int((words_at_or_above > limit).sum())
    ).toArrow()
    extra_words = extra_words.filter(
        pc.invert(pc.is_in(extra_words["word"], top_words["word"].combine_chunks()))
    )
    hashes, tokens, counts = (
        np.concatenate((top_words[name], extra_words[name]))
        for name in word_counts.columns
    )

    token_counts = np.zeros(size)
    token_counts[:num_suffix_tokens] = 1
    np.add.at(token_counts, suffix_tokens, occurrences)
    np.subtract.at(token_counts, tokens[: len(top_words)], counts[: len(top_words)])
    tokens[: len(top_words)] = num_suffix_tokens + np.arange(len(top_words))
    token_counts[tokens[: len(top_words)]] = counts[: len(top_words)]
    tokens = np.append(tokens, 0).astype(np.uint16)
    log_counts = np.log(np.append(counts, 1))
    return Vocabulary(
        pd.Index(hashes), tokens, log_counts, token_counts, num_suffix_tokens
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    record = apply_in_slices(
        docs.sparkSession, vocabulary.encode, _ENCODED_SCHEMA
    ).alias("record")
    encoded = docs.select("doc_id", record).select("doc_id", "record.*")
    keys = {"row": monotonically_increasing_id(), "draw": xxhash64("doc_id", "tokens")}
    return store(encoded.withColumns(keys), "encoded")


def _train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    architecture: Architecture,
    training: TrainingConfig,
) -> WindowNetwork:
    network = WindowNetwork.untrained(
        architecture, vocabulary.token_counts, training.seed
    )
    tokens_per_round = vocabulary.token_counts.sum() / training.rounds
    num_shards = math.ceil(tokens_per_round / training.shard_tokens)
    shard = pmod(xxhash64("draw"), num_shards).cast("int").alias("shard")
    examples = encoded.where(col("n_tokens") > 0).select(shard, "draw", "tokens")
    examples = deduplicate_by_key(examples, "draw", col("tokens"))
    num_steps = training.epochs * training.rounds
    for step in range(num_steps):
        round_examples = examples.where(
            pmod("draw", training.rounds) == step % training.rounds
        )
        lr = training.learning_rate * (1 - step / num_steps)
        network = _train_and_average_replicas(
            round_examples, network, training.batch_size, lr, training.seed + step
        )
    return network


def _train_and_average_replicas(
    examples: DataFrame, network: WindowNetwork, batch_size: int, lr: float, seed: int
) -> WindowNetwork:
    """Train one replica per shard and average the replicas, weighted by token count."""

    def train_replica(shard: pa.Table) -> pa.Table:
        tokens, bounds = arrays.unpack(shard.sort_by("draw")["tokens"], np.uint16)
        replica = WindowNetwork(network.shape, network.weights)
        replica.train(tokens, bounds, batch_size, lr, seed)
        return pa.table(
            {"seen": [len(tokens)], "weights": [replica.weights.astype(np.float64)]}
        )

    means = (
        group_by_partition(examples, "shard")
        .applyInArrow(train_replica, "seen long, weights array<double>")
        .select("seen", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg((F.sum(col("weight") * col("seen")) / F.sum("seen")).alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        WindowNetwork(network.shape, means["weight"].to_numpy())
        if len(means)
        else network
    )


def _predict(network: WindowNetwork, packed: pa.Array) -> pa.Array:
    tokens, bounds = arrays.unpack(packed, np.uint16)
    return pa.array(
        arrays.list_sums(network.log_probabilities(tokens, bounds), bounds, np.float64)
    )
