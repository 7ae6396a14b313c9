"""Toxicity scoring based on the weights of clauses matched by a pattern grammar.

The grammar is fixed. The insult lexicon and its weights are learned from labelled texts in any
language. Each lexicon entry is either a whole word or a stem ending in `*`.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, owners
from skyledger.llm.clause_grammar import (
    LINE_MARK,
    ROLE_TOKENS,
    Grammar,
    TokenRole,
    abuse_grammar,
)
from skyledger.llm.sampling import stratified_sample
from skyledger.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    apply_text_udf,
    broadcast_model,
    to_struct_array,
    sanitize_text,
)
from skyledger.session import materialize

# Seed lexicon of common English, German, French and Spanish insults, used even without training.
KNOWN_INSULTS = (
    """asshole bastard cretin idiot idiots imbecile loser moron morons scum stupid
    abschaum arschloch dummkopf trottel abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil""".split()
)

# Priors in log odds: the baseline for a text with no match, and the weight of a known insult or
# a threat.
_PRIOR_BIAS = -4.0
_PRIOR_STRENGTH = 5.0

_STEM_LENGTHS = range(4, 9)
_MIN_OCCURRENCES = 3
_MIN_LIFT = 6
_SCORE_SCHEMA = "score double, evidence double, matched_clauses bigint"


class _Tokens(NamedTuple):
    """A batch's vocabulary (`words`), with the `word` index and `text` index of each token."""

    words: pa.Array
    word: np.ndarray
    text: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: log odds = `bias` + clause weights - `length_cost` * sqrt(token count)."""

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(KNOWN_INSULTS, _PRIOR_STRENGTH)
    )
    bias: float = _PRIOR_BIAS
    length_cost: float = 0.0
    grammar: Grammar = field(default_factory=abuse_grammar)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity probability, total clause weight and matched clause count."""
        tokens = _tokenise(texts)
        entries = pa.array(self.insults, pa.string())
        entry_weights = np.array([*self.insults.values(), 0])
        word_weights = sum(
            entry_weights[indices]
            for indices in _lookup_entry_indices(tokens.words, entries)
        )
        roles = np.where(word_weights > 0, TokenRole.INSULT, TokenRole.WORD)
        for role, role_words in ROLE_TOKENS.items():
            roles[np.asarray(pc.is_in(tokens.words, pa.array(role_words.split())))] = (
                role
            )

        token_roles = roles[tokens.word]
        candidate_texts = tokens.text[
            np.isin(token_roles, (TokenRole.INSULT, TokenRole.THREAT))
        ]
        candidate_tokens = np.flatnonzero(np.isin(tokens.text, candidate_texts))
        positions, clause_ends, weights = self.grammar.match(
            token_roles[candidate_tokens]
        )
        # A threat that is neither negated nor reported speech is enough to make a short text toxic.
        word_weights[roles != TokenRole.INSULT] = max(_PRIOR_STRENGTH, -self.bias)
        weights *= word_weights[tokens.word[candidate_tokens[positions]]]
        evidence = np.bincount(
            tokens.text[candidate_tokens[positions]], weights, len(texts)
        ).astype(float)
        log_odds = (
            self.bias + evidence - self.length_cost * np.sqrt(np.bincount(tokens.text))
        )
        clause_counts = np.bincount(
            tokens.text[candidate_tokens[np.unique(clause_ends)]], minlength=len(texts)
        )
        return to_struct_array(
            score=_sigmoid(log_odds), evidence=evidence, matched_clauses=clause_counts
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row as a `document` struct with `score` (0-1), `evidence` and `matched_clauses`.

    Scoring uses the full text and no other column. Null or empty texts have zero evidence and
    score like a short non-toxic text. No shuffle is required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    score_col = apply_text_udf(
        lambda texts: model_broadcast.value.score(texts), _SCORE_SCHEMA, sanitize_text()
    )
    scored_df = docs.select(F.struct("*").alias("document"), score_col.alias("scored"))
    return scored_df.select("document", "scored.*")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = 500_000
) -> DataFrame:
    """Return `text` and `toxic` for up to `max_labels` labelled document IDs, sampled by hash.

    The sampled labels are small enough to broadcast, which avoids shuffling the corpus. If an ID
    has multiple labels, the maximum is used.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    ordered_labels = labels_by_doc.agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    sampled_labels = F.broadcast(materialize(ordered_labels.limit(max_labels)))
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
    )


def fit_toxicity(
    labelled_df: DataFrame, sample_bytes: int = 48 * 1024**2, max_entries: int = 20_000
) -> ToxicityModel:
    """Fit the insult lexicon on `text` and `toxic` (0 or 1) in a sample of about `sample_bytes`.

    Unlabelled rows are ignored. If either class is missing, the model uses only the seed lexicon.
    The top `max_entries` entries associated with toxic texts are fitted jointly by logistic
    regression, so words that only co-occur with insults get near-zero weights.
    """
    examples = labelled_df.select(
        (F.col("toxic") != 0).alias("toxic"), sanitize_text().alias("text")
    )
    sample_df = materialize(stratified_sample(examples.dropna(), "toxic", sample_bytes))
    bytes_by_label = dict(
        sample_df.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(bytes_by_label) < 2:
        return ToxicityModel()

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    lift = (
        toxic_count
        / bytes_by_label[True]
        / ((clean_count + 0.1) / bytes_by_label[False])
    )
    top_entries = (
        sample_df.mapInArrow(_count_entries, "entry string, toxic bigint, clean bigint")
        .groupBy("entry")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter((toxic_count >= _MIN_OCCURRENCES) & (lift >= _MIN_LIFT))
        .orderBy(F.desc(toxic_count * F.log(lift)), "entry")
        .limit(max_entries)
    )
    entries = list(
        dict.fromkeys([*KNOWN_INSULTS, *(row.entry for row in top_entries.collect())])
    )
    schema = "toxic boolean, weight double, tokens bigint, uses array<int>"
    training_table = sample_df.mapInArrow(
        partial(_find_entries, pa.array(entries)), schema
    ).toArrow()
    return _fit_logistic_regression(entries, training_table)


def _tokenise(texts: pa.Array) -> _Tokens:
    """Split texts into lowercase words and single symbols, ending every line with a line marker."""
    lines = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("")), "", "\n")
    expanded = pc.replace_substring_regex(lines, r"n['’]t\b", " not")
    marked = pc.replace_substring(expanded, "\n", LINE_MARK)
    spaced = pc.replace_substring_regex(marked, r"[^\p{L}\p{M}\p{N}\s]", r" \0 ")
    token_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(spaced))
    encoded = token_lists.flatten().dictionary_encode()
    text_indices = owners(token_lists.value_lengths().to_numpy())
    return _Tokens(encoded.dictionary, encoded.indices.to_numpy(), text_indices)


def _word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length (null where a word is too short)."""
    yield words
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _lookup_entry_indices(words: pa.Array, entries: pa.Array) -> np.ndarray:
    """Return a (forms, words) matrix of indices into `entries`, with -1 for no match."""
    indices = pc.index_in(pa.concat_arrays(_word_forms(words)), entries).fill_null(-1)
    return indices.to_numpy().reshape(-1, len(words))


def _count_entries(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, 4 * 1024**2):
        tokens = _tokenise(batch["text"])
        is_toxic = np.asarray(batch["toxic"])[tokens.text]
        counts = {
            "toxic": np.bincount(tokens.word[is_toxic], minlength=len(tokens.words)),
            "clean": np.bincount(tokens.word[~is_toxic], minlength=len(tokens.words)),
        }
        words = pc.if_else(
            pc.match_substring_regex(tokens.words, r"\p{L}"), tokens.words, None
        )
        forms = pa.concat_tables(
            pa.table({"entry": form, **counts}) for form in _word_forms(words)
        )
        groups = forms.drop_null().group_by("entry", use_threads=False)
        totals = groups.aggregate([("toxic", "sum"), ("clean", "sum")])
        yield from totals.rename_columns(["entry", "toxic", "clean"]).to_batches()


def _find_entries(entries: pa.Array, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        tokens = _tokenise(batch["text"])
        indices = _lookup_entry_indices(tokens.words, entries).T[tokens.word]
        counts = np.bincount(
            tokens.text[np.nonzero(indices >= 0)[0]], minlength=len(batch)
        )
        matches = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), indices[indices >= 0]
        )
        columns = {"tokens": np.bincount(tokens.text), "uses": matches}
        yield pa.record_batch(
            {"toxic": batch["toxic"], "weight": batch["weight"], **columns}
        )


def _fit_logistic_regression(
    entries: list[str],
    examples: pa.Table,
    l2_penalty: float = 0.1,
    num_steps: int = 400,
) -> ToxicityModel:
    """Fit a non-negative logistic regression with RMSProp, regularised towards the priors.

    Longer texts are more likely to match the lexicon by chance, so a length penalty is included.
    """
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    sqrt_lengths = np.sqrt(examples["tokens"].to_numpy())
    example_ids = np.arange(len(examples))
    matches = examples["uses"].combine_chunks()
    entry_indices = matches.flatten().to_numpy()
    row_indices = np.concatenate(
        [example_ids, example_ids, owners(matches.value_lengths().to_numpy())]
    )
    feature_indices = np.concatenate(
        [np.repeat([0, 1], len(example_ids)), entry_indices + 2]
    )
    values = np.concatenate(
        [
            np.full(len(example_ids), -1.0),
            -sqrt_lengths / sqrt_lengths.mean(),
            np.ones(len(entry_indices)),
        ]
    )

    prior = np.array(
        [-_PRIOR_BIAS, 0.0, *_PRIOR_STRENGTH * np.isin(entries, KNOWN_INSULTS)]
    )
    coefs, squared_grads = prior.copy(), np.ones(len(prior))
    for _ in range(num_steps):
        errors = sample_weights * (
            _sigmoid(np.bincount(row_indices, values * coefs[feature_indices])) - labels
        )
        grads = np.bincount(
            feature_indices, values * errors[row_indices], len(prior)
        ) + l2_penalty * (coefs - prior)
        squared_grads = 0.95 * squared_grads + grads**2
        coefs = np.maximum(coefs - 0.3 * grads / np.sqrt(squared_grads + 1), 0)
    insults = {
        entry: float(weight)
        for entry, weight in zip(entries, coefs[2:])
        if weight > 0.1
    }
    return ToxicityModel(
        insults, -float(coefs[0]), float(coefs[1] / sqrt_lengths.mean())
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
