"""A toxicity classifier trained to reduce bias against the identity groups a text mentions.

The model is a sparse logistic regression on words and word stems. Labelled sentences that mention
a group are rewritten to mention another group, or none, and any resulting change in score is
penalised (counterfactual logit pairing, Garg et al. 2019).

Few features end up with a nonzero weight, so training uses an active set. After each fit Spark
computes the gradient of the inactive features and adds those that would gain a weight, until none
remain.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.corpus import (
    document_id,
    document_text,
    select_id_and_text,
    use_small_batches,
)
from statmill.llm.memory import on_one_heap
from statmill.llm.sampling import sample_by_hash
from statmill.llm.words import (
    TokenizedTexts,
    iter_block_ranges,
    build_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    mix64,
    split_terms,
    iter_text_blocks,
)
from statmill.notices import log
from statmill.storage.scratch import Materializer, scratch_steps

# Words that name groups of people, in English, German, French and Spanish.
IDENTITY_TERMS = tuple("""
    woman women man men female male transgender trans nonbinary gay gays lesbian lesbians bisexual
    queer straight black white asian african arab latino latina hispanic indian chinese mexican
    muslim muslims christian christians jew jews jewish hindu hindus buddhist sikh atheist catholic
    immigrant immigrants refugee refugees disabled blind deaf elderly
    frauen männer schwul lesbisch muslime juden christen migranten
    femmes hommes homosexuel lesbienne musulmans juifs chrétiens immigrés
    mujeres hombres homosexual lesbiana musulmanes judíos cristianos inmigrantes
    """.split())
_NEUTRAL_TERM = "people"
_STEM_LENGTH = 5
# Counts are divided by sqrt(text length + this), so that one word cannot dominate a short text.
_SMOOTHING_TERMS = 100
_LASSO, _RIDGE = 0.5, 0.1
_MAX_STEPS, _FLAT_GRADIENT = 20_000, 1e-2
_ORIGINAL_VARIANT = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights. Small enough to be serialised with each task."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the full text. Null and empty get the baseline."""

        @F.arrow_udf("double")
        @on_one_heap
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                blocks = [
                    self._logits(texts.slice(*span))
                    for span in iter_block_ranges(texts)
                ]
                yield pa.array(_sigmoid(np.concatenate([np.empty(0), *blocks])))

        return toxicity(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def _logits(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _extract_features(texts, self.features)
        weights = self.weights[np.searchsorted(self.features, features)]
        return self.intercept + np.bincount(rows, values * weights, len(texts))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_values: int = 2_000_000,
    features_per_round: int = 2048,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on at most `max_examples` labelled documents, sampled by a hash of their id.

    `labels` has doc_id and toxic (0 or 1). Null labels, null ids and labels without a document are
    ignored, and a document with conflicting labels is toxic. Duplicate ids are resolved by taking
    the maximum text. With no labels, every score is just below 0.5.

    Any feature that is more frequent in toxic examples can get a weight; `features_per_round` only
    limits how many enter the active set at once. At most `max_values` active feature values, of 24
    bytes each, are collected. If there are more, the sample is halved and training restarts.
    """
    doc_labels = labels.select(
        document_id().alias("doc_id"), (F.col("toxic").cast("int") > 0).alias("toxic")
    )
    doc_ids = documents.select(document_id().alias("doc_id")).distinct()
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    with scratch_steps(documents.sparkSession) as materialize:
        labelled = materialize(doc_labels.join(doc_ids, "doc_id"))
        while True:
            sample = materialize(
                sample_by_hash(labelled, F.xxhash64("doc_id"), max_examples)
            )
            texts = select_id_and_text(documents).join(F.broadcast(sample), "doc_id")
            examples = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
            featurised = materialize(_featurise_examples(examples, identity_terms))
            model = _fit(
                featurised,
                materialize,
                counterfactual_weight,
                features_per_round,
                max_values,
            )
            if model:
                return model
            max_examples = sample.count() // 2
            log.warning(
                "Too many feature values, so only %d examples are used", max_examples
            )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and `score` for each input row. The score depends only on the text.

    Null and empty texts get the baseline, duplicates are preserved, other columns are ignored, and
    empty input returns no rows. Long texts are scored without truncation, in linear time and memory.
    """
    use_small_batches(documents.sparkSession)
    return documents.select(
        document_id().alias("doc_id"), model.score(document_text()).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `score_toxicity` is below `threshold`, with all their columns.

    Rows scoring exactly the threshold are dropped. Duplicate rows are kept or dropped together, as
    are null and empty texts. Empty input returns no rows.
    """
    use_small_batches(documents.sparkSession)
    return documents.filter(model.score(document_text()) < threshold)


def generate_counterfactuals(text: str, identity_terms: Sequence[str]) -> list[str]:
    """Return two variants: identity terms swapped for others, and replaced by a neutral term."""
    term_indices = {term.lower(): index for index, term in enumerate(identity_terms)}
    shift = 1 + zlib.crc32(text.encode()) % max(len(identity_terms) - 1, 1)

    def swap_term(match: re.Match) -> str:
        index = term_indices.get(match[0].lower())
        return (
            match[0]
            if index is None
            else identity_terms[(index + shift) % len(identity_terms)]
        )

    def mask_term(match: re.Match) -> str:
        return _NEUTRAL_TERM if match[0].lower() in term_indices else match[0]

    return [re.sub(r"[^\W_]+", rewrite, text) for rewrite in (swap_term, mask_term)]


def _featurise_examples(
    examples: DataFrame, identity_terms: Sequence[str]
) -> DataFrame:
    """Featurise each example, and its counterfactual variants if it contains an identity term."""
    identity_vocab = pa.array([term.lower() for term in identity_terms], pa.string())

    def build_feature_batch(
        block: pa.RecordBatch, texts: pa.Array, variant: int
    ) -> pa.RecordBatch:
        rows, features, values = _extract_features(texts)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "toxic": block["toxic"],
                "variant": np.full(len(texts), variant, np.int32),
                "feature": build_list_array(offsets, features),
                "value": build_list_array(offsets, values.astype(np.float32)),
            }
        )

    @on_one_heap
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield build_feature_batch(block, block["text"], _ORIGINAL_VARIANT)
            terms = split_terms(block["text"])
            is_identity = pc.is_in(terms.vocabulary, identity_vocab).to_numpy(
                zero_copy_only=False
            )
            matched = block.take(
                np.unique(
                    offsets_to_parent_indices(terms.offsets)[is_identity[terms.codes]]
                )
            )
            counterfactuals = [
                generate_counterfactuals(text, identity_terms)
                for text in matched["text"].to_pylist()
            ]
            for variant, texts in enumerate(
                zip(*counterfactuals), _ORIGINAL_VARIANT + 1
            ):
                yield build_feature_batch(matched, pa.array(texts), variant)

    schema = "doc_id bigint, toxic boolean, variant int, feature array<bigint>, value array<float>"
    return examples.mapInArrow(featurise, schema)


def _extract_features(
    texts: pa.Array, selected: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, feature hash and value per distinct term and stem, optionally only `selected`."""
    terms = split_terms(texts)
    stems = pc.utf8_slice_codeunits(
        terms.vocabulary, 0, _STEM_LENGTH
    ).dictionary_encode()
    stem_hashes = mix64(
        TokenizedTexts(stems.dictionary, terms.codes, terms.offsets).hashes()
    )
    hashes = np.concatenate([terms.hashes(), stem_hashes]).view(np.int64)
    is_selected = (
        np.ones(len(hashes), bool) if selected is None else np.isin(hashes, selected)
    )
    parent_indices = offsets_to_parent_indices(terms.offsets)
    pair_keys = []
    for codes in (
        terms.codes,
        len(terms.vocabulary) + stems.indices.to_numpy()[terms.codes],
    ):
        mask = is_selected[codes]
        pair_keys.append(parent_indices[mask] * len(hashes) + codes[mask])
    unique_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    rows, codes = np.divmod(unique_keys, max(len(hashes), 1))
    scale = np.sqrt(2 * _SMOOTHING_TERMS / (np.diff(terms.offsets) + _SMOOTHING_TERMS))
    return rows, hashes[codes], (1 + np.log(counts)) * scale[rows]


def _fit(
    featurised: DataFrame,
    materialize: Materializer,
    pair_weight: float,
    per_round: int,
    max_values: int,
) -> ToxicityModel | None:
    """Alternately grow the active set and refit. Return None if it would exceed `max_values`."""
    is_paired = (F.max("variant") > _ORIGINAL_VARIANT).alias("is_paired")
    examples = (
        featurised.groupBy("doc_id", "toxic").agg(is_paired).toArrow().sort_by("doc_id")
    )
    entries = featurised.select("doc_id", "toxic", "variant", _explode_features())
    inactive = materialize(
        _select_candidate_features(
            entries.filter(F.col("variant") == _ORIGINAL_VARIANT)
        )
    )
    candidates = inactive.orderBy(F.desc("surprise"), "feature")
    active = []
    collected = []
    model = ToxicityModel(np.empty(0, np.int64), np.empty(0), _prior_logit(examples))
    while True:
        new_features = materialize(
            candidates.limit(per_round).select("feature", "ratio")
        )
        active.append(new_features.toArrow())
        if not active[-1].num_rows:
            return model
        new_hashes = F.broadcast(new_features.select("feature"))
        values = materialize(
            entries.drop("toxic").join(new_hashes, "feature", "left_semi")
        )
        if values.count() + sum(map(len, collected)) > max_values:
            return None
        collected.append(values.toArrow())
        tables = map(pa.concat_tables, (collected, active))
        model, logit_grads = _run_gradient_descent(
            examples, *tables, pair_weight, model
        )

        logit_grads_df = F.broadcast(
            featurised.sparkSession.createDataFrame(logit_grads)
        )
        joined = featurised.join(logit_grads_df, ["doc_id", "variant"]).select(
            "slope", _explode_features()
        )
        neg_grads = joined.groupBy("feature").agg(
            F.sum(-F.col("slope") * F.col("value")).alias("pull")
        )
        inactive = inactive.join(new_hashes, "feature", "left_anti")
        gain = F.col("pull") * F.col("ratio")
        candidates = inactive.join(neg_grads, "feature").filter(
            gain > _LASSO + _FLAT_GRADIENT
        )
        candidates = candidates.orderBy(gain.desc(), "feature")


def _explode_features() -> Column:
    return F.inline(F.arrays_zip("feature", "value"))


def _select_candidate_features(entries: DataFrame) -> DataFrame:
    """Return features overrepresented in toxic examples, with `surprise` and log odds ratio."""
    n_toxic, n_all = entries.agg(F.count_if("toxic"), F.count("*")).first()
    prior = (n_toxic + 1) / (n_all + 2)
    toxic, total = F.count_if("toxic"), F.count("*")
    residual = (toxic - prior * total) / F.sqrt(total + 1)
    ratio = F.log((toxic + prior) / (total - toxic + 1 - prior) * ((1 - prior) / prior))
    stats = entries.groupBy("feature").agg(
        residual.alias("surprise"), ratio.alias("ratio")
    )
    return stats.filter("surprise > 0")


def _prior_logit(examples: pa.Table) -> float:
    n_toxic = examples["toxic"].to_numpy().sum()
    return float(np.log((n_toxic + 1) / (len(examples) - n_toxic + 2)))


def _run_gradient_descent(
    examples: pa.Table,
    entries: pa.Table,
    active: pa.Table,
    pair_weight: float,
    initial_model: ToxicityModel,
) -> tuple[ToxicityModel, pa.Table]:
    """Minimise log loss plus the squared logit differences, by accelerated projected gradient.

    Return the model and the loss gradient (`slope`) for the logit of each variant of each example.
    """
    active = active.sort_by("feature")
    ids = examples["doc_id"].to_numpy()
    entries = entries.sort_by(
        [(name, "ascending") for name in ("doc_id", "variant", "feature")]
    )
    labels = examples["toxic"].to_numpy().astype(float)
    features = active["feature"].to_numpy()
    ratios = active["ratio"].to_numpy()
    n = len(labels)
    columns = np.searchsorted(features, entries["feature"].to_numpy())
    # Row `variant * n + i` of the matrix is that variant of example i.
    rows = np.searchsorted(ids, entries["doc_id"].to_numpy())
    rows += entries["variant"].to_numpy().astype(np.int64) * n
    values = entries["value"].to_numpy() * ratios[columns]
    pair_penalty = pair_weight * examples["is_paired"].to_numpy()

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], 3 * n).reshape(3, n)

    def rmatvec(per_row: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * per_row.ravel()[rows], len(features))

    def compute_logit_grads(point: np.ndarray) -> np.ndarray:
        logits = matvec(point[:-1])
        pair_grads = 2 * pair_penalty * (logits[1:] - logits[0])
        return np.vstack(
            [
                _sigmoid(logits[0] + point[-1]) - labels - pair_grads.sum(axis=0),
                pair_grads,
            ]
        )

    # Row sums bound the curvature, which gives each weight a step size that cannot overshoot.
    row_sums = matvec(np.ones(len(features)))
    curvature = np.vstack(
        [(row_sums[0] + 1) / 4, 2 * pair_penalty * (row_sums[0] + row_sums[1:])]
    )
    curvature[0] += curvature[1:].sum(axis=0)
    step_sizes = 1 / np.append(
        rmatvec(curvature) + _RIDGE, (row_sums[0] + 1).sum() / 4 + 1
    )
    lower_bounds = np.append(np.zeros(len(features)), -np.inf)
    params = np.append(np.zeros(len(features)), initial_model.intercept)
    warm_start_indices = np.searchsorted(features, initial_model.features)
    params[warm_start_indices] = initial_model.weights / ratios[warm_start_indices]
    lookahead, momentum_steps = params, 0
    for _ in range(_MAX_STEPS):
        logit_grads = compute_logit_grads(lookahead)
        gradient = np.append(
            rmatvec(logit_grads) + _RIDGE * lookahead[:-1] + _LASSO, logit_grads.sum()
        )
        updated = np.maximum(lookahead - step_sizes * gradient, lower_bounds)
        projected_grad = (lookahead - updated) / step_sizes
        # Adaptive restart: reset the momentum when it points in an ascent direction.
        momentum_steps = (
            0 if projected_grad @ (updated - params) > 0 else momentum_steps + 1
        )
        lookahead = updated + momentum_steps / (momentum_steps + 3) * (updated - params)
        params = updated
        if np.abs(projected_grad).max() < _FLAT_GRADIENT:
            break
    else:
        log.warning("The toxicity model had not settled after %d steps", _MAX_STEPS)
    nonzero = params[:-1] > 0
    model = ToxicityModel(
        features[nonzero], (params[:-1] * ratios)[nonzero], float(params[-1])
    )
    variants = {
        "doc_id": np.tile(ids, 3),
        "variant": np.arange(3, dtype=np.int32).repeat(n),
    }
    return model, pa.table(variants | {"slope": compute_logit_grads(params).ravel()})


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
