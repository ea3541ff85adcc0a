"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit its target. For the remainder, documents
are ordered by Efraimidis-Spirakis keys (exponential variates divided by quality) and selected until
their cumulative word count fills the budget. The resulting plan is a few cutoff keys per source, so
document text is never shuffled for sampling.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.corpus import (
    ASCII_WHITESPACE,
    document_id,
    document_text,
    get_shuffle_partitions,
)
from statmill.llm.totals import with_exclusive_running_total
from statmill.operators.joins import lookup_join
from statmill.operators.ordering import with_global_row_number
from statmill.storage.scratch import Materializer, materialize, scratch_steps

_MIN_QUALITY = 0.01


@dataclass(frozen=True)
class Mixture:
    """Source weights and word budget for a data mixture.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to sources in code-point order, nulls last. The total budget is
    `total_share` times the corpus word count. Each source is capped at `max_epochs` times its own
    word count, and the excess is redistributed by weight.

    With `split_last`, a source's last sampled document is truncated to the remaining budget, so
    even a source with few documents meets its target. Otherwise documents are never truncated.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    split_last: bool = False


def mix_report(
    documents: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, copies and source for each input row.

    `size` is the word count. `taken` is `copies * size`, plus any truncated copy from `split_last`.
    Without `split_last`, a source may miss its target by half a document. `quality` is a sampling
    weight; the default downweights symbol-heavy text, and null gets the minimum weight.

    Null sources are grouped as one source. Null and empty texts have size 0 and no copies.
    Duplicate rows are each counted and get the same sampling outcome. The result depends only on
    the rows and the seed. Empty input returns no rows.
    """
    profile = materialize(_profile_documents(documents, mixture, quality))
    mixed = _with_copy_counts(profile, _build_sampling_plan(profile, mixture))
    sampled_words = (F.col("copies") * F.col("size") + F.col("part")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "origin.source",
    )


def mix_documents(
    documents: DataFrame, mixture: Mixture, quality: Column | None = None
) -> DataFrame:
    """Repeat each row, with all its columns, according to its `copies` in `mix_report`.

    A split document gets one extra row, with `text` truncated to the sampled word count.
    """
    with scratch_steps(documents.sparkSession) as store:
        plan = _build_sampling_plan(
            store(_profile_documents(documents, mixture, quality)), mixture
        )
    profile = _profile_documents(
        documents, mixture, quality, F.struct("*").alias("row")
    )
    full_copies = F.array_repeat(F.lit(False), F.col("copies").cast("int"))
    partial_copies = F.array_repeat(F.lit(True), (F.col("part") > 0).cast("int"))
    mixed = _with_copy_counts(profile, plan).withColumn(
        "is_part", F.explode(F.concat(full_copies, partial_copies))
    )
    if mixture.split_last:
        prefix_pattern = F.format_string(
            rf"\A(?:[{ASCII_WHITESPACE}]*+[^{ASCII_WHITESPACE}]++){{%d}}+", "part"
        )
        truncated = F.call_function(
            "regexp_extract", F.col("row.text"), prefix_pattern, F.lit(0)
        )
        text = F.when(F.col("is_part"), truncated).otherwise(F.col("row.text"))
        mixed = mixed.withColumn("row", F.col("row").withField("text", text))
    return mixed.select("row.*")


def _profile_documents(
    documents: DataFrame, mixture: Mixture, quality: Column | None, *extra_cols: Column
) -> DataFrame:
    text = document_text()
    source = F.col("source").cast("string")
    if quality is None:
        n_symbols = F.regexp_count(text, F.lit(r"[!#$%&*+<=>@\\^_`{|}~�]"))
        quality = 1 / (1 + 20.0 * n_symbols / (F.octet_length(text) + 1))
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    digest = F.xxhash64(document_id(), text, F.lit(mixture.seed))
    uniform = (F.shiftrightunsigned(digest, 12) + 0.5) / 2.0**52
    return documents.select(
        document_id().alias("doc_id"),
        # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
        F.struct(source.isNull().alias("unknown"), source.alias("source")).alias(
            "origin"
        ),
        F.regexp_count(text, F.lit(f"[^{ASCII_WHITESPACE}]+"))
        .cast("bigint")
        .alias("size"),
        (-F.log(uniform) / weight).alias("key"),
        *extra_cols,
    )


def _build_sampling_plan(profile: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's size, target, full epochs and cutoff keys for the fractional epoch.

    All documents up to `cutoff` fit the budget. The next one may far exceed the remaining budget
    (`gap`), so later documents short enough for the gap fill it, up to `gap_cutoff`. With
    `split_last`, that next document is truncated instead: each row with `split_key` contributes
    `split_words` words.
    """
    with scratch_steps(profile.sparkSession) as store:
        sources = _compute_source_targets(profile, mixture, store)
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        gap = F.col("target") - epochs * F.col("source_size")
        plan = store(sources.withColumns({"epochs": epochs, "gap": gap}))

        candidates = lookup_join(
            profile, plan.select("origin", "gap"), ["origin"]
        ).filter("gap > 0")
        prefix = _select_fitting_prefix(candidates, overshoot=0.0)
        plan = plan.join(prefix, "origin", "left").withColumns(
            {
                "gap": F.col("gap") - F.coalesce("filled", F.lit(0)),
                "cutoff": F.coalesce("last_key", F.lit(0.0)),
            }
        )
        plan = store(plan.drop("filled", "last_key"))

        candidates = lookup_join(
            profile, plan.select("origin", "gap", "cutoff"), ["origin"]
        )
        candidates = candidates.filter(F.col("key") > F.col("cutoff"))
        gap_plan = (
            _fill_gap_with_split_document(candidates)
            if mixture.split_last
            else _fill_gap_with_whole_documents(candidates)
        )
        return materialize(plan.join(gap_plan, "origin", "left"))


def _fill_gap_with_whole_documents(candidates: DataFrame) -> DataFrame:
    prefix = _select_fitting_prefix(candidates.filter(_fits_gap()), overshoot=0.5)
    split_defaults = {"split_key": F.lit(0.0), "split_words": F.lit(0)}
    return prefix.select("origin", F.col("last_key").alias("gap_cutoff")).withColumns(
        split_defaults
    )


def _fill_gap_with_split_document(candidates: DataFrame) -> DataFrame:
    key_counts = (
        candidates.filter("gap > 0 AND size > 0")
        .groupBy("origin", "gap", "key")
        .count()
    )
    words_per_row = F.round(F.col("gap") / F.col("count")).cast("bigint")
    return key_counts.groupBy("origin").agg(
        F.lit(0.0).alias("gap_cutoff"),
        F.min("key").alias("split_key"),
        F.min_by(words_per_row, "key").alias("split_words"),
    )


def _fits_gap() -> Column:
    """Check whether adding this document alone would bring its source closer to the target."""
    return F.col("size") < 2 * F.col("gap")


def _select_fitting_prefix(candidates: DataFrame, overshoot: float) -> DataFrame:
    """Return the word count and last key of each source's longest prefix that fits `gap`.

    The last document may exceed the budget by up to `overshoot` times its size.
    """
    key_sizes = candidates.groupBy("origin", "gap", "key").agg(
        F.sum("size").alias("size")
    )
    # The log of an exponential variate has density at most 1 / e for any rate parameter, so no
    # bucket gets more than one task's share of a source, regardless of the quality weights.
    bucket = F.floor(F.log("key") * get_shuffle_partitions(candidates))
    running_totals = with_exclusive_running_total(
        key_sizes, "origin", bucket, ["key"], F.col("size")
    )
    within_budget = running_totals.filter(
        F.col("total_before") + (1 - overshoot) * F.col("size") <= F.col("gap")
    )
    return within_budget.groupBy("origin").agg(
        F.sum("size").alias("filled"), F.max("key").alias("last_key")
    )


def _compute_source_targets(
    profile: DataFrame, mixture: Mixture, store: Materializer
) -> DataFrame:
    """Allocate the word budget across sources by water-filling.

    Increases the words per unit of weight until the capped targets exhaust the budget.
    """
    sizes = profile.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = store(_with_weights(sizes, mixture.weights))
    weight = F.col("weight")
    cap = F.col("source_size") * float(mixture.max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            target = F.least(cap, words_per_weight * weight)
            return sources.select("origin", "source_size", target.alias("target"))
        words_per_weight = max(
            words_per_weight,
            (mixture.total_share * total_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source = F.col("origin.source")
        cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_array = F.lit([float(value) for value in weights])
    index = ((F.col("position") - 1) % len(weights)).cast("int")
    return with_global_row_number(sources, ["origin"]).withColumn(
        "weight", weight_array[index]
    )


def _with_copy_counts(profile: DataFrame, plan: DataFrame) -> DataFrame:
    key = F.col("key")
    fills_gap = _fits_gap() & (key <= F.coalesce("gap_cutoff", F.lit(0.0)))
    is_sampled = (key <= F.col("cutoff")) | fills_gap
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + is_sampled.cast("bigint")
    ).otherwise(0)
    partial_words = F.when(key == F.col("split_key"), F.col("split_words")).otherwise(0)
    return lookup_join(profile, plan, ["origin"]).withColumns(
        {"copies": copies, "part": partial_words}
    )
