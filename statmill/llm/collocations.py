"""Mine the top collocations per language using best-first branch and bound.

Splitting a phrase with count `a` into parts with counts `l` and `r` scores
floor(2,000,000 a / (l + r)), and the phrase's score is the minimum over its splits. Any right
extension occurs at most `a` times, and its suffix after the first word is at least as frequent as
the extension itself. The counts of the phrase and its first word therefore give an upper bound on
the score of every right extension.

The search starts from all bigrams. The frontier holds two kinds of step, each of which counts a
phrase's one-word extensions across the corpus:

- a rightward step finds longer candidates and is prioritized by the phrase's upper bound;
- a leftward step only checks whether a longer phrase absorbs this one and is prioritized by score.

Each iteration runs the highest-priority steps in one pass. A language is complete once `top_k`
unabsorbed candidates outscore all remaining steps, so the result matches an exhaustive count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmill.llm.corpus import get_shuffle_partitions, shuffles_released
from statmill.llm.phrase_counts import (
    count_extensions,
    count_words_and_pairs,
    encode_blocks,
)
from statmill.llm.sampling import sample_by_hash
from statmill.notices import log
from statmill.operators.joins import broadcast_if_small
from statmill.operators.ranking import top_per_group
from statmill.storage.scratch import Materializer, materialize, scratch_steps

SCORE_SCALE = 2_000_000

_KEY_COLUMNS = ["lang", "phrase"]
# Search state per phrase. `rival` is the count of its most frequent extension so far.
_STATE_COLUMN_TYPES = {
    "a": "bigint",
    "rival": "bigint",
    "went_left": "boolean",
    "went_right": "boolean",
    "bound": "bigint",
    "score": "bigint",
    "l": "bigint",
    "r": "bigint",
}
_INITIAL_STEPS_PER_RESULT = 32
_GROWTH_FACTOR = 4
_BANDS_PER_LOG_UNIT = 16


@dataclass(frozen=True)
class PhraseRules:
    """Candidates have 2 to `max_words` words and occur at least `min_count` times.

    A candidate is absorbed (dropped) if a longer candidate contains it and has at least
    `absorb_percent` percent of its count.
    """

    top_k: int = 2000
    min_count: int = 30
    max_words: int = 4
    absorb_percent: int = 80

    def __post_init__(self) -> None:
        if min(self.top_k, self.min_count, self.max_words - 1, self.absorb_percent) < 1:
            raise ValueError(
                f"Phrases need two words, and all other limits at least 1: {self}"
            )


def mine_collocations(
    documents: DataFrame, rules: PhraseRules = PhraseRules(), max_steps: int = 1_000_000
) -> DataFrame:
    """Return the top phrases per language: lang, rank, phrase, a, l, r, n (total words) and score.

    Only A-Z are lowercased. Words are separated by spaces and tabs, and phrases never cross a line
    break or any of `.,;:!?`. Phrases are ranked by score, then count, then UTF-8 bytes; if splits
    tie, the first is reported. Null text is treated as empty and a null language as 'und'.
    Duplicate rows are each counted, other columns are ignored, and empty input returns no rows.
    Very long texts are counted in full and need roughly 20 times their size in task memory.
    `max_steps` caps each iteration's broadcast; it affects the iteration count, not the result.
    """
    spark = documents.sparkSession
    with scratch_steps(spark) as checkpoint, shuffles_released(spark):
        blocks = checkpoint(encode_blocks(documents))
        is_total = F.col("phrase") == ""
        is_frequent = F.col("a") >= rules.min_count
        counts = checkpoint(count_words_and_pairs(blocks).filter(is_frequent))
        state = _score_candidates(
            _select_state_columns(counts.filter(~is_total)), checkpoint
        )
        target_steps = _INITIAL_STEPS_PER_RESULT * rules.top_k
        while True:
            thresholds = checkpoint(
                _compute_band_thresholds(state, rules, min(target_steps, max_steps))
            )
            n_steps = thresholds.agg(F.sum("n_steps")).first()[0]
            if not n_steps:
                break
            steps = _filter_by_band_threshold(
                thresholds, _get_frontier(state, rules)
            ).select(*_KEY_COLUMNS, "rightward")
            if n_steps > max_steps:
                steps = sample_by_hash(steps, F.xxhash64(*_KEY_COLUMNS), max_steps)
            log.info("Extending %d phrases", min(n_steps, max_steps))
            steps = checkpoint(steps)
            extensions = checkpoint(count_extensions(blocks, steps).filter(is_frequent))
            state = _score_candidates(
                checkpoint(_merge_extensions(state, steps, extensions)), checkpoint
            )
            target_steps *= _GROWTH_FACTOR
        totals = counts.filter(is_total).select("lang", F.col("a").alias("n"))
        ranked = _rank_top_k(
            _filter_by_band_threshold(
                thresholds, _get_unabsorbed_candidates(state, rules)
            ),
            rules.top_k,
        )
        result = ranked.join(broadcast_if_small(totals), "lang")
        return materialize(
            result.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def split_score(count: Column, left: Column, right: Column) -> Column:
    """Return the score of one split, exact for all 64-bit counts."""
    return F.call_function(
        "div", _to_decimal(count) * SCORE_SCALE, _to_decimal(left) + _to_decimal(right)
    )


def _get_frontier(state: DataFrame, rules: PhraseRules) -> DataFrame:
    """Return the pending search steps with their `priority`."""
    rightward = F.col("rightward")
    priority = F.when(rightward & F.isnull("went_right"), F.col("bound")).when(
        ~rightward & F.isnull("went_left") & ~_is_absorbed(rules), F.col("score")
    )
    steps = state.filter(F.size(_words()) < rules.max_words).withColumn(
        "rightward", F.explode(F.lit([False, True]))
    )
    return steps.select(*_KEY_COLUMNS, "rightward", priority.alias("priority")).dropna()


def _get_unabsorbed_candidates(state: DataFrame, rules: PhraseRules) -> DataFrame:
    """Return candidates that can no longer be absorbed, with their score as `priority`.

    Checking one-word extensions is enough: a phrase contained in a longer one is also contained in
    a one-word extension that is at least as frequent.
    """
    is_final = (F.size(_words()) == rules.max_words) | (
        F.col("went_left") & F.col("went_right")
    )
    unabsorbed = state.filter(F.isnotnull("score") & is_final & ~_is_absorbed(rules))
    return unabsorbed.withColumn("priority", F.col("score"))


def _compute_band_thresholds(
    state: DataFrame, rules: PhraseRules, target_steps: int
) -> DataFrame:
    """Return each language's lowest priority band to process and the `n_steps` at or above it.

    A band is deferred if higher bands hold at least `target_steps` steps, and pruned if they hold
    at least `top_k` unabsorbed candidates.
    """
    entries = (
        _get_frontier(state, rules)
        .select("lang", "priority", F.lit(1).alias("is_step"))
        .union(
            _get_unabsorbed_candidates(state, rules).select(
                "lang", "priority", F.lit(0)
            )
        )
    )
    bands = entries.groupBy("lang", _priority_band().alias("band")).agg(
        F.sum("is_step").alias("n_steps"),
        F.sum(1 - F.col("is_step")).alias("n_survivors"),
    )

    def sum_higher_bands(name: str) -> Column:
        return F.sum(name).over(
            Window.partitionBy("lang").orderBy(F.desc("band"))
        ) - F.col(name)

    is_open = (sum_higher_bands("n_steps") < target_steps) & (
        sum_higher_bands("n_survivors") < rules.top_k
    )
    return (
        bands.withColumn("is_open", is_open)
        .filter("is_open")
        .groupBy("lang")
        .agg(F.min("band").alias("level"), F.sum("n_steps").alias("n_steps"))
    )


def _filter_by_band_threshold(thresholds: DataFrame, df: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(thresholds), "lang").filter(
        _priority_band() >= F.col("level")
    )


def _merge_extensions(
    state: DataFrame, steps: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Mark steps as completed, update `rival` counts, and add right extensions as candidates."""
    rightward = F.col("rightward")
    completed_steps = steps.withColumns(
        {"went_right": F.when(rightward, True), "went_left": F.when(~rightward, True)}
    )
    parent_words = F.slice(
        _words(), F.when(rightward, 1).otherwise(2), F.size(_words()) - 1
    )
    parent_updates = extensions.withColumn(
        "phrase", F.array_join(parent_words, " ")
    ).withColumnRenamed("a", "rival")
    for updates in (completed_steps, parent_updates, extensions.filter(rightward)):
        state = state.unionByName(_select_state_columns(updates))
    merged = state.groupBy(*_KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in _STATE_COLUMN_TYPES)
    )
    return merged.filter(F.isnotnull("a"))


def _score_candidates(state: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Compute scores and upper bounds for new candidates from their prefix and suffix counts."""
    is_new = F.isnull("score") & F.col("phrase").contains(" ")
    passthrough_cols = [*_KEY_COLUMNS, "a", "rival", "went_left", "went_right"]
    n_words = F.size(_words())
    # A positive `span` selects a prefix of that many words; a negative one selects a suffix.
    spans = F.array_remove(F.sequence(1 - n_words, n_words - 1), 0)
    parts = state.filter(is_new).select(
        *passthrough_cols, F.explode(spans).alias("span")
    )
    parts = parts.withColumn("part", F.expr("substring_index(phrase, ' ', span)"))
    counts = F.map_from_entries(F.collect_list(F.struct("span", "count"))).alias(
        "counts"
    )
    phrases = _with_part_counts(parts, state).groupBy(*passthrough_cols).agg(counts)

    def evaluate_split(k: Column) -> Column:
        left = F.col("counts")[k]
        right = F.col("counts")[k - n_words]
        score = split_score(F.col("a"), left, right)
        return F.struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    scored = phrases.filter(F.size("counts") == 2 * (n_words - 1)).select(
        *passthrough_cols,
        split_score(F.col("a"), F.col("counts")[1], F.col("a")).alias("bound"),
        F.inline(
            F.array(
                F.array_min(
                    F.transform(F.sequence(F.lit(1), n_words - 1), evaluate_split)
                )
            )
        ),
    )
    return state.filter(~is_new).unionByName(checkpoint(_select_state_columns(scored)))


def _with_part_counts(parts: DataFrame, state: DataFrame) -> DataFrame:
    """Add part counts with a salted join to avoid skew, as one word may appear in most phrases."""
    join_keys = ["lang", "part", "salt"]
    salted = parts.withColumn("salt", _phrase_salt(parts))
    counts = state.select(
        "lang", F.col("phrase").alias("part"), F.col("a").alias("count")
    )
    return salted.join(
        salted.select(*join_keys).distinct().join(counts, join_keys[:2]), join_keys
    )


def _rank_top_k(candidates: DataFrame, top_k: int) -> DataFrame:
    """Take the top k per salt, then per language, as any number of phrases may tie for last."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = candidates.withColumn("share", _phrase_salt(candidates))
    partial_top_k = top_per_group(salted, ["lang", "share"], order, top_k)
    ranked = top_per_group(partial_top_k, ["lang"], order, top_k, "rank")
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))


def _phrase_salt(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64("phrase"), F.lit(get_shuffle_partitions(df)))


def _select_state_columns(df: DataFrame) -> DataFrame:
    cols = {
        name: F.col(name) if name in df.columns else F.lit(None)
        for name in _STATE_COLUMN_TYPES
    }
    typed_cols = (
        cols[name].cast(dtype).alias(name)
        for name, dtype in _STATE_COLUMN_TYPES.items()
    )
    return df.select(*_KEY_COLUMNS, *typed_cols)


def _is_absorbed(rules: PhraseRules) -> Column:
    max_extension_count = _to_decimal(F.coalesce("rival", F.lit(0)))
    return max_extension_count * 100 >= _to_decimal(F.col("a")) * rules.absorb_percent


def _priority_band() -> Column:
    """Bucket `priority` into log-scale bands about 6% wide, so each language has few bands."""
    return F.floor(F.log1p("priority") * _BANDS_PER_LOG_UNIT)


def _words() -> Column:
    return F.split("phrase", " ")


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20,0)")
