"""Score texts with token-weight models, where the logit `z` is the sum of a text's token weights.

Texts are tokenized, joined to the weights and aggregated. If the weights are small enough to
broadcast, each text is aggregated map-side and only its sum is shuffled. Larger vocabularies use
a salted join, since token frequencies are heavily skewed.

Rows that match on every column except `text` are treated as duplicates and produce one logit. This
avoids shuffling the texts of redelivered requests just to deduplicate them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.errors import ModelError
from statmill.functions.sentiment import BIAS_TOKEN, extract_words
from statmill.functions.versions import version_number
from statmill.operators.joins import lookup_join

MODEL_KEY = ("model_name", "version")

# The model and version that the public endpoint serves.
DEFAULT_MODEL = "main.nlp.sentiment_analysis_model"
DEFAULT_VERSION = "1"


def get_version_weights(weights: DataFrame, model_name: str, version: str) -> DataFrame:
    """Return a model version's `token` and `weight` rows. Raises `ModelError` if it has none."""
    version_weights = weights.filter(
        (F.col("model_name") == model_name) & (F.col("version") == version)
    )
    if version_weights.isEmpty():
        raise ModelError(f"There are no weights for version {version} of {model_name}")
    return version_weights.select("token", "weight")


def get_max_version(weights: DataFrame, model_name: str) -> str:
    """Return the model's highest version that has weights."""
    max_version = F.max_by("version", version_number(F.col("version")))
    version = (
        weights.filter(F.col("model_name") == model_name).agg(max_version).first()[0]
    )
    if version is None:
        raise ModelError(f"There are no weights for any version of {model_name}")
    return version


def explode_tokens(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per `token`, including the bias. Null text yields one null token."""
    all_tokens = F.concat(F.array(F.lit(BIAS_TOKEN)), extract_words(F.col("text")))
    return texts.select(*_keys(texts), F.explode_outer(all_tokens).alias("token"))


def join_token_weights(
    texts: DataFrame, weights: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Tokenize `texts` and left join `weights`, whose columns are null for unknown tokens.

    `on` lists join keys to use in addition to `token`.
    """
    return lookup_join(explode_tokens(texts), weights, [*on, "token"], "left")


def normalize_by_copies(total: Column) -> Column:
    """Divide an aggregate over `join_token_weights` rows by the number of copies of the text.

    The result is null for a null text.
    """
    return F.try_divide(total, F.count_if(F.col("token") == BIAS_TOKEN))


def sum_token_weights(weight_col: str = "weight") -> Column:
    """Build the aggregate that sums a text's `join_token_weights` rows into its logit `z`."""
    return normalize_by_copies(F.sum(F.coalesce(weight_col, F.lit(0.0))))


def compute_logits(
    texts: DataFrame, weights: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Replace `text` with its logit `z`. The other columns must uniquely identify the text."""
    token_weights = join_token_weights(
        texts, weights.select(*on, "token", "weight"), on
    )
    return token_weights.groupBy(*_keys(texts)).agg(sum_token_weights().alias("z"))


def compute_logits_per_row(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Like `compute_logits`, but return one row per input row, even if keys are duplicated."""
    hashed_texts = texts.withColumn("_digest", F.xxhash64("text"))
    token_weights = join_token_weights(hashed_texts, weights.select("token", "weight"))
    n_copies = F.count_if(F.coalesce(F.col("token") == BIAS_TOKEN, F.lit(True))).cast(
        "int"
    )
    logits = token_weights.groupBy(*_keys(hashed_texts)).agg(
        F.array_repeat(sum_token_weights(), n_copies).alias("z")
    )
    return logits.select(*_keys(texts), F.explode("z").alias("z"))


def compute_logits_per_model(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute `z` for each non-null text and model version in a single pass over the texts.

    A zero-weight bias row is added to every version, so the join keeps a text even if all its
    words are out of vocabulary.
    """
    model_weights = weights.select(*MODEL_KEY, "token", "weight")
    zero_bias = (
        model_weights.select(*MODEL_KEY)
        .distinct()
        .withColumns({"token": F.lit(BIAS_TOKEN), "weight": F.lit(0.0)})
    )
    return (
        lookup_join(
            explode_tokens(texts), model_weights.unionByName(zero_bias), ["token"]
        )
        .groupBy(*_keys(texts), *MODEL_KEY)
        .agg(F.sum("weight").alias("z"))
    )


def _keys(texts: DataFrame) -> list[str]:
    return [name for name in texts.columns if name != "text"]
