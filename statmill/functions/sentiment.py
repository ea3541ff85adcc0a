"""Tokenization, labels and confidence scores for the token-weight sentiment model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"

# Added once to every text and cannot collide with a real word. Its weight is the model intercept.
BIAS_TOKEN = "<bias>"


def extract_words(text: Column) -> Column:
    """Tokenize the full text into lowercase runs of Unicode letters, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def label_of(z: Column) -> Column:
    """Map a logit (the sum of token weights) to a label. Zero is positive; null returns null."""
    return F.when(z >= 0, POSITIVE).when(z < 0, NEGATIVE)


def prediction_confidence(z: Column) -> Column:
    """Return the probability of the predicted label, from 0.5 to 1."""
    return 1 / (1 + F.exp(-F.abs(z)))
