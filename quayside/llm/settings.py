"""Settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession

from quayside.llm.datasets import fold_id

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Session config that holds the surrogate key. Spark redacts the values of configs with "secret" in their name.
SURROGATE_SECRET_CONF = "spark.quayside.surrogateSecret"

# For demos only: anyone who knows the key can verify a guess at the original value behind a surrogate.
DEMO_SURROGATE_KEY = "public-trial-key"


def surrogate_key(spark: SparkSession) -> str:
    """Return the configured PII pseudonymization key, falling back to the demo key."""
    return spark.conf.get(SURROGATE_SECRET_CONF, DEMO_SURROGATE_KEY)


def label_is_held_out() -> Column:
    """Return whether a document's label is held out of training for evaluation."""
    return fold_id(5) == 0
