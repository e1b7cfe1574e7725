"""Production operator settings used by the reports and the corpus pipeline."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from shelfcast.errors import InputError
from shelfcast.llm.mixing import Mixture

MIN_LANGUAGE_SCORE = 0.35
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
REPEAT_BYTES = 200

SEQUENCE_TOKENS = 2048
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
STREAM_VOCABULARY = "word_bpe_49k.json"
STREAM_END_ID = 1
N_SHARDS = 24

VECTOR_SCALE = 64
N_NEIGHBOURS = 20
# Rows whose id is a multiple of this value are used as queries.
QUERY_STEP = 20

CHAT_VOCABULARY = PACKING_VOCABULARY

CLUSTER_SCALE = 1024
CLUSTER_DIMENSIONS = 64
N_CLUSTERS = 8
CLUSTER_ITERATIONS = 10
CLUSTER_SEED = 3

MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5
# Minimum frequency ratio of a word's canonical form to the word itself.
MIN_FORM_RATIO = 5

# (holdout fold, number of folds)
SCORING_FOLD = (2, 7)
LANGUAGE_FOLD = (2, 4)

# Mixture weights, assigned to sources round-robin.
WEIGHT_CYCLE = (3, 1, 2)


def _cycled_weights(sources: Sequence[str | None]) -> list[float]:
    return list(islice(cycle(WEIGHT_CYCLE), len(sources)))


MIXTURE = Mixture(_cycled_weights, scale=1.5, max_epochs=2)


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(
            f"give tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)
