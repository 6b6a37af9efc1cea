"""Text helpers for the tests. All words, languages and conversations here are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka lo mi ra te su no vi pe da".split(),
    "bb": "schw eck ung röt pfa zig heit bru ach öl".split(),
    "cc": "eau oir ç ment ille qué gne aux ère on".split(),
}

# Inputs that every operator must handle: null, empty, whitespace-only, no words, and non-ASCII.
EDGE_CASE_TEXTS = [None, "", " \n\t ", "?!", "12 34", "İ😀\x00é\u00a0 ß", "語" * 50]


def words(seed: int, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed: int, count: int, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{rng.getrandbits(30)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ids from 0, in at most two partitions."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).coalesce(2)


def shingles(text: str | None) -> Counter:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(zip(*(tokens[offset:] for offset in range(5))))


def brute_force_clusters(items: list, is_similar: Callable) -> dict[int, int]:
    cluster_ids = list(range(len(items)))
    for (i, left), (j, right) in combinations(enumerate(items), 2):
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        if min_id != max_id and is_similar(left, right):
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
