"""Test the bin-packing local search and the round trip of token IDs through packed sequences."""

import random
from collections import defaultdict
from itertools import chain, combinations, permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slatehouse.llm.bins import best_fit_decreasing, improve_by_exchanges
from slatehouse.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from slatehouse.llm.queries import packed_sequences, resolve_tokenizer_path
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents, prose
from tests.support import to_multiset, make_df, collect_as_dict


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = [5, 4, 3, 3, 3, 2]
    initial_bins = best_fit_decreasing(sizes, 10)
    assert (len(initial_bins), len(improve_by_exchanges(initial_bins, sizes, 10))) == (
        3,
        2,
    )


def test_local_search_preserves_items_and_reaches_local_optimum():
    rng = random.Random(1)
    for _ in range(40):
        sizes = [rng.randint(8, 60) for _ in range(rng.randrange(40))]
        initial_bins = best_fit_decreasing(sizes, 100)
        bins = improve_by_exchanges(initial_bins, sizes, 100)
        assert sorted(chain(*bins)) == list(range(len(sizes))) and len(bins) <= len(
            initial_bins
        )
        sizes_by_bin = [[sizes[item] for item in items] for items in bins]
        assert all(sum(item_sizes) <= 100 for item_sizes in sizes_by_bin)
        for source, target in permutations(
            (item_sizes for item_sizes in sizes_by_bin if sum(item_sizes) < 100), 2
        ):
            for num_incoming, num_outgoing in ((1, 0), (1, 1), (2, 1), (1, 2)):
                exchanges = product(
                    combinations(source, num_incoming),
                    combinations(target, num_outgoing),
                )
                gains = {
                    sum(incoming) - sum(outgoing) for incoming, outgoing in exchanges
                }
                gain_threshold = max(sum(source) - sum(target), 0)
                assert not any(
                    gain_threshold < gain <= 100 - sum(target) for gain in gains
                )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(2)
    fragments = [*"aB1.'s\n\t   \u00a0\u2003\u3000\x85\x1cé😀", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, prose(1, 30_000), " a" * 63, " a" * 64]
    pieces_df = tokenize_pieces(
        documents(spark, texts), resolve_tokenizer_path(name), end_id=0, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, group_pieces=100)
    sequences = collect_as_dict(assemble_sequences(packed_df), "sequence_id", "ids")
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in sequences.items()
    }

    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    encode = Tokenizer.from_file(resolve_tokenizer_path(name)).encode
    expected = [
        encode(text or "", add_special_tokens=False).ids + [0] for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected
    total_tokens = sum(map(len, expected))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.01 * total_tokens / 64


def test_sample_sequence_count_is_within_one_of_lower_bound(spark, sample_dir):
    aggregations = F.count_distinct("sequence_id"), F.ceil(F.sum("length") / 2048)
    num_sequences, lower_bound = (
        packed_sequences(spark, sample_dir).agg(*aggregations).first()
    )
    assert lower_bound <= num_sequences <= lower_bound + 1


def test_handles_duplicates_null_ids_column_name_collisions_and_empty_input(spark):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    corpus = make_df(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    pieces_df = tokenize_pieces(
        corpus.withColumn("pieces", F.lit(0)), tokenizer_path, end_id=0
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(dict.fromkeys(("offset", "group", "fill"), F.lit(-1)))
    )
    expected = {(1, 0, -1): 1, (1, 2, -1): 1, (None, 4, -1): 1}
    assert to_multiset(packed_df, "doc_id", "offset", "fill") == expected
    assert pack_pieces(pieces_df.limit(0)).isEmpty()
