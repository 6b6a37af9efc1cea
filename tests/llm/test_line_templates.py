"""Test boilerplate line detection. The names in the test data are fictional."""

import re

from pyspark.sql import functions as F

from slatehouse.llm.line_templates import TemplateTree, drop_template_lines
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
)
from tests.support import to_multiset, make_df, collect_as_dict

NAMES = ["ana", "bo", "cy", "dee", "eli", "flo"]


def test_drops_only_lines_matching_recurring_templates(spark):
    def make_labeled_lines(doc_id, name):
        return {
            prose(doc_id, 30): True,
            "Accept all cookies": False,
            f" Page\t{doc_id}  of 12, updated 2023-0{doc_id + 1}-01\r": False,
            "": True,
            f"Posted by {name} in the news section of {name}ville today": False,
            # Same tree leaf as the previous line, but a different template.
            f"Posted by our staff who wish you well dear {name}": False,
            f"The reader {prose(doc_id + 50, 6)}": True,
            f"Thanks to you {name}": True,
            (
                "In only four documents, one too few"
                if doc_id < 4
                else prose(doc_id + 70, 9)
            ): True,
            prose(doc_id + 90, 50_000 if doc_id == 0 else 40): True,
        }

    lines_by_doc = [
        make_labeled_lines(doc_id, name) for doc_id, name in enumerate(NAMES)
    ]
    cleaned_df = drop_template_lines(documents(spark, map("\n".join, lines_by_doc)))
    expected = [
        "\n".join(line for line, keep in lines.items() if keep)
        for lines in lines_by_doc
    ]
    assert sorted(cleaned_df.collect()) == [
        (doc_id, text, 4) for doc_id, text in enumerate(expected)
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(cleaned_df))


def test_counts_duplicate_documents_and_repeats_within_a_document_once(
    spark, without_broadcasts
):
    variants = "\n".join(f"Sent from the desk of our friend {name}" for name in NAMES)
    texts = ["Copied word for word"] * 9 + ["Refrain\n" * 9, variants, *EDGE_CASE_TEXTS]
    rows = (
        list(enumerate(texts))
        + [(None, f"Menu\n{name}") for name in NAMES[:2]]
        + [(50, "Menu")]
    )
    colliding_columns = dict.fromkeys(
        ("text_key", "nos", "line", "dropped_lines"), F.lit("mine")
    )
    corpus = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(colliding_columns)
    cleaned_df = drop_template_lines(corpus, TemplateTree(min_documents=3)).cache()
    expected = dict.fromkeys(
        [*enumerate(texts), (None, "ana"), (None, "bo"), (50, "")], 1
    )
    assert to_multiset(cleaned_df, "doc_id", "text") == expected
    assert cleaned_df.columns == corpus.columns
    assert set(to_multiset(cleaned_df, *colliding_columns)) == {
        ("mine", "mine", "mine", count) for count in (0, 1)
    }


def test_preserves_text_only_if_it_has_a_paragraph_and_would_lose_every_line(spark):
    paragraph = prose(1, 30)
    texts = [
        f"Menu\r\n \n{paragraph}\n",
        "Menu",
        *(f"Menu\n{paragraph}\n{name}" for name in NAMES),
    ]
    corpus = documents(spark, texts).withColumn("longest", F.lit("mine"))
    cleaned_df = drop_template_lines(corpus, paragraph_tokens=30)
    expected = [
        (texts[0], "mine", 0),
        ("", "mine", 1),
        *((name, "mine", 2) for name in NAMES),
    ]
    assert [row[1:] for row in sorted(cleaned_df.collect())] == expected


def test_empty_corpus_returns_no_rows(spark):
    assert (
        collect_as_dict(
            drop_template_lines(documents(spark, [])), "doc_id", "dropped_lines"
        )
        == {}
    )
