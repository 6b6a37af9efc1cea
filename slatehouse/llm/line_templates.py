"""Drop lines whose template recurs across documents, using only built-in Spark functions.

Boilerplate is often not repeated verbatim: "Posted by ana in news on 3 May". Lines are therefore
parsed like log messages (He et al., "Drain", 2017), with a fixed-depth parse tree:

1. Tokens that contain a digit are masked. The token count and leading tokens determine the leaf.
2. Within a leaf, a token that is rare at its position is a variable field and becomes a wildcard.
   The result is the line's template, provided that most of its tokens are constant.
3. Lines are dropped if their template occurs in enough documents.

A log parser builds its templates incrementally. Here they are derived from counts, so they don't
depend on row order, and a leaf that holds a third of all lines is just a hot key to aggregate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.llm.joins import LookupTable, prepare_join_side
from slatehouse.operators.keyed import skew_join
from slatehouse.sources.folders import generate_unique_name
from slatehouse.sources.scratch import materialize_as_parquet

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_NON_BLANK_LINE = r"[^ \t\r\n][^\n]*+"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and boilerplate thresholds.

    A template must occur in ``min_documents`` distinct texts. It matches a line only if it retains
    at least the fraction ``min_similarity`` of the line's tokens, and at least ``min_constants``
    tokens; otherwise short lines of ordinary prose would share a template by chance.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    min_similarity: float = 0.7
    min_constants: int = 4


def drop_template_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    count_as: str | None = "dropped_lines",
    paragraph_tokens: int | None = None,
) -> DataFrame:
    """Return every row of ``documents`` with boilerplate lines removed from ``text``.

    Lines end at a line feed; spaces, tabs and carriage returns separate tokens. Remaining lines
    keep their content and order. Blank lines and nulls are preserved, and a text may end up empty.
    Identical texts count as one document, so a heavily duplicated text is not emptied, and a line
    repeated within a document counts once. ``doc_id`` is not used. Other columns pass through.
    ``count_as``, if given, names a column to add or replace with the number of dropped lines.

    Every line of an article recurs if it has enough near duplicates. If those are removed
    downstream, set ``paragraph_tokens`` to defer to that step: a text that would lose all its lines
    is left intact if one of them has at least that many tokens, which menus and banners don't.

    Only hashes are shuffled, plus the affected texts if the matches are too large to broadcast.
    """
    join_key = generate_unique_name("text_key_")
    lines_by_text = _find_boilerplate_lines(documents, tree).groupBy(
        F.col("text_key").alias(join_key)
    )
    boilerplate = lines_by_text.agg(
        F.collect_set("line_no").alias("nos"), F.max("length").alias("longest")
    )
    lookup = LookupTable(boilerplate, join_key)
    text = documents["text"]
    dropped_line_nos = lookup.rows["nos"]
    max_tokens = lookup.rows["longest"]
    is_unchanged = dropped_line_nos.isNull()
    if paragraph_tokens is not None:
        drops_all_lines = F.array_size(dropped_line_nos) == F.regexp_count(
            text, F.lit(_NON_BLANK_LINE)
        )
        is_unchanged |= (max_tokens >= paragraph_tokens) & drops_all_lines
    keyed = documents.select(_text_key(text).alias(join_key), "*")
    updates = {
        "text": F.when(is_unchanged, text).otherwise(
            _remove_lines(text, dropped_line_nos)
        )
    }
    if count_as:
        keyed = keyed.withColumn(count_as, F.lit(0))
        updates[count_as] = F.when(is_unchanged, 0).otherwise(
            F.array_size(dropped_line_nos)
        )

    def remove_boilerplate(df: DataFrame) -> DataFrame:
        return (
            df.join(lookup.rows, join_key, "left")
            .withColumns(updates)
            .drop(dropped_line_nos, max_tokens)
        )

    return lookup.applied(keyed, remove_boilerplate).drop(join_key)


def _find_boilerplate_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the lines to drop, identified by (``text_key``, ``line_no``)."""
    lines = _explode_lines(documents)
    parsed_lines = materialize_as_parquet(_parsed(lines, tree).drop("tokens"))
    shapes = materialize_as_parquet(
        parsed_lines.groupBy("leaf", "shape", "length").agg(
            F.count_distinct("text_key").alias("documents"),
            F.min("place").alias("place"),
        )
    )
    templates = _mine_templates(lines, shapes, tree)
    # Several shapes of a template may occur in the same document, so recount distinct documents.
    templated_lines = skew_join(parsed_lines, templates, ["shape"])
    frequent_templates = _filter_by_min_support(
        templated_lines, "template", F.count_distinct("text_key"), tree
    )
    boilerplate_shapes = (
        skew_join(templates, frequent_templates, ["template"], "left_semi")
        .select("shape")
        .union(shapes.filter(F.col("documents") >= tree.min_documents).select("shape"))
    )
    return skew_join(
        parsed_lines, prepare_join_side(boilerplate_shapes), ["shape"], "left_semi"
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``; ``place`` hashes its text key and line number."""
    return (
        documents.select(_text_key(F.col("text")).alias("text_key"), "text")
        .select(
            "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(F.col("line").rlike("[^ \t\r]"))
        .withColumn("place", F.xxhash64("text_key", "line_no"))
    )


def _parsed(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Replace each line with its masked ``tokens``, their hash ``shape``, and its ``leaf``."""
    line, tokens = F.col("line"), F.col("tokens")
    # Most lines need neither replacement, and the checks are much cheaper than regexp_replace.
    needs_normalising = line.contains("  ") | line.contains("\t") | line.contains("\r")
    normalised = F.when(
        needs_normalising, F.regexp_replace(line, "[ \t\r]+", " ")
    ).otherwise(line)
    masked = F.when(
        line.rlike("[0-9]"), F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    )
    return (
        lines.withColumn("line", F.trim(normalised))
        .withColumn("line", masked.otherwise(line))
        .withColumns({"shape": F.xxhash64(line), "tokens": F.split(line, " ")})
        .withColumn("length", F.size(tokens))
        .withColumn(
            "leaf", F.xxhash64("length", F.slice(tokens, 1, tree.leading_tokens))
        )
        .drop("line")
    )


def _mine_templates(
    lines: DataFrame, shapes: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return (``shape``, ``template``) for shapes similar to enough other lines in their leaf."""
    # Only a leaf with several shapes and enough documents can have a recurring variable field.
    long_shapes = shapes.filter(F.col("length") > tree.min_constants)
    frequent_leaves = _filter_by_min_support(
        long_shapes, "leaf", F.when(F.count("*") > 1, F.sum("documents")), tree
    )
    candidate_shapes = skew_join(
        long_shapes, prepare_join_side(frequent_leaves), ["leaf"], "left_semi"
    )
    example_lines = LookupTable(
        candidate_shapes.select("place", "documents"), "place"
    ).joined(lines)
    # A field is the hash of (leaf, position, token).
    field_hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64("leaf", position, token)
    )
    fields = materialize_as_parquet(
        _parsed(example_lines, tree)
        .select("shape", "length", "documents", field_hashes.alias("fields"))
        .dropDuplicates(["shape"])
    ).select("shape", "length", "documents", F.explode("fields").alias("field"))
    frequent_fields = prepare_join_side(
        _filter_by_min_support(fields, "field", F.sum("documents"), tree)
    )
    ranked = F.sort_array(F.collect_list(F.struct("support", "field")), asc=False)
    fields_by_shape = skew_join(fields, frequent_fields, ["field"]).groupBy(
        "shape", "length"
    )
    # The baseline is the lowest support among required fields. Variables have at most half of it.
    num_required = F.ceil(F.round(F.col("length") * tree.min_similarity, 6))
    num_required = F.greatest(num_required, F.lit(tree.min_constants)).cast("int")
    baseline_support = F.element_at("ranked", num_required)["support"]
    constants = F.filter(
        "ranked", lambda field: 2 * field["support"] > baseline_support
    )
    return prepare_join_side(
        fields_by_shape.agg(ranked.alias("ranked"))
        .filter(F.size("ranked") >= num_required)
        .select("shape", F.xxhash64(constants["field"]).alias("template"))
    )


def _filter_by_min_support(
    df: DataFrame, key: str, support: Column, tree: TemplateTree
) -> DataFrame:
    support_counts = df.groupBy(key).agg(support.alias("support"))
    return support_counts.filter(F.col("support") >= tree.min_documents)


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _remove_lines(text: Column, dropped_line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
        )
        return F.array_join(F.transform(line_nos, lambda line_no: lines[line_no]), "\n")

    # Bind the split to a lambda argument so it is evaluated once, not once per remaining line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
