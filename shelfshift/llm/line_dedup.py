"""Line deduplication with a log-template tree.

Boilerplate often differs from page to page in a date, a name or a counter, so exact matching is too
strict. As in log parsing, each line is routed through a fixed-depth tree: first by its token count,
then by each of its leading tokens. Lines in the same leaf are aligned token by token, and the fields
that vary become wildcards. Lines whose template recurs across documents are dropped.

The tree is never built explicitly. A leaf is a grouping key, and its fields are generalised from counts, so
a leaf of any size is distributed across the cluster and the result does not depend on line order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfshift.llm.corpus import select_id_and_text, deduplicate_by_id
from shelfshift.llm.words import WORD_PATTERN, word_count
from shelfshift.operators.joins import skew_join
from shelfshift.scratch import materialize

WILDCARD = "<*>"
# Matches tokens that are likely to vary: those containing a digit, an email address or a URL.
_VARIABLE_TOKEN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*"


@dataclass(frozen=True)
class TemplateTreeOptions:
    """Options for parsing lines into templates.

    Lines share a leaf if they have the same token count and the same first ``leading_tokens`` tokens. At least
    ``constant_percent`` of a template's fields are common to its lines, and a template is recurring if it
    appears in at least ``min_docs`` documents.
    """

    leading_tokens: int = 3
    constant_percent: int = 70
    min_docs: int = 5

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 0
            or self.min_docs < 2
            or not 0 < self.constant_percent <= 100
        ):
            raise ValueError(
                "need leading_tokens >= 0, min_docs >= 2 and constant_percent from 1 to 100"
            )


def find_recurring_lines(
    docs: DataFrame, options: TemplateTreeOptions = TemplateTreeOptions()
) -> DataFrame:
    """Find every line with a recurring template. Document ids must be unique.

    Returns ``doc_id``, ``line_no`` (zero-based), ``template``, the number of documents that contain the
    template as ``n_docs``, and the smallest of their ids as ``first_doc_id``.
    """
    lines = materialize(
        _find_candidate_lines(docs, options), "lines", free_shuffles=True
    )
    shapes = lines.groupBy("leaf", "shape_id", "shape").agg(
        F.count("*").alias("n_lines")
    )
    templates = materialize(
        _extract_templates(shapes, options), "templates", free_shuffles=True
    )
    parsed = skew_join(
        lines.select("doc_id", "line_no", "shape_id"), templates, ["shape_id"]
    )
    template_stats = parsed.groupBy("template_id").agg(
        F.count_distinct("doc_id").alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
    )
    recurring = skew_join(
        parsed,
        template_stats.filter(F.col("n_docs") >= options.min_docs),
        ["template_id"],
    )
    return recurring.select("doc_id", "line_no", "template", "n_docs", "first_doc_id")


def drop_template_lines(
    docs: DataFrame,
    options: TemplateTreeOptions = TemplateTreeOptions(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove the lines found by ``find_recurring_lines``, and add the counts ``n_lines`` and ``n_dropped``.

    With ``keep_first``, a template's first document keeps its lines, so that one copy of a duplicated text
    is retained. Blank lines are always kept. Null text stays null and has no lines.

    Rows are deduplicated with ``deduplicate_by_id``. All other columns pass through, except that the two counts
    overwrite existing columns of the same name. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    lines_to_drop = find_recurring_lines(docs, options)
    if keep_first:
        lines_to_drop = lines_to_drop.filter("doc_id <> first_doc_id")
    lines_to_drop = lines_to_drop.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("dropped")
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        lines_to_drop, "doc_id", "left"
    )
    lines_expr = r"split(row.text, '\n')"
    # Zipping two maps takes linear time, unlike looking up each line number in an array.
    line_maps_expr = f"map_from_arrays(sequence(0, size({lines_expr}) - 1), {lines_expr}), map_from_arrays(dropped, dropped)"
    kept_lines_expr = f"map_values(map_zip_with({line_maps_expr}, (line_no, line, mark) -> if(mark IS NULL, line, NULL)))"
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.expr(
            rf"if(dropped IS NULL, row.text, array_join({kept_lines_expr}, '\n'))"
        ),
        "n_lines": F.expr(f"bigint(coalesce(array_size({lines_expr}), 0))"),
        "n_dropped": F.expr("bigint(coalesce(array_size(dropped), 0))"),
    }
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _mask_variable_tokens(line: Column) -> Column:
    """Replace variable tokens with a wildcard and join all tokens with single spaces."""
    return F.array_join(
        F.regexp_extract_all(
            F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD), F.lit(WORD_PATTERN), 0
        ),
        " ",
    )


def _find_candidate_lines(docs: DataFrame, options: TemplateTreeOptions) -> DataFrame:
    """Return lines whose leaf is large enough to contain a recurring template, with the masked line as ``shape``."""
    line = F.col("line")
    lines = select_id_and_text(docs).select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    prefix = F.regexp_extract(line, rf"^(?:\s*+\S++){{0,{options.leading_tokens}}}", 0)
    lines = lines.filter(line.rlike(WORD_PATTERN)).withColumn(
        "leaf", F.xxhash64(word_count(line), _mask_variable_tokens(prefix))
    )
    is_shared = (F.count("*") >= options.min_docs) & (F.min("doc_id") < F.max("doc_id"))
    leaves = lines.groupBy("leaf").agg(is_shared.alias("is_shared")).filter("is_shared")
    candidates = skew_join(lines, leaves, ["leaf"], "left_semi").withColumn(
        "shape", _mask_variable_tokens(line)
    )
    return candidates.select(
        "doc_id", "line_no", "leaf", "shape", _digest("shape").alias("shape_id")
    )


def _extract_templates(shapes: DataFrame, options: TemplateTreeOptions) -> DataFrame:
    """Derive a ``template`` for each shape with enough support in its leaf.

    A field's support is the number of lines in the leaf with that token at that position. The top
    ``constant_percent`` of a line's fields by support are constant, as is any field with over half the minimum
    support among those. The remaining fields become wildcards, however frequent their values are.
    """
    fields = shapes.select(
        "leaf",
        "shape_id",
        "n_lines",
        F.posexplode(F.split("shape", " ")).alias("place", "token"),
    )
    fields = fields.select(
        "shape_id",
        "n_lines",
        "place",
        F.xxhash64("leaf", "place", "token").alias("field"),
    )
    field_counts = (
        fields.groupBy("field")
        .agg(F.sum("n_lines").alias("support"))
        .filter("support > 1")
    )
    with_support = skew_join(
        fields.drop("n_lines"), field_counts, ["field"], "left"
    ).fillna(1, "support")
    support_by_position = F.sort_array(F.collect_list(F.struct("place", "support")))[
        "support"
    ]
    profiles = (
        with_support.groupBy("shape_id")
        .agg(support_by_position.alias("supports"))
        .join(shapes, "shape_id")
    )

    n_constant = F.ceil(
        F.size("supports") * F.lit(options.constant_percent).cast("long") / 100
    ).cast("int")
    min_support = F.element_at(F.sort_array("supports", asc=False), n_constant)
    is_constant = F.zip_with(
        "supports",
        F.array_repeat(min_support, F.size("supports")),
        lambda support, cutoff: 2 * support > cutoff,
    )
    tokens = F.zip_with(
        F.split("shape", " "),
        is_constant,
        lambda token, keep: F.when(keep, token).otherwise(WILDCARD),
    )
    templates = profiles.filter(min_support >= options.min_docs).select(
        "shape_id", F.array_join(tokens, " ").alias("template")
    )
    return templates.withColumn("template_id", _digest("template"))


def _digest(column: str) -> Column:
    return F.unhex(F.md5(column))
