"""Detect license texts and notices by word-bigram Dice similarity, using Spark built-in functions.

A notice is only a small part of a document, so passages are scored as well as the full text: each
line, and each span with a high density of template bigrams, regardless of line wrapping.

Sets of sizes a and b have a Dice coefficient of at most 2 min(a, b) / (a + b). This upper bound
first prunes passages with too few template bigrams, then templates of incompatible size, so few
set intersections are computed. Templates are embedded in the query plan as a literal, so no
shuffle is needed.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.frames import quoted_col, with_struct_fields
from logweir.llm.license_templates import TEMPLATES

# Maximum consecutive out-of-vocabulary bigrams in a span, e.g. from a name inserted into a license.
_MAX_GAP = 6

_TEMPLATE_TYPE = "array<struct<license: string, bigrams: array<string>>>"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, collapse separators to single spaces and standardize "licence".

    Letters, digits and line breaks are preserved.
    """
    cleaned = F.regexp_replace(
        F.lower(text), r"[^\p{L}\p{N}\n]{2,}|[^\p{L}\p{N}\n ]", " "
    )
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _extract_bigrams(normalized: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, i: F.concat(words[i], F.lit(" "), word)
        )

    single_line = F.replace(normalized, F.lit("\n"), F.lit(" "))
    return _let(F.array_remove(F.split(single_line, " "), ""), to_bigrams)


def _find_candidate_spans(bigrams: Column, positions: Column, max_gap: int) -> Column:
    """Return the slices of `bigrams` covering `positions`, split at gaps longer than `max_gap`."""

    def find_boundaries(step: int) -> Column:
        def is_boundary(pos: Column, i: Column) -> Column:
            return F.coalesce(
                F.abs(F.get(positions, i + step) - pos) > max_gap + 1, F.lit(True)
            )

        return F.filter(positions, is_boundary)

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.slice(bigrams, first + 1, last - first + 1),
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigram set with the same expressions used for documents."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    template = F.col("template")
    bigrams = F.array_distinct(_extract_bigrams(_normalize_text(template[1])))
    df = spark.range(1, numPartitions=1).select(
        F.explode(template_array).alias("template")
    )
    df = df.select(template[0].alias("license"), bigrams.alias("bigrams"))
    return [row.asDict() for row in df.collect()]


def _matches(text: Column, templates: list[dict], min_dice: float) -> Column:
    """Return the `license` and `dice` of the best template for each matching passage."""
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )
    template_array = F.from_json(F.lit(json.dumps(templates)), _TEMPLATE_TYPE)

    def dice(overlap: Column, size: Column, other_size: Column) -> Column:
        return F.try_divide(2 * overlap, size + other_size)

    def get_spans_and_full_text(bigrams: Column) -> Column:
        positions = F.transform(
            bigrams, lambda bigram, i: F.when(bigram.isin(vocabulary), i)
        )

        def find_spans(known_positions: Column) -> Column:
            return F.concat(
                *(
                    _find_candidate_spans(bigrams, known_positions, gap)
                    for gap in (0, _MAX_GAP)
                )
            )

        return F.array_append(_let(F.array_compact(positions), find_spans), bigrams)

    def extract_passages(normalized: Column) -> Column:
        lines = F.transform(
            F.split(normalized, "\n"), lambda line: _extract_bigrams(line)
        )
        return F.concat(
            lines, _let(_extract_bigrams(normalized), get_spans_and_full_text)
        )

    def summarize_passage(bigrams: Column) -> Column:
        known = F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        return F.struct(F.size(bigrams).alias("size"), known.alias("known"))

    def can_match(passage: Column, size: Column) -> Column:
        return (
            dice(F.least(F.size(passage["known"]), size), passage["size"], size)
            >= min_dice
        )

    def find_best_template(passage: Column) -> Column:
        def score_template(template: Column) -> Column:
            overlap = F.size(F.array_intersect(passage["known"], template["bigrams"]))
            score = dice(overlap, passage["size"], F.size(template["bigrams"]))
            return F.struct(
                (-score).alias("rank"), template["license"].alias("license")
            )

        eligible = F.filter(
            template_array,
            lambda template: can_match(passage, F.size(template["bigrams"])),
        )
        return F.array_min(F.transform(eligible, score_template))

    bigram_sets = F.transform(
        _let(_normalize_text(text), extract_passages), lambda x: F.array_distinct(x)
    )
    candidates = F.filter(
        F.transform(bigram_sets, summarize_passage),
        lambda x: can_match(x, F.size(x["known"])),
    )
    best_matches = F.filter(
        F.transform(candidates, find_best_template), lambda x: -x["rank"] >= min_dice
    )
    return F.transform(
        F.array_sort(best_matches),
        lambda match: F.struct(
            match["license"].alias("license"), (-match["rank"]).alias("dice")
        ),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.85,
    text_column: str = "text",
) -> DataFrame:
    """Add all detected licenses as `licenses`, and the best match as `license` and `dice`.

    `templates` holds (license, text) pairs. They are embedded in the query plan, so they should
    total a few megabytes at most. Each license is listed once, by descending score with ties broken
    by name. Texts are never truncated. Null, empty or unmatched text yields an empty list and
    nulls. Duplicate rows are preserved, and existing columns with the same names are overwritten.
    """

    def summarize(matches: Column) -> Column:
        def is_first_occurrence(match: Column, i: Column) -> Column:
            return F.array_position(matches["license"], match["license"]) == i + 1

        fields = (F.get(matches, 0)[name].alias(name) for name in ("license", "dice"))
        return F.struct(
            *fields, F.filter(matches, is_first_occurrence).alias("licenses")
        )

    text = F.coalesce(quoted_col(text_column).cast("string"), F.lit(""))
    matches = _matches(text, _compile_templates(docs.sparkSession, templates), min_dice)
    return with_struct_fields(docs, _let(F.array_distinct(matches), summarize))
