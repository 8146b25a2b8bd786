"""Deleting runs of lines that repeat earlier ones, found by winnowing. It uses built-in functions only.

A run of consecutive lines is *long* if it has at least ``min_lines`` lines or at least ``min_words`` words.

1. **Winnow** (Schleimer, Wilkerson and Aiken, 2003). From each line starts a window, the shortest long run, and the
   line with the smallest hash in it is selected as a fingerprint. Every long run holds a whole window, so wherever it
   occurs, the same line of it is selected.
2. **Join** the positions at which a fingerprint was selected. Most are alone, and drop out.
3. **Extend** the others to the left and to the right. Positions that agree on an extension match. They are compared
   by grouping, never in pairs, so a passage in a billion documents costs a billion rows.
4. **Delete** all but the earliest of the matches. Those of neighbouring fingerprints overlap and cover the whole run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudlens.frames import aggregate_by
from fraudlens.functions.literals import text_literal
from fraudlens.llm.dataflow import (
    checkpoint_to_scratch,
    flatten_struct,
    with_group_totals,
)
from fraudlens.llm.words import WORD_PATTERN

MIN_LINES = 3
MIN_WORDS = 50

# Positions are ordered by this first. The hash tells apart different texts that carry the same id, or none.
_DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash) AS document"


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Delete from ``text`` each line of a long run that also starts earlier, and count them in ``n_deleted_lines``.

    Earlier means in a document with a smaller ``doc_id`` (null first), or further up in the same one, so the first
    occurrence of every line survives. Lines compare exactly, by 128 bits of hash. Lines without words are skipped in
    matching, and go only if they lie inside a deleted run.

    Every row is returned with its other columns, even if no text is left. Null and empty texts stay as they are, and
    time is linear in the length of long ones. Rows that agree in both id and text are one document, and are edited
    alike. An empty table stays empty.
    """
    if min_lines < 2 or min_words < 1:
        raise ValueError(
            "min_lines must be at least 2, and min_words at least 1, which deletes every repeated line"
        )
    selected = checkpoint_to_scratch(_winnow(docs, min_lines, min_words))
    shared = with_group_totals(
        selected,
        ["fingerprint"],
        "document, nearby[0]",
        "places > 1",
        places="count(*)",
    )
    runs = checkpoint_to_scratch(_expand_to_runs(shared, min_lines, min_words))
    start = "struct(document, first_line)"
    matches = with_group_totals(
        runs,
        ["fingerprint", "run_hash"],
        start,
        "places > 1",
        places="count(*)",
        earliest=f"min({start})",
    )
    repeats = matches.filter(f"{start} > earliest")
    return _apply_deletions(
        docs,
        aggregate_by(
            repeats, ["document"], runs="collect_set(struct(first_line, last_line))"
        ),
    )


def _winnow(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """One row per selected line: its hash, the lines ``nearby``, and its ``place`` among those."""
    reach = min_lines - 1
    words = f"regexp_count(line, {text_literal(WORD_PATTERN)})"
    measured = f"""transform(split(text, '\\n'), (line, number) -> struct(
        xxhash64(line) AS hash,
        struct(number, xxhash64(1, line) AS check, {words} AS words) AS line))"""
    window_size = f"""array_min(filter(
        sequence(1, least({min_lines}, size(lines) - start)),
        n -> n = {min_lines}
            OR aggregate(slice(lines, start + 1, n), 0, (sum, x) -> sum + x.line.words) >= {min_words}))"""
    minimum = f"""array_min(transform(
        slice(lines, start + 1, {window_size}), (x, i) -> struct(x.hash, start + i AS at))).at"""
    minima = f"array_distinct(array_compact(transform(lines, (_, start) -> {minimum})))"
    fingerprints = f"""transform({minima}, at -> struct(
        lines[at].hash AS fingerprint,
        slice(lines, greatest(at - {reach}, 0) + 1, least(at, {reach}) + {min_lines}).line AS nearby,
        least(at, {reach}) AS place))"""
    # The one-element array binds the measured lines to a variable, so that they are computed once per document.
    per_document = f"transform(array(filter({measured}, x -> x.line.words > 0)), lines -> {fingerprints})[0]"
    return (
        docs.select("doc_id", "text")
        .selectExpr(_DOCUMENT_KEY, "text")
        .selectExpr("document", f"inline({per_document})")
    )


def _expand_to_runs(selected: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The long runs of up to ``min_lines`` lines around each selected line. Longer runs are chains of these."""
    starts = selected.selectExpr("*", "explode(sequence(0, place)) AS first")
    ends = starts.selectExpr(
        "*",
        f"explode(sequence(place, least(first + {min_lines}, size(nearby)) - 1)) AS last",
    )
    runs = ends.selectExpr(
        "document", "fingerprint", "slice(nearby, first + 1, last - first + 1) AS run"
    )
    long_runs = runs.filter(
        f"size(run) = {min_lines} OR aggregate(run.words, 0, (sum, n) -> sum + n) >= {min_words}"
    )
    return long_runs.selectExpr(
        "document",
        "fingerprint",
        "xxhash64(run.check) AS run_hash",
        "run[0].number AS first_line",
        "element_at(run, -1).number AS last_line",
    )


def _apply_deletions(docs: DataFrame, deletions: DataFrame) -> DataFrame:
    """The only step in which texts are shuffled. Rows travel as one struct, so that their names cannot clash."""
    rows = docs.selectExpr("struct(*) AS row", _DOCUMENT_KEY).join(
        deletions, "document", "left"
    )
    deleted = "array_distinct(flatten(transform(runs, run -> sequence(run.first_line, run.last_line))))"
    kept = f"lines -> transform(array_except(sequence(0, size(lines) - 1), {deleted}), number -> lines[number])"
    text = f"IF(runs IS NULL, row.text, array_join(transform(array(split(row.text, '\\n')), {kept})[0], '\\n'))"
    count = f"IF(runs IS NULL, 0, size({deleted}))"
    return flatten_struct(rows, "row", text=expr(text), n_deleted_lines=expr(count))
