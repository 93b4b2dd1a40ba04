"""Line-level deduplication of boilerplate shared by many documents, such as navigation, disclaimers and signatures.

Texts are exploded into 128-bit hashes of their normalised lines, and distinct documents are counted per hash. The
positions of common lines are joined back to their documents, which are rebuilt from the remaining lines. Line text is
never shuffled, counts are partially aggregated before each shuffle, and skewed hashes are split across tasks in the
join. No Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    inline,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from termwatch.functions.columns import ColumnOrName, alias_columns
from termwatch.llm.execution import (
    document_key,
    join_packed_rows,
    operator_scope,
    unpack_rows,
)
from termwatch.operators.joins import lookup_join
from termwatch.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40, keep_once: bool = True
) -> DataFrame:
    """Remove common lines from `text`, adding `n_lines` (the original line count) and `dropped_lines` (positions).

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of
    at least `min_chars` code points is common if it appears in at least `min_documents` distinct documents. With
    `keep_once`, the document with the largest `doc_id` among them keeps all its occurrences of the line.

    A null text stays null and, like an empty text, counts as one empty line. Long texts are not truncated. Rows with
    the same id and text count as one document and are all returned. Null ids sort lowest, and all rows tied for the
    largest id keep the line. The added columns overwrite any of the same name, and empty input produces empty output.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")
    with operator_scope(docs.sparkSession) as persist:
        occurrences_df = materialize(_line_occurrences(docs, min_chars))
        agg_exprs = alias_columns(
            documents=count_distinct("key"), keeper_id=F.max("doc_id")
        )
        common_lines_df = materialize(
            occurrences_df.groupBy("line_hash")
            .agg(*agg_exprs)
            .filter(col("documents") >= min_documents)
        )
        duplicates_df = lookup_join(
            occurrences_df, common_lines_df, "line_hash", "inner"
        )
        if keep_once:
            duplicates_df = duplicates_df.filter("NOT doc_id <=> keeper_id")
        dropped_positions_df = persist(
            duplicates_df.groupBy("key").agg(
                sort_array(collect_set("position")).alias("dropped")
            )
        )

    joined_df = join_packed_rows(docs, document_key(), dropped_positions_df).withColumn(
        "lines", _split_lines("row.text")
    )
    is_unchanged = isnull("dropped") | isnull("row.text")
    text = when(is_unchanged, col("row.text")).otherwise(
        _join_remaining_lines(col("lines"), col("dropped"))
    )
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    return unpack_rows(
        joined_df, text=text, n_lines=size("lines"), dropped_lines=dropped_positions
    )


def list_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Return each normalised `line` that `drop_common_lines` considers common, for review before removal.

    Each row has the number of `documents` containing the line, its total `occurrences` (including duplicate rows) and
    the `keeper_id`. Nulls and duplicates are handled as in `drop_common_lines`, other columns are ignored, and empty
    input produces empty output. Lines are counted by hash, and each line's text is then read from a single document.
    """
    agg_exprs = alias_columns(
        documents=count_distinct("key"),
        occurrences=count("*"),
        keeper_id=F.max("doc_id"),
    )
    with operator_scope(docs.sparkSession) as persist:
        grouped_by_hash = _line_occurrences(docs, min_chars).groupBy("line_hash")
        line_stats_df = grouped_by_hash.agg(
            F.min(struct("key", "position")).alias("example"),
            struct(*agg_exprs).alias("figures"),
        )
        common_lines_df = line_stats_df.filter(
            col("figures.documents") >= min_documents
        ).select("example.*", "figures")
        examples_df = persist(
            common_lines_df.groupBy("key").agg(
                collect_list(struct("position", "figures")).alias("wanted")
            )
        )

    joined_df = join_packed_rows(
        docs.select("doc_id", "text"), document_key(), examples_df, "inner"
    )
    entries_with_text = transform(
        "wanted",
        lambda entry: entry.withField(
            "line", normalise_line(col("lines")[entry.position])
        ),
    )
    return (
        joined_df.withColumn("lines", _split_lines("row.text"))
        .select(inline(entries_with_text))
        .select("line", "figures.*")
        .distinct()
    )


def normalise_line(line: Column) -> Column:
    """Normalise a line for comparison by trimming ASCII whitespace and lowercasing ASCII letters."""
    stripped = btrim(line, lit(whitespace))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def _split_lines(text: ColumnOrName) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document `key`, `doc_id`, `position` and `line_hash` of every line that meets `min_chars`."""
    keyed_df = docs.select(document_key().alias("key"), "doc_id", "text")
    lines_df = keyed_df.select(
        "key", "doc_id", posexplode(_split_lines("text")).alias("position", "line")
    )
    eligible_df = lines_df.filter(length(btrim("line", lit(whitespace))) >= min_chars)
    return eligible_df.withColumn(
        "line_hash", unhex(md5(normalise_line(col("line"))))
    ).drop("line")


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    """Concatenate the lines not in `dropped_positions`. Runs in linear time, unlike a per-line search of that array."""
    remaining_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )
