"""Remove lines that duplicate an earlier line, exactly or within a word-level edit distance.

This is a deletion-neighbourhood join (Bocek et al., "Fast Similarity Search in Large Dictionaries",
2007) in which each variant marks its deleted positions with gaps. A line also inserts a gap where a
longer line would have a word deleted. Two lines are within the edit distance if and only if they
share a variant, so each line is compared only with the earliest line for each of its variants.

Near-duplicate lines always share one of a few long segments, so segments serve as blocking keys:
variants are generated only around segments that also occur in another line, with no loss of recall.
Lines too short to segment, and lines at most `max_edits` words longer, generate all their variants.
Only built-in expressions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    bit_xor,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from syllabase.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    select_key_and_text,
    evaluate_once,
    pack_rows,
    filter_duplicate_keys,
    unpack_rows,
    deduplicate_by_key,
)
from syllabase.operators.joins import lookup_join
from syllabase.scratch import materialize, stored_result

# Segment lengths are a multiple of this many words; a line needs `max_edits + 1` segments.
# This affects only performance, never the result.
SEGMENT_WORDS = 4

_WHITESPACE_CHARS = " \t\v\f\r"
# Lines never contain a newline, so these sentinels cannot collide with real words.
_GAP, _SEGMENT = "\n", "\n\n"


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 5) -> DataFrame:
    """Remove lines of `text` that are within `max_edits` of an earlier line, and add `n_removed`.

    Lines are ordered by document, then by position; the earlier line may itself be removed. Leading
    and trailing whitespace is ignored in comparisons. An edit inserts, deletes or replaces one word,
    where words are delimited by single spaces. Blank lines are always kept. A line of n words has
    about n ** max_edits variants.

    Lines with fewer than `min_words` words must match exactly, because their near matches are mostly
    false positives: any two one-word lines are one edit apart. Set it to 1 to fuzzy-match all lines.

    A text becomes empty if all its lines are removed, and a null text stays null. Rows with the same
    id and text are deduplicated.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative.")
    rows = join_results(
        deduplicate_by_key(pack_rows(docs)),
        _find_lines_to_remove(docs, max_edits, min_words),
    )
    text = col("doc.text").cast("string")
    removed = col("removed")

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed)
        return concat_ws("\n", transform(line_numbers, lambda number: lines[number]))

    return unpack_rows(
        rows,
        text=when(removed.isNull(), text).otherwise(
            evaluate_once(split(text, "\n"), concat_remaining_lines)
        ),
        n_removed=coalesce(array_size(removed), lit(0)).cast("long"),
    )


@stored_result
def _find_lines_to_remove(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    line = col("line")
    texts = select_key_and_text(docs)
    lines = texts.select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("line", _trim_line(line)).filter(line != "")
    n_spaces = octet_length(line) - octet_length(F.replace(line, lit(" "), lit("")))
    lines = materialize(
        lines.withColumn("n_words", n_spaces + 1).select(
            struct(*KEY_COLUMNS, "number").alias("place"),
            xxhash64(line).alias("high"),
            xxhash64(lit(1), line).alias("low"),
            "n_words",
            _hash_segments(line, col("n_words"), max_edits).alias("segments"),
        )
    )
    hash_columns = ["high", "low"]
    line_counts = lines.groupBy(hash_columns).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    lines = lookup_join(
        lines, materialize(line_counts.filter("n > 1").drop("n")), hash_columns
    )
    is_duplicate = coalesce(col("place") > col("first"), lit(False))
    lines = materialize(
        lines.select("place", "n_words", "segments", is_duplicate.alias("is_copy"))
    )
    duplicates = lines.filter("is_copy").select("place")
    if max_edits:
        eligible_lines = lines.filter(~col("is_copy") & (col("n_words") >= min_words))
        candidates = _find_candidate_lines(eligible_lines, docs, max_edits)
        duplicates = duplicates.union(_find_near_duplicate_lines(candidates, max_edits))
    return (
        duplicates.select("place.*")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set("number").alias("removed"))
    )


def _hash_segments(line: Column, n_words: Column, max_edits: int) -> Column:
    """Return segment hashes and positions; two lines within `max_edits` share at least one hash.

    The shorter line is split into `max_edits + 1` segments, so one is unedited. The first and last
    segments are anchored to the ends of the other line; the rest shift by at most `max_edits` words.
    """

    def build_segment(
        index: int, start: Column, length: Column, words: Column
    ) -> Column:
        segment_hash = xxhash64(lit(index), words).alias("segment")
        return struct(segment_hash, start.alias("start"), length.alias("length"))

    def build_segments_of_length(length: Column) -> Column:
        segments = [
            build_segment(0, lit(0), length, _take_words(line, length)),
            build_segment(
                max_edits, n_words - length, length, _take_words(line, -length)
            ),
        ]
        for index in range(1, max_edits):
            for shift in range(-max_edits, max_edits + 1):
                start = least(
                    greatest(index * length + shift, lit(0)), n_words - length
                )
                words = _take_words(_take_words(line, start + length), -length)
                segments.append(build_segment(index, start, length, words))
        return array(segments)

    min_line_words = _min_words_to_segment(max_edits)
    lengths = [
        (n / min_line_words).cast("int") * SEGMENT_WORDS
        for n in (n_words, n_words - max_edits)
    ]
    valid_lengths = F.filter(
        array_distinct(array(lengths)), lambda n: (n > 0) & lit(max_edits > 0)
    )
    return flatten(transform(valid_lengths, build_segments_of_length))


def _min_words_to_segment(max_edits: int) -> int:
    """Return the minimum number of words a line needs to be split into segments."""
    return SEGMENT_WORDS * (max_edits + 1)


def _find_candidate_lines(
    lines: DataFrame, docs: DataFrame, max_edits: int
) -> DataFrame:
    """Return a unique `row` id and the line's text for each segment a line shares with another.

    Lines too short to segment, and those at most `max_edits` words longer, share an empty segment.
    """
    segments = lines.select("place.*", "n_words", inline("segments"))
    max_short_words = lit(_min_words_to_segment(max_edits) - 1 + max_edits)
    zero = lit(0)
    short_lines = lines.filter(col("n_words") <= max_short_words).select(
        "place.*", "n_words"
    )
    short_lines = short_lines.withColumns(
        {"segment": zero, "start": zero, "length": zero, "longest": max_short_words}
    )
    shared_segments = filter_duplicate_keys(
        segments, "segment", longest=F.max("n_words")
    ).unionByName(short_lines)
    has_longer = (col("longest") > col("n_words")).alias("has_longer")
    doc_segments = collect_set(
        struct("number", "segment", "start", "length", has_longer)
    )
    texts = deduplicate_by_key(pack_rows(docs.select("doc_id", "text")))
    rows = texts.join(
        shared_segments.groupBy(*KEY_COLUMNS).agg(doc_segments.alias("wanted")),
        list(KEY_COLUMNS),
    )
    rows = rows.select(*KEY_COLUMNS, "wanted", split("doc.text", "\n").alias("lines"))
    rows = rows.select(*KEY_COLUMNS, "lines", inline("wanted")).withColumns(
        {
            "row": monotonically_increasing_id(),
            "place": struct(*KEY_COLUMNS, "number"),
            "line": _trim_line(col("lines")[col("number")]),
        }
    )
    return materialize(rows.drop(*KEY_COLUMNS, "number", "lines"))


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of lines that share a variant with an earlier line within `max_edits`."""
    shared_variants = filter_duplicate_keys(
        materialize(_generate_variant_keys(candidates, max_edits)), "key"
    )
    shared_variants = materialize(
        shared_variants.join(candidates.select("row", "place"), "row")
    )
    earliest = shared_variants.groupBy("key").agg(
        F.min(struct("place", "row")).alias("earliest")
    )
    pairs = lookup_join(shared_variants, earliest, "key", "inner").filter(
        "earliest.place < place"
    )
    pairs = pairs.select("row", col("earliest.row").alias("other")).distinct()
    other_lines = candidates.select(
        col("row").alias("other"), col("line").alias("other_line")
    )
    pairs = lookup_join(pairs, other_lines, "other", "inner").join(candidates, "row")
    is_near_duplicate = _is_within_edit_distance(
        split("line", " "), split("other_line", " "), max_edits
    )
    return pairs.filter(is_near_duplicate).select("place")


def _generate_variant_keys(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return a `key` for each placement of `max_edits` gaps in a `row`'s line outside its segment.

    All gaps but the last are enumerated explicitly. A key is the XOR of the words before the last
    gap, hashed with their offsets from the left, and the words after it, hashed with their offsets
    from the right. One cumulative XOR thus gives the keys for all last-gap positions in linear time.
    """
    words = col("words")
    word = col("word")
    position = col("at")
    start = col("start")

    def mask_segment(all_words: Column) -> Column:
        suffix = F.slice(all_words, start + col("length") + 1, size(all_words))
        # Prepend a sentinel so that a gap at the start of the line has a token to follow.
        return concat(
            lit([_SEGMENT]), F.slice(all_words, 1, start), lit([_SEGMENT]), suffix
        )

    def build_gap_variants(token: Column, index: Column) -> Column:
        suffix = concat(lit([_GAP]), F.slice(words, index + 2, size(words)))
        prefix_lengths = sequence(index + (token == _SEGMENT).cast("int"), index + 1)
        return transform(
            prefix_lengths, lambda length: concat(F.slice(words, 1, length), suffix)
        )

    passthrough_columns = ["row", "segment", "has_longer", "form"]
    rows = candidates.repartition("row").withColumns(
        {"words": evaluate_once(split("line", " "), mask_segment), "form": lit(0)}
    )
    for _ in range(max_edits - 1):
        variants = posexplode(flatten(transform(words, build_gap_variants))).alias(
            "at", "words"
        )
        rows = rows.select(*passthrough_columns, variants).withColumn(
            "form", xxhash64("form", "at")
        )
    rows = rows.withColumn("size", size(words))
    rows = rows.select(
        *passthrough_columns, "size", posexplode_outer(words).alias("at", "word")
    )
    rows = rows.withColumns(
        {
            "left": xxhash64("segment", word, position),
            "right": xxhash64("segment", word, position - col("size")),
            "is_word": word != _SEGMENT,
        }
    )
    variant_window = Window.partitionBy("row", "form").orderBy("at")
    cumulative_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_xor = bit_xor(col("left").bitwiseXOR(col("right"))).over(cumulative_window)
    rows = rows.withColumn(
        "gap_after", bit_xor("right").over(full_window).bitwiseXOR(prefix_xor)
    )
    keys = array(
        when(col("is_word"), col("gap_after").bitwiseXOR(col("left"))),
        # A single gap inserted between two words can only match a deletion in a longer line.
        when(col("has_longer") | lit(max_edits > 1), col("gap_after")),
    )
    return rows.select("row", explode(keys).alias("key")).filter(isnotnull("key"))


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check the arrays' edit distance: skip their common prefix, then recurse on each edit type."""
    if not max_edits:
        return left == right

    def compare(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        max_length = size(a) + size(b)

        def matches_after_edit(position: Column) -> Column:
            replace, delete, insert = [
                _is_within_edit_distance(
                    F.slice(a, position + i, max_length),
                    F.slice(b, position + j, max_length),
                    max_edits - 1,
                )
                for i, j in ((1, 1), (1, 0), (0, 1))
            ]
            return when(position == 0, True).otherwise(replace | delete | insert)

        first_mismatch = array_position(
            zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False
        )
        return evaluate_once(first_mismatch.cast("int"), matches_after_edit)

    return evaluate_once(array(left, right), compare)


def _trim_line(line: Column) -> Column:
    # Trimming scans the whole line, so apply it only to the few lines that need it.
    needs_trim = greatest(
        *[line.startswith(char) | line.endswith(char) for char in _WHITESPACE_CHARS]
    )
    return when(needs_trim, btrim(line, lit(_WHITESPACE_CHARS))).otherwise(line)


def _take_words(line: Column, count: Column) -> Column:
    """Return the first `count` words, or the last `-count` words if `count` is negative."""
    return call_function("substring_index", line, lit(" "), count)
