"""Finding benchmark questions in a corpus, even with other numbers, names and units in them.

Texts become templates: numbers, names and units give way to typed placeholders, and case and
punctuation are dropped. Documents and benchmark items are joined on hashed template windows. Where
windows line up, the values in their slots must correspond one to one, as they do when a question
is asked again with new parameters. An item too short for a window is looked for word for word.
Only built-in expressions are used.

The corpus is not shuffled. A benchmark that is too large to broadcast sends a Bloom filter of its
windows instead, which stops nearly all other windows where they are read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from syllabase.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    count_covered_positions,
    select_key_and_text,
    pack_rows,
    text_or_empty,
    unpack_rows,
    window_starts,
)
from syllabase.operators.joins import lookup_join
from syllabase.scratch import materialize, stored_result

# Units of length, mass, volume, time, speed, money and share, and their symbols.
UNITS = """
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet ft yard
    mile mg g kg gram kilogram ton tonne ounce oz pound lb ml liter litre gallon pint cup second
    minute hour day week month year mph kph dollar euro cent yen rupee ruble percent degree
    % $ € £ ¥ ₹ ₽
""".split()
# Numbers that questions spell out. "One" is left out because it is mostly a pronoun.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million
""".split()

# The benchmark's windows are sent to every task up to this size, and shuffled beyond it.
BROADCAST_BYTES = 32 << 20
# The Bloom filter has at most this many rows of 64 bits, a power of two. With five million
# benchmark windows it lets about 1% of the other windows through to the exact join.
FILTER_CELLS = 1 << 20

# A name is up to three capitalised words; a word that merely opens a sentence passes for one.
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_NUMERIC_PATTERN = r"\p{Nd}++(?:[.,]\p{Nd}++){0,8}|[%\p{Sc}]"
_TOKEN_PATTERN = (
    r"\p{Ll}[\p{L}\p{M}]*+"
    rf"|{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{0,2}}"
    rf"|[\p{{L}}\p{{M}}]++|{_NUMERIC_PATTERN}"
)
# Single words, and single letters of scripts without spaces. Unlike names and runs of such letters,
# they do not merge with the text around a copy. A to Z come first to spare the lookup of a script.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_PLAIN_TOKEN_PATTERN = rf"(?:[A-Z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]])++|[\p{{L}}\p{{M}}]|{_NUMERIC_PATTERN}"
# A template is an array of word hashes and these placeholders.
_NUMBER, _NAME, _UNIT = 1, 2, 3

_ITEM_COLUMNS = ("item_id", "reading", "item_tokens")


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add whether each document is `contaminated`, and its `leaks` as `find_leaks` gives them."""
    leak = struct("item_id", "matched_tokens", "reparameterised")
    found = find_leaks(docs, benchmark, **options).groupBy(*KEY_COLUMNS)
    rows = join_results(
        pack_rows(docs), found.agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    return unpack_rows(
        rows, contaminated=isnotnull("leaks"), leaks=coalesce("leaks", array())
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows in which `find_leaks` finds nothing, unchanged."""
    return unpack_rows(
        lookup_join(
            pack_rows(docs),
            find_leaks(docs, benchmark, **options),
            KEY_COLUMNS,
            "left_anti",
        )
    )


@stored_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.5,
    min_consistency: float = 0.8,
) -> DataFrame:
    """One row per document key and `item_id` of `benchmark` whose `text` the document contains.

    Matching windows of `window` tokens must cover `min_tokens` of the item, or all of a shorter
    one; `matched_tokens` says how many they do. Unless verbatim windows do that alone, they must
    also cover `min_share` of the item. `reparameterised` marks a leak with changed values.

    Changed windows count only in a passage with a consistency of `min_consistency`: the lesser
    number of distinct slot values on either side, over the distinct pairs of them. A window that
    is mostly slots has no template and must be verbatim.

    An item shorter than a window, even of one word, leaks wherever it stands whole and verbatim,
    case and punctuation aside. Each of its words, or letters in unspaced scripts, is then a token.

    Null texts and those without tokens match nothing. Repeated items count once, and a null
    `item_id` is an id like any other.
    """
    # An item is also read in capitals, where nothing is a name, to match copies in a single case.
    readings = explode(array(text_or_empty(), F.upper(text_or_empty()))).alias("text")
    items = benchmark.select("item_id", readings).distinct()
    index = materialize(
        _build_windows(
            items.withColumn("reading", xxhash64("text")), window
        ).withColumnsRenamed(
            {"start": "item_start", "values": "item_values", "n_tokens": "item_tokens"}
        )
    )
    windows = _build_windows(select_key_and_text(docs), window).drop(
        "template", "n_tokens"
    )
    hits = _join_with_index(windows, index, window)

    def folded_pair(in_item: Column, in_doc: Column) -> Column:
        return struct(F.upper(in_item).alias("item"), F.upper(in_doc).alias("doc"))

    pairs, start = col("pairs"), col("item_start")
    hits = hits.withColumn("pairs", zip_with("item_values", "values", folded_pair))
    slots = F.filter(pairs, lambda _, at: _is_placeholder(col("template")[at]))
    is_verbatim = forall(pairs, lambda pair: pair["item"] == pair["doc"])
    passages = hits.groupBy(*KEY_COLUMNS, *_ITEM_COLUMNS, col("start") - start).agg(
        collect_set(start).alias("starts"),
        collect_set(when(is_verbatim, start)).alias("verbatim"),
        array_distinct(flatten(collect_set(slots))).alias("slots"),
    )

    def covered(starts: Column) -> Column:
        return count_covered_positions(sort_array(flatten(collect_set(starts))), window)

    values = least(*[size(array_distinct(f"slots.{side}")) for side in ("item", "doc")])
    counted = when(values >= min_consistency * size("slots"), col("starts"))
    matches = passages.groupBy(*KEY_COLUMNS, *_ITEM_COLUMNS).agg(
        covered(counted.otherwise(col("verbatim"))).alias("matched"),
        covered(col("verbatim")).alias("copied"),
    )
    short = items.filter(
        regexp_count("text", lit(_TOKEN_PATTERN)).between(1, window - 1)
    )
    if not short.isEmpty():
        matches = matches.unionByName(
            _find_verbatim_matches(select_key_and_text(docs), short, window)
        )
    needed = least("item_tokens", lit(min_tokens))
    is_variant = col("matched") >= greatest(needed, min_share * col("item_tokens"))
    leaks = matches.filter((col("copied") >= needed) | is_variant)
    return leaks.groupBy(*KEY_COLUMNS, "item_id").agg(
        F.max("matched").alias("matched_tokens"),
        (F.max("copied") < F.max("matched")).alias("reparameterised"),
    )


def _build_windows(texts: DataFrame, length: int) -> DataFrame:
    """In place of `text`, each window's `start`, `template`, its `hash` and its actual `values`."""
    start = col("start")
    rows = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    rows = rows.withColumn("codes", transform("tokens", _canonicalise_token))
    rows = rows.withColumn("start", explode(window_starts(col("codes"), length)))
    codes = [get("codes", start + (offset - 1)) for offset in range(length)]
    values = F.slice("tokens", start, length)
    has_template = (
        sum(_is_placeholder(code).cast("int") for code in codes) <= length * 2 // 3
    )
    verbatim = xxhash64(F.upper(concat_ws(" ", values)))
    return rows.select(
        *texts.drop("text").columns,
        when(has_template, xxhash64(*codes)).otherwise(verbatim).alias("hash"),
        "start",
        size("codes").alias("n_tokens"),
        F.slice("codes", start, length).alias("template"),
        values.alias("values"),
    )


def _find_verbatim_matches(
    texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """The items that each text holds word for word, with all their tokens `matched` and `copied`.

    An item is one window of its own length or, with more than `window` plain tokens, several that
    must all line up. So the texts are probed at no more than `window` lengths.
    """
    tokens = col("tokens")
    length = col("length")
    item_tokens = col("item_tokens")
    plain = regexp_extract_all(F.upper("text"), lit(_PLAIN_TOKEN_PATTERN), 0).alias(
        "tokens"
    )

    def plain_windows(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("start", explode(window_starts(tokens, length)))
        rows = rows.withColumn("values", F.slice(tokens, col("start"), length))
        return rows.withColumn("hash", xxhash64("values")).drop("tokens")

    items = items.select("item_id", plain).distinct()
    items = items.withColumns(
        {"reading": xxhash64(tokens), "item_tokens": size(tokens)}
    )
    index = plain_windows(items.withColumn("length", least(item_tokens, lit(window))))
    index = materialize(
        index.withColumnsRenamed({"start": "item_start", "values": "item_values"})
    )
    lengths = index.agg(collect_set(length)).first()[0]
    texts = texts.select(*KEY_COLUMNS, plain).withColumn(
        "length", explode(lit(lengths))
    )
    hits = _join_with_index(plain_windows(texts).drop("length"), index, window)
    verbatim = when(col("values") == col("item_values"), col("item_start"))
    passages = hits.groupBy(
        *KEY_COLUMNS, *_ITEM_COLUMNS, length, col("start") - col("item_start")
    ).agg(size(collect_set(verbatim)).alias("n_windows"))
    copies = passages.filter(col("n_windows") == item_tokens - length + 1)
    return copies.select(
        *KEY_COLUMNS,
        *_ITEM_COLUMNS,
        item_tokens.alias("matched"),
        item_tokens.alias("copied"),
    )


def _join_with_index(windows: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The windows joined with the rows of the index that have their `hash`."""
    row_bytes = octet_length(concat_ws("", "item_values")) + 24 * window + 128
    if (index.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return windows.join(broadcast(index), "hash")
    return _apply_bloom_filter(windows, index).join(index, "hash")


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """All windows whose `hash` is in the index, and few others. A hash sets four bits of a cell."""
    cell = col("hash").bitwiseAND(FILTER_CELLS - 1)
    mask = expr(
        " | ".join(f"(1L << int((hash >> {at}) & 63))" for at in (40, 46, 52, 58))
    )
    cells = index.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    passes = (cell == col("cell")) & (col("bits").bitwiseAND(mask) == mask)
    return windows.join(broadcast(cells), passes).select(windows.columns)


def _canonicalise_token(token: Column) -> Column:
    units = [f"{unit}{plural}".upper() for unit in UNITS for plural in ("", "s")]
    upper = F.upper(token)
    numbers = [number.upper() for number in NUMBER_WORDS]
    slot = when(upper.isin(units), _UNIT).otherwise(_NUMBER)
    word = when(upper.isin(units + numbers), slot).otherwise(xxhash64(upper))
    # Most tokens start with a small Latin letter, which a comparison tells faster than a pattern.
    return (
        when(token.between("a", "{") | token.between("ß", "ÿ"), word)
        .when(token.rlike(r"^\p{Lu}\p{Ll}"), _NAME)
        .when(token.rlike(r"^\p{Nd}"), _NUMBER)
        .otherwise(word)
    )


def _is_placeholder(code: Column) -> Column:
    return code.between(_NUMBER, _UNIT)
