"""Pseudonymise personal data (PII) with keyed surrogates. Only built-in expressions are used.

Every mention of an entity maps to the same surrogate across the corpus, and no two entities share
one. A surrogate preserves the entity's kind, script and gender, and the format of the mention.
Without the secret, it reveals nothing else about the original value.
"""

import hashlib
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    initcap,
    left,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from syllabase.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from syllabase.operators.joins import lookup_join, anti_join
from syllabase.operators.keyed import union_by_name
from syllabase.scratch import materialize, stored_result

# Common given names, female then male, in Latin, Cyrillic and Greek script. Each list is keyed by
# the suffix appended to synthetic names of that gender and script.
GIVEN_NAMES = {
    "ina": """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane
        Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Patricia Sarah Sophie
        Susan""",
    "ert": """Andrew Carlos Charles Daniel David Hans James Javier Jean John José Joseph Juan Klaus
        Louis Lukas Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William""",
    "ина": "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "ий": "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей",
    "ία": "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    "ος": "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης",
}
# Honorifics that precede a family name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
# Particles that may appear between the parts of a name.
PARTICLES = "von van der den de del la le di da du".split()

# Maps each character class to its replacement alphabet; the first matching class is used.
_REPLACEMENT_ALPHABETS = {
    "[0-9]": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρστφ",
    r"\p{IsArabic}": "بتجدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדזחטלסקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙",
    r"[\p{L}\p{N}]": "bcdfghklmnprstvz",
}
# Suffixes of Russian and Greek family names that indicate gender and are therefore preserved.
_GENDERED_SUFFIX_PATTERN = "(?<=..)(?:[оеё]в|ин|ск(?:ий|ая)|ος|ου|ης|ας)$"
_FEMININE_SUFFIX_PATTERN = "(?<=..[оеё]в|..ин)а$"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|\d)"
_EMAIL_PATTERN = r"[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+"
_NUMERIC_PII_PATTERNS = {
    "ip_address": rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": r"\+\d{1,3}(?:[ .-]?\(?\d\)?){7,12}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
}
_STRUCTURED_PII_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}._%+-]){_EMAIL_PATTERN}"
    rf"|(?=[\d+(])(?<![\p{{L}}\p{{N}}]|\d\.)(?:{'|'.join(_NUMERIC_PII_PATTERNS.values())})"
    r"(?![\p{L}\p{N}]|[.-]\d)"
)
_NAME_START_PATTERN = r"(?=\p{Lu})(?<!\p{L})"
_GIVEN_NAME_PATTERN = (
    "(?:" + "|".join(" ".join(GIVEN_NAMES.values()).split()) + r")(?!\p{L})"
)
_NAME_PREFIX_PATTERN = rf"{_NAME_START_PATTERN}(?:{_GIVEN_NAME_PATTERN}|(?:{'|'.join(TITLES)})\.?(?= \p{{Lu}}))"
_SURNAME_PATTERN = r"\p{Lu}(?:\p{Ll}|['’]\p{Lu})\p{L}*+(?:-\p{Lu}\p{L}++)?"
_NAME_PART_PATTERN = rf" (?:\p{{Lu}}\. ?|(?:{'|'.join(PARTICLES)}) ){{0,3}}(?!{_NAME_PREFIX_PATTERN}){_SURNAME_PATTERN}"
_FAMILY_NAME_PATTERN = rf"{_NAME_PREFIX_PATTERN}((?:{_NAME_PART_PATTERN}){{1,2}})"

PII_KINDS = ("email", *_NUMERIC_PII_PATTERNS, "given_name", "family_name")

# Surrogates keep the original length for this many attempts, then grow until there is no collision.
_SAME_LENGTH_ATTEMPTS = 4
_MAX_ATTEMPTS = 64


def replace_personal_data(docs: DataFrame, secret: str | None = None) -> DataFrame:
    """Replace PII in `text` and add `replaced`, the kind of each mention in order of appearance.

    Detects the `PII_KINDS`. Family names are the one or two capitalised words after a given name or
    title, skipping initials and `PARTICLES`; once detected, they are replaced throughout that
    document. Card numbers keep their first digit and Luhn validity, phone numbers their country code
    and email addresses their top-level domain. All other text, including null and empty texts, is
    unchanged. Duplicate rows are rewritten identically.

    The same `secret` maps an entity to the same surrogate in every run, barring collisions. Its
    digest appears in the query plan, so treat event logs as being as sensitive as the secret. If
    omitted, a secret is derived from all entities in the corpus. Documents without a mention are
    not shuffled.
    """
    text = text_or_empty("doc.text")
    has_mention = (
        text.rlike("[0-9@]") & text.rlike(_STRUCTURED_PII_PATTERN)
    ) | text.rlike(_NAME_PREFIX_PATTERN)
    family_name_spans = concat_ws(
        "", regexp_extract_all(text, lit(_FAMILY_NAME_PATTERN))
    )
    family_names = array_distinct(
        regexp_extract_all(family_name_spans, lit(_SURNAME_PATTERN), 0)
    )
    names_pattern = concat_ws(
        "|", sort_array(family_names, asc=False), lit(_GIVEN_NAME_PATTERN)
    )
    pattern = concat(
        lit(f"{_STRUCTURED_PII_PATTERN}|{_NAME_START_PATTERN}(?:"),
        names_pattern,
        lit(r")(?!\p{L})"),
    )
    pii_docs = pack_rows(docs).filter(has_mention).withColumn("pattern", pattern)
    pii_docs = pii_docs.withColumn(
        "mentions", regexp_extract_all(text, col("pattern"), 0)
    )
    pii_docs = materialize(pii_docs)

    rewritten = unpack_rows(
        join_results(pii_docs, _collect_replacements(pii_docs, secret)),
        text=_interleave(split(text, col("pattern")), col("replacements.written")),
        replaced=col("replacements.kind"),
    )
    unchanged = unpack_rows(
        pack_rows(docs).filter(~has_mention), replaced=array().cast("array<string>")
    )
    return rewritten.union(unchanged)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `kind` and `value`.

    A candidate is rejected if it is already assigned or is a real value in the corpus. When several
    entities generate the same candidate, the smallest value gets it and the others retry. Given
    names are not identifying, so one may map to another that occurs in the corpus.
    """
    real_values = entities.filter(col("kind") != "given_name").withColumn(
        "surrogate", col("value")
    )
    pending, assignments = entities, []
    for attempt in range(_MAX_ATTEMPTS):
        seed = _hmac(secret, concat_ws(":", lit(attempt), "kind", "value"))
        seeded = pending.select("kind", "value", seed.alias("seed"))
        candidates = materialize(
            seeded.select(
                "kind", "value", _generate_candidate(attempt).alias("surrogate")
            )
        )
        changed = candidates.filter(col("surrogate") != col("value"))
        available = anti_join(
            changed, union_by_name([real_values, *assignments]), "kind", "surrogate"
        )
        accepted = materialize(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assignments.append(accepted)
        if accepted.count() == candidates.count():
            return union_by_name(assignments)
        pending = anti_join(candidates, accepted, "kind", "value")
    raise RuntimeError(
        "The corpus uses so many values of one kind that none is free to stand in."
    )


@stored_result
def _collect_replacements(marked: DataFrame, secret: str | None) -> DataFrame:
    mention = col("mention")
    kind = col("kind")
    surrogate = col("surrogate")
    patterns = {
        "email": _EMAIL_PATTERN,
        **_NUMERIC_PII_PATTERNS,
        "given_name": _GIVEN_NAME_PATTERN,
    }
    kind_cases = [
        when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in patterns.items()
    ]
    is_formatted_number = kind.isin("card", "national_id", "phone")
    national_number = regexp_replace(mention, _COUNTRY_CODE_PATTERN, "")
    normalized_value = (
        when(kind == "email", lower(mention))
        .when(is_formatted_number, regexp_replace(national_number, r"\D", ""))
        .when(
            kind == "family_name", regexp_replace(mention, _FEMININE_SUFFIX_PATTERN, "")
        )
        .otherwise(mention)
    )
    mentions = marked.select(
        *KEY_COLUMNS, posexplode("mentions").alias("at", "mention")
    )
    mentions = mentions.withColumn("kind", coalesce(*kind_cases, lit("family_name")))
    mentions = mentions.withColumn("value", normalized_value)
    entities = materialize(mentions.select("kind", "value").distinct())
    if secret is None:
        digests = [bit_xor(xxhash64(lit(salt), "kind", "value")) for salt in range(4)]
        secret = str(tuple(entities.agg(*digests).first()))

    formatted_number = _interleave(split(national_number, r"\d"), split(surrogate, ""))
    feminine_suffix = regexp_extract(mention, _FEMININE_SUFFIX_PATTERN, 0)
    replacement = (
        when((kind == "email") & (mention == upper(mention)), upper(surrogate))
        .when(
            is_formatted_number,
            concat(regexp_extract(mention, _COUNTRY_CODE_PATTERN, 0), formatted_number),
        )
        .when(kind == "family_name", concat(surrogate, feminine_suffix))
        .otherwise(surrogate)
    )
    mapped_mentions = lookup_join(
        mentions, assign_surrogates(entities, secret), ["kind", "value"], "inner"
    )
    sorted_replacements = sort_array(
        collect_set(struct("at", "kind", replacement.alias("written")))
    )
    return mapped_mentions.groupBy(*KEY_COLUMNS).agg(
        sorted_replacements.alias("replacements")
    )


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate from `seed` that resembles `value` and has the same `kind`."""
    kind, value = col("kind"), col("value")
    extra_length = max(attempt + 1 - _SAME_LENGTH_ATTEMPTS, 0)

    def randomize_stem(suffix_pattern: str) -> Column:
        stem = lower(regexp_replace(value, suffix_pattern, ""))
        padded_stem = concat(left(repeat(stem, extra_length), lit(extra_length)), stem)
        characters = transform(
            regexp_extract_all(padded_stem, lit("."), 0), _substitute_character
        )
        return concat_ws("", characters, regexp_extract(value, suffix_pattern, 0))

    def generate_given_name(suffix: str, names: list[str]) -> Column:
        synthetic_name = concat(
            initcap(left(randomize_stem("$"), lit(extra_length + 2))), lit(suffix)
        )
        return when(
            value.isin(names),
            (
                synthetic_name
                if extra_length
                else lit(names)[_seeded_random_int(0, len(names))]
            ),
        )

    octets = [
        _seeded_random_int(0, 223) + 1,
        _seeded_random_int(1, 256),
        _seeded_random_int(2, 256),
        _seeded_random_int(3, 254) + 1,
    ]
    card_payload = concat(left(value, lit(1)), substr(randomize_stem("$"), lit(3)))
    check_digit = pmod(
        _luhn_sum(value) - _luhn_sum(concat(card_payload, lit("0"))), lit(10)
    )
    given_names = [
        generate_given_name(suffix, names.split())
        for suffix, names in GIVEN_NAMES.items()
    ]
    name_parts = split(randomize_stem(_GENDERED_SUFFIX_PATTERN), "(?<=[-'’])")
    family_name = concat_ws("", transform(name_parts, lambda part: initcap(part)))
    return (
        when(kind == "email", randomize_stem(r"\.\p{L}+$"))
        .when(kind == "ip_address", concat_ws(".", *octets))
        .when(kind == "card", concat(card_payload, check_digit))
        .when(kind == "given_name", coalesce(*given_names))
        .when(kind == "family_name", family_name)
        .otherwise(randomize_stem("$"))
    )


def _substitute_character(character: Column, at: Column) -> Column:
    substitutions = [
        when(
            character.rlike(char_class),
            substr(lit(alphabet), _seeded_random_int(at, len(alphabet)) + 1, lit(1)),
        )
        for char_class, alphabet in _REPLACEMENT_ALPHABETS.items()
    ]
    return coalesce(*substitutions, character)


def _seeded_random_int(position: Column | int, upper_bound: int) -> Column:
    return pmod(xxhash64("seed", lit(position)), lit(upper_bound)).cast("int")


def _luhn_sum(digits: Column) -> Column:
    def luhn_term(digit: Column, at: Column) -> Column:
        weighted = digit.cast("int") * (1 + at % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _hmac(secret: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of `message`, keyed with the secret's SHA-256 digest."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for mask in (0x36, 0x5C):
        padded_key = lit(bytes(byte ^ mask for byte in key))
        digest = unhex(sha2(concat(padded_key, digest), 256))
    return digest


def _interleave(fragments: Column, replacements: Column) -> Column:
    return concat_ws(
        "", zip_with(fragments, replacements, lambda x, y: concat_ws("", x, y))
    )
