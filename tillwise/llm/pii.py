"""Replace PII with realistic, keyed surrogates, using only built-in Spark SQL functions."""

import hashlib
import hmac
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import nested_literal
from tillwise.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate,
    document_key_exprs,
    optimizer_barrier,
    stored,
)
from tillwise.llm.pii_entities import (
    ANY_ENTITY,
    ENTITIES,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    GREETING_CUE,
    INITIALS,
    LETTER_GROUPS,
    LETTER_RANGES,
    NAME_RUN,
    NAME_WORD,
    TITLE_CUE,
    WORD_END,
    WORD_START,
)
from tillwise.llm.pii_names import KNOWN_GIVEN_NAMES, extract_name_words
from tillwise.operators.joins import lookup, union_by_name

_ENTITY_KEY_COLUMNS = ["kind", "entity"]
_NUMERIC_KINDS = ("card", "iban", "phone", "ssn")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6")
# This many collisions suggest the candidate space is too small, so the surrogate grows by one character.
_ATTEMPTS_PER_LENGTH = 4
_MAX_ATTEMPTS = 100
_PERSON = "person"
_TOKEN_PATTERN = r"\p{L}++|\P{L}++"


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``pii_count`` and ``pii_kinds`` for the replaced mentions.

    Detects emails, Luhn-valid card numbers, IBANs, social security numbers, IP addresses, phone numbers, secrets and
    names, including in scripts written without spaces. A name is a full run of capitalized words accepted by
    ``extract_name_words``. Its parts are also replaced where they appear alone in the same document, and in email
    local parts. A value with no letters or digits gets an alphabetic surrogate.

    Surrogates preserve the kind, script, format and gender of the original. Each entity maps to one surrogate across
    the corpus, regardless of punctuation. Surrogates are unique per entity and, except for given names, never match a
    real value in the corpus. Output is deterministic for a given ``key``. Anyone with the key can test guesses at the
    original values, and a value derived from it appears in query plans, so protect event logs like the key itself.

    Null and empty texts are unchanged. Rows with null or duplicate ids are processed normally. Other columns pass
    through, but existing ``pii_count`` and ``pii_kinds`` columns are overwritten. Empty input returns an empty result.
    """
    secret = hmac.new(key.encode(), b"surrogates", hashlib.sha256).hexdigest()
    detected = stored(_detect_pii(docs).dropDuplicates(DOCUMENT_KEY_COLUMNS))
    mentions = stored(_extract_mentions(detected))
    name_runs = mentions.filter(F.col("kind") == _PERSON)
    other_mentions = mentions.filter(~F.col("kind").eqNullSafe(_PERSON))

    name_words = stored(
        extract_name_words(name_runs, other_mentions.filter("kind = 'email'"))
    )
    name_counts = stored(
        name_words.groupBy(
            F.lit(_PERSON).alias("kind"), F.col("word").alias("entity")
        ).count()
    )
    aliases = _build_name_aliases(name_counts, secret)
    entities = stored(
        other_mentions.filter("kind IS NOT NULL").groupBy(*_ENTITY_KEY_COLUMNS).count()
    )
    surrogates = _assign_unique_surrogates(
        _with_mailbox_aliases(entities, aliases), entities, secret
    )

    replaced = lookup(
        other_mentions, surrogates, _ENTITY_KEY_COLUMNS, "left", key_counts=entities
    ).withColumn("text", _format_replacement())
    aliased_words = lookup(
        name_words,
        aliases,
        "word",
        key_counts=name_counts.withColumnRenamed("entity", "word"),
    )
    edits = (
        union_by_name([replaced, _pseudonymize_names(name_runs, aliased_words, secret)])
        .groupBy(*DOCUMENT_KEY_COLUMNS, "has_runs")
        .agg(
            F.expr("sort_array(collect_list((place, text))).text AS replacements"),
            F.count("kind").alias("replaced"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
        .filter("replaced > 0")
    )

    split_with_name_words, default_split = (
        F.split("row.text", pattern)
        for pattern in (_build_pattern(NAME_WORD), _build_pattern())
    )
    unmatched_segments = F.when(F.col("has_runs"), split_with_name_words).otherwise(
        default_split
    )
    rewritten = F.array_join(
        F.zip_with(
            unmatched_segments,
            "replacements",
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )
    columns = {
        "text": F.when(F.col("replaced") > 0, rewritten).otherwise(F.col("row.text")),
        "pii_count": F.zeroifnull("replaced"),
        "pii_kinds": F.coalesce("kinds", F.array()),
    }
    return annotate(docs, stored(edits), columns)


def _build_pattern(*extra_patterns: str) -> str:
    return (
        f"{WORD_START}(?:{'|'.join([ANY_ENTITY, NAME_RUN, *extra_patterns])}){WORD_END}"
    )


def _detect_pii(docs: DataFrame) -> DataFrame:
    """Return the documents that contain candidate PII, with their matches in text order in ``found``.

    For documents with a name run (``has_runs``), ``found`` also includes standalone capitalized words.
    """

    def extract_matches(*extra_patterns: str) -> Column:
        return F.regexp_extract_all("text", F.lit(_build_pattern(*extra_patterns)), 0)

    all_matches = F.when(F.col("has_runs"), extract_matches(NAME_WORD)).otherwise(
        F.col("found")
    )
    return (
        docs.select(
            *document_key_exprs(),
            "text",
            optimizer_barrier(extract_matches()).alias("found"),
        )
        .filter(F.size("found") > 0)
        .withColumn(
            "has_runs",
            F.exists("found", lambda mention: mention.rlike(f"^(?:{NAME_RUN})$")),
        )
        .select(*DOCUMENT_KEY_COLUMNS, "has_runs", all_matches.alias("found"))
    )


def _extract_mentions(detected: DataFrame) -> DataFrame:
    """Return one row per mention with its index (``place``), ``kind``, ``lead``, ``value`` and normalized ``entity``.

    A card number that fails the Luhn check gets a null kind and is parsed entirely as ``lead``, so it is not replaced.
    """
    mention = F.col("mention")

    def parse_mention(kind: str | None, pattern: str) -> Column:
        lead, value = (F.regexp_extract(mention, pattern, group) for group in (1, 2))
        return F.struct(
            F.lit(kind).cast("string").alias("kind"),
            lead.alias("lead"),
            value.alias("value"),
        )

    parsed_name = parse_mention(_PERSON, f"(?s)^({TITLE_CUE}|{GREETING_CUE})?(.*)$")
    parse_expr = F.when(mention.rlike(f"^{NAME_WORD}$"), parsed_name)
    for entity in ENTITIES:
        if entity.kind == "card":
            fails_luhn = mention.rlike(entity.whole) & (
                _luhn_sum(_strip_separators(mention)) % 10 != 0
            )
            parse_expr = parse_expr.when(fails_luhn, parse_mention(None, "(.*)()"))
        parse_expr = parse_expr.when(
            mention.rlike(entity.whole), parse_mention(entity.kind, entity.whole)
        )

    kind, value = F.col("kind"), F.col("value")
    entity = (
        F.when(kind.isin(*_NUMERIC_KINDS), _strip_separators(value))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )
    return (
        detected.select(
            *DOCUMENT_KEY_COLUMNS,
            "has_runs",
            F.posexplode("found").alias("place", "mention"),
        )
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "has_runs",
            "place",
            F.inline(F.array(parse_expr.otherwise(parsed_name))),
        )
        .withColumn("entity", entity)
    )


def _build_name_aliases(name_counts: DataFrame, secret: str) -> DataFrame:
    """Map each name ``word`` to an ``alias``: another from its given-name list, or else a generated surrogate."""
    substitutions = name_counts.sparkSession.range(1).select(
        F.explode(_build_substitution_map(secret, *GIVEN_NAMES.values())).alias(
            "word", "alias"
        )
    )
    reserved = union_by_name(
        [
            name_counts,
            substitutions.select(
                F.lit(_PERSON).alias("kind"), F.col("word").alias("entity")
            ),
        ]
    )
    unlisted_names = name_counts.filter(
        ~F.col("entity").isin(*KNOWN_GIVEN_NAMES)
    ).withColumn("known", F.lit(None).cast("array<string>"))
    listed_aliases = substitutions.join(
        name_counts.selectExpr("entity AS word"), "word", "left_semi"
    )
    return stored(
        listed_aliases.union(
            _assign_unique_surrogates(unlisted_names, reserved, secret).select(
                "entity", "surrogate"
            )
        )
    )


def _with_mailbox_aliases(entities: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add a ``known`` array to each email, holding the alias of each local-part token, or null if it is not a name."""
    aliases_by_part = aliases.groupBy(F.lower("word").alias("part")).agg(
        F.lower(F.min("alias")).alias("alias")
    )
    mailbox_parts = F.regexp_extract_all(
        F.substring_index("entity", "@", 1), F.lit(_TOKEN_PATTERN), 0
    )
    parts = entities.filter("kind = 'email'").select(
        *_ENTITY_KEY_COLUMNS, F.posexplode(mailbox_parts).alias("part_no", "part")
    )
    mailbox_aliases = (
        lookup(parts, aliases_by_part, "part", "left")
        .groupBy(*_ENTITY_KEY_COLUMNS)
        .agg(F.expr("sort_array(collect_list((part_no, alias))).alias AS known"))
    )
    return stored(entities.join(mailbox_aliases, _ENTITY_KEY_COLUMNS, "left"))


def _pseudonymize_names(
    name_runs: DataFrame, aliased_words: DataFrame, secret: str
) -> DataFrame:
    """Add each run's ``text`` with names and initials aliased. Runs with no name are unchanged and get a null kind."""
    substitutions = aliased_words.groupBy(*DOCUMENT_KEY_COLUMNS, "place").agg(
        F.expr("map_from_entries(collect_set((word, alias))) AS swaps")
    )
    words = F.transform(
        F.split("value", " "),
        lambda word: F.coalesce(F.try_element_at("swaps", word), word),
    )
    return (
        name_runs.join(substitutions, [*DOCUMENT_KEY_COLUMNS, "place"], "left")
        .withColumn(
            "swaps", F.map_concat("swaps", _build_substitution_map(secret, INITIALS))
        )
        .withColumns(
            {
                "text": F.concat("lead", F.array_join(words, " ")),
                "kind": F.expr("nvl2(swaps, kind, NULL)"),
            }
        )
    )


def _assign_unique_surrogates(
    pending: DataFrame, reserved: DataFrame, secret: str
) -> DataFrame:
    """Assign each entity a unique ``surrogate``, retrying on collision with a ``reserved`` value or other surrogate."""
    reserved = reserved.selectExpr("kind", "entity AS surrogate")
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        taken = union_by_name([reserved, *assigned]).select("kind", "surrogate")
        assigned.append(
            stored(
                union_by_name(
                    [_generate_candidate_surrogates(pending, secret, attempt), taken]
                )
                .groupBy("kind", "surrogate")
                .agg(
                    F.min("entity").alias("entity"),
                    F.bool_or(F.col("entity").isNull()).alias("is_taken"),
                )
                .filter("NOT is_taken")
                .drop("is_taken")
            )
        )
        if assigned[-1].count() == pending.count():
            return union_by_name(assigned)
        pending = stored(pending.join(assigned[-1], _ENTITY_KEY_COLUMNS, "left_anti"))
    raise RuntimeError(
        f"{pending.count()} values found no surrogate of their own in {_MAX_ATTEMPTS} draws."
    )


def _generate_candidate_surrogates(
    entities: DataFrame, secret: str, attempt: int
) -> DataFrame:
    """Generate a deterministic candidate ``surrogate`` for each entity in the given attempt."""
    kind = F.col("kind")
    entity = F.col("entity")
    randomized = F.col("drawn")
    extra_length = attempt // _ATTEMPTS_PER_LENGTH

    def hash_position(position: Column) -> Column:
        digest = F.sha2(
            F.concat_ws("\n", F.lit(secret), F.lit(attempt), position, kind, "seed"),
            256,
        )
        return F.conv(F.substring(digest, 1, 7), 16, 10).cast("int")

    def replace_character(character: Column, hash_value: Column) -> Column:
        alphabet = _replacement_alphabet(F.lower(character), F.col("is_hex"))
        replacement = F.substr(alphabet, hash_value % F.length(alphabet) + 1, F.lit(1))
        case_matched = F.when(character == F.lower(character), replacement).otherwise(
            F.upper(replacement)
        )
        return F.coalesce(
            _pick_letter_in_range(character, hash_value), case_matched, character
        )

    def replace_octet(octet: Column, position: Column) -> Column:
        low, high = (
            F.get(F.lit(bounds), F.length(octet) - 1)
            for bounds in ([1, 10, 100], [10, 100, 255])
        )
        return (
            hash_position(position) % 256
            if extra_length
            else low + hash_position(position) % (high - low)
        ).cast("string")

    # Preserve non-identifying parts: the card network, country code, top-level domain and gendered suffix.
    suffix = (
        F.when(kind == "email", F.regexp_extract(entity, r"\.[^.]+$", 0))
        .when(
            kind == _PERSON,
            F.regexp_extract(entity, f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})$", 0),
        )
        .otherwise("")
    )
    body = F.left(entity, F.length(entity) - F.length(suffix))
    body = F.when(body.rlike(r"[\p{L}\d]"), body).otherwise(
        F.regexp_replace(body, "^.|[^@.]", "x")
    )
    template = F.concat(
        body,
        F.repeat(F.regexp_extract(body, r"([\p{L}\d])[^\p{L}\d]*$", 1), extra_length),
    )
    card_payload = F.concat(F.left(entity, F.lit(1)), F.substr(randomized, F.lit(3)))
    country = F.left(entity, F.lit(2))
    account = F.substr(randomized, F.lit(5))
    randomized_parts = F.regexp_extract_all(randomized, F.lit(_TOKEN_PATTERN), 0)
    surrogate = (
        F.when(
            kind == "ip",
            F.array_join(F.transform(F.split(entity, r"\."), replace_octet), "."),
        )
        .when(
            kind == "card",
            F.concat(
                card_payload, F.pmod(-_luhn_sum(F.concat(card_payload, F.lit("0"))), 10)
            ),
        )
        .when(
            kind == "iban",
            F.concat(country, _iban_check_digits(country, account), account),
        )
        .when(
            kind == "email",
            F.concat(
                F.array_join(F.zip_with("known", randomized_parts, F.nvl), ""), suffix
            ),
        )
        .otherwise(F.concat(randomized, suffix))
    )
    position_hashes = F.transform(
        "characters", lambda _, position: hash_position(position)
    )
    seed = F.sha2(entity, 256)
    is_hex = (kind == "ipv6") | ((kind == "secret") & entity.rlike(r"^\p{XDigit}+$"))
    parts = F.struct(
        F.split(template, "").alias("characters"),
        seed.alias("seed"),
        is_hex.alias("is_hex"),
    )
    return (
        entities.withColumn("parts", optimizer_barrier(parts))
        .select(*_ENTITY_KEY_COLUMNS, "known", "parts.*")
        .withColumn(
            "drawn",
            F.array_join(
                F.zip_with("characters", position_hashes, replace_character), ""
            ),
        )
        .select(*_ENTITY_KEY_COLUMNS, surrogate.alias("surrogate"))
    )


def _pick_letter_in_range(letter: Column, hash_value: Column) -> Column:
    """Use ``hash_value`` to pick a letter from the ``LETTER_RANGES`` range containing ``letter``, or null if none."""
    code_point = F.ascii(letter)
    bounds = F.coalesce(
        *(
            F.when(code_point.between(*letter_range), F.lit(list(letter_range)))
            for letter_range in LETTER_RANGES.values()
        )
    )
    new_code_point = bounds[0] + hash_value % (bounds[1] - bounds[0] + 1)
    return F.decode(F.unhex(F.lpad(F.hex(new_code_point), 4, "0")), "UTF-16BE")


def _replacement_alphabet(character: Column, is_hex: Column) -> Column:
    """Return the possible replacements for a lowercase character, or null for punctuation."""
    alphabet = F.when(F.lit(string.digits).contains(character), string.digits)
    alphabet = alphabet.when(is_hex & character.between("a", "f"), "abcdef")
    alphabet = reduce(
        lambda acc, letters: acc.when(F.lit(letters).contains(character), letters),
        LETTER_GROUPS,
        alphabet,
    )
    return alphabet.when(character.rlike(r"\p{L}"), string.ascii_lowercase)


def _format_replacement() -> Column:
    """Build a mention's replacement text: its ``lead`` followed by the surrogate, formatted like the original value."""
    formatted_parts = F.zip_with(
        F.split("value", r"[A-Z\d]"),
        F.split("surrogate", ""),
        lambda separator, digit: F.concat_ws("", separator, digit),
    )
    value = (
        F.when(F.col("kind").isin(*_NUMERIC_KINDS), F.array_join(formatted_parts, ""))
        .when(
            F.col("kind").isin(*_CASE_INSENSITIVE_KINDS)
            & (F.col("value") == F.upper("value")),
            F.upper("surrogate"),
        )
        .otherwise(F.col("surrogate"))
    )
    return F.concat_ws("", "lead", value)


def _build_substitution_map(secret: str, *word_lists: str) -> Column:
    """Map each word to the next in a keyed cycle of its list, so the mapping is one-to-one with no fixed points."""
    substitutions = {}
    for words in word_lists:
        cycle = sorted(
            words.split(),
            key=lambda word: hashlib.sha256((secret + word).encode()).digest(),
        )
        substitutions |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    return nested_literal(substitutions, "map<string, string>")


def _strip_separators(number: Column) -> Column:
    return F.regexp_replace(number, r"[^A-Z\d]", "")


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * F.when(character <= "9", 10).otherwise(100)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.format_string("%02d", 98 - remainder)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    return F.aggregate(
        F.transform(F.reverse(F.split(digits, "")), weight_digit),
        F.lit(0),
        lambda total, term: total + term,
    )
