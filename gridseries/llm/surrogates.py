"""Pseudonymize PII with keyed, format-preserving surrogates, using only built-in Spark functions."""

import hmac
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, upper

from gridseries.functions.sql import is_one_of, literal
from gridseries.llm import entities
from gridseries.llm.hot_keys import salted_join
from gridseries.llm.names import (
    ARTICLES,
    CASELESS_SCRIPTS,
    FEMININE_TITLES,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    MASCULINE_TITLES,
    PARTICLES,
    SCRIPTS,
    STREET_WORDS,
)
from gridseries.llm.proper_names import find_name_words
from gridseries.llm.tables import pack_columns, let, checkpoint_df, unpack_columns
from gridseries.operators.columns import derive_with_pushdown_barrier

# After this many collisions, assume the format has no unused values and extend the surrogate by one digit per retry.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 12


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace the PII in ``text`` with surrogates.

    Covers names; street, email, IP and hardware addresses; and phone, card, account and social security numbers.
    Surrogates preserve the original's type, format, script and gender, and have valid check digits. Each entity
    maps to one unique surrogate across the corpus, however it is formatted. No surrogate equals a real entity
    in the corpus, except that common given names are permuted among themselves.

    Names are detected from context or from corpus-wide word usage (see :func:`find_name_words`). Detection errs
    on the side of privacy, so other two-word proper names may also be replaced.

    A guessed original cannot be verified without ``secret_key``. The key appears in query plans, so restrict
    access to Spark's logs.

    Adds ``n_replaced``, replacing any column with that name. Texts without PII, including null and empty ones,
    pass through unchanged and are not shuffled. Each row is rewritten independently, including duplicates and
    rows with a null ID. Texts are scanned in full regardless of length, and other columns are preserved. Empty
    input returns an empty DataFrame.
    """
    if not secret_key:
        raise ValueError("surrogates need a key")
    packed_df = pack_columns(docs)
    has_candidate = entities.has_pii_candidate("text")
    split_df = checkpoint_df(_split_at_mentions(packed_df.where(has_candidate)))
    mentions_df = checkpoint_df(
        _explode_mentions(split_df, find_name_words(split_df, packed_df))
    )
    entities_df = (
        mentions_df.where("kind IS NOT NULL")
        .groupBy("kind", "entity")
        .agg(F.min("gender").alias("gender"))
    )

    formatted_df = salted_join(
        mentions_df,
        choose_surrogates(entities_df, secret_key),
        ["kind", "entity"],
        "row_id",
        "left",
    ).selectExpr(
        "row_id",
        "surrogate",
        f"struct(place, {_match_mention_format()} AS text) AS filler",
    )
    replacements_df = formatted_df.groupBy("row_id").agg(
        expr("array_sort(collect_list(filler)).text AS fillers"),
        F.count("surrogate").alias("n_replaced"),
    )
    text_expr = "array_join(zip_with(gaps, coalesce(fillers, array()), (gap, filler) -> concat_ws('', gap, filler)), '')"
    rewritten_df = split_df.join(replacements_df, "row_id", "left").selectExpr(
        "carried", text_expr, "coalesce(n_replaced, 0)"
    )
    unchanged_df = packed_df.where(f"NOT {has_candidate}").selectExpr(
        "carried", "text", "0L AS n_replaced"
    )
    return unpack_columns(
        unchanged_df.union(rewritten_df), docs.columns, ["n_replaced"]
    )


def choose_surrogates(entities_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign a ``surrogate`` to each row of a deduplicated table of ``kind``, ``entity`` and ``gender``.

    Each entity's candidate is derived from the secret key and rejected if it equals a real entity or an assigned
    surrogate. When several entities share a candidate, it goes to the one that sorts first. Unassigned entities
    retry with a new candidate.
    """
    pending_df = checkpoint_df(entities_df)
    is_common_name = is_one_of("entity", chain.from_iterable(GIVEN_NAMES.values()))
    reserved_df = pending_df.where(f"NOT {is_common_name}").selectExpr(
        "kind", "entity AS surrogate"
    )
    assigned_dfs = []
    for attempt in count():
        seeded_df = derive_with_pushdown_barrier(
            pending_df,
            {"seed": _keyed_digest(secret_key, "kind", "entity", str(attempt))},
        )
        candidates_df = derive_with_pushdown_barrier(
            seeded_df, {"surrogate": _generate_candidate(secret_key, attempt)}
        )
        available_df = candidates_df.join(
            reserved_df, ["kind", "surrogate"], "left_anti"
        )
        assigned_dfs.append(
            checkpoint_df(
                available_df.groupBy("kind", "surrogate").agg(
                    F.min("entity").alias("entity")
                )
            )
        )
        pending_df = checkpoint_df(
            pending_df.join(assigned_dfs[-1], ["kind", "entity"], "left_anti")
        )
        if pending_df.isEmpty():
            break
        reserved_df = reserved_df.union(assigned_dfs[-1].drop("entity"))
    return reduce(DataFrame.union, assigned_dfs)


def _split_at_mentions(packed_df: DataFrame) -> DataFrame:
    """Split each text into candidate ``mentions`` and the ``gaps`` around them."""
    with_names_df = derive_with_pushdown_barrier(
        packed_df,
        {
            "sure": entities.extract_confident_names("text"),
            "pairs": entities.extract_capitalized_pairs("text"),
        },
    )
    candidate_words = entities.split_name_words("array_join(pairs, ' ')")
    return derive_with_pushdown_barrier(
        with_names_df,
        {
            "pattern": entities.mention_pattern(
                "text", f"concat(sure, {candidate_words})"
            )
        },
    ).selectExpr(
        "monotonically_increasing_id() AS row_id",
        "carried",
        "sure",
        *(
            f"if(size(pairs) > 0, {entities.extract_capitalized_pairs('text', context)}, pairs) AS {name}_pairs"
            for name, context in entities.PAIR_CONTEXTS.items()
        ),
        "split(text, pattern) AS gaps",
        "regexp_extract_all(text, pattern, 0) AS mentions",
        f"array_distinct({entities.extract_titled_given_names('text', FEMININE_TITLES)}) AS women",
        f"array_distinct({entities.extract_titled_given_names('text', MASCULINE_TITLES)}) AS men",
    )


def _explode_mentions(split_df: DataFrame, name_words_df: DataFrame) -> DataFrame:
    """Return one row per candidate mention, with a null ``kind`` for false positives."""
    gender_cases = " ".join(
        f"WHEN {is_one_of('m', names)} THEN '{gender}'"
        for (_, gender), names in GIVEN_NAMES.items()
    )
    gender = f"CASE {gender_cases} WHEN array_contains(women, m) THEN 'f' WHEN array_contains(men, m) THEN 'm' END"
    mention_structs = f"transform(mentions, (m, i) -> named_struct('place', i, 'mention', m, 'gender', {gender}))"
    mentions_df = derive_with_pushdown_barrier(
        split_df.selectExpr("row_id", f"inline({mention_structs})"),
        {"kind": entities.classify_mention("mention")},
    )
    keyed_df = mentions_df.withColumn("word", upper("mention"))
    classified_df = keyed_df.join(
        name_words_df.withColumn("is_name", lit(True)), ["row_id", "word"], "left"
    )
    classified_df = classified_df.withColumn(
        "kind", expr("if(kind != 'name' OR is_name, kind, NULL)")
    ).drop("word", "is_name")
    return classified_df.selectExpr(
        "*", f"{entities.normalize_mention('mention', 'kind')} AS entity"
    )


def _keyed_digest(secret_key: str, *parts: str) -> str:
    """Build SQL for a keyed hash of ``parts``. The key is applied twice to prevent length extension attacks."""
    return f"sha2({literal(secret_key)} || sha2(concat_ws(':', {literal(secret_key)}, {', '.join(parts)}), 256), 256)"


def _random_index(num_choices: int | str, position: str, seed: str = "seed") -> str:
    return f"int(pmod(xxhash64({seed}, {position}), {num_choices}))"


def _random_char(alphabet: str, position: str, seed: str = "seed") -> str:
    return f"substr({literal(alphabet)}, 1 + {_random_index(len(alphabet), position, seed)}, 1)"


def _scramble_text(text: str, seed: str = "seed") -> str:
    """Build SQL that replaces digits with pseudorandom digits, and letters with pseudorandom letters of the same script."""
    alphabets = {"0-9": "0123456789"} | {
        script.characters: script.consonants + script.vowels for script in SCRIPTS
    }
    cases = " ".join(
        f"WHEN c RLIKE '[{char_class}]' THEN {_random_char(alphabet, 'i', seed)}"
        for char_class, alphabet in alphabets.items()
    )
    return f"array_join(transform(split({text}, ''), (c, i) -> CASE {cases} ELSE c END), '')"


def _generate_candidate(secret_key: str, attempt: int) -> str:
    extra_digits = _scramble_text(
        literal("0" * (attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)), "reverse(seed)"
    )
    # Addresses at the same domain share a surrogate domain, and the top-level domain is preserved.
    domain, tld = (
        f"regexp_extract(entity, '@(.*)([.][^.]*)', {group})" for group in (1, 2)
    )
    local_part = _scramble_text("substring_index(entity, '@', 1)")
    email = f"concat({local_part}, {extra_digits}, '@', {let('d', _keyed_digest(secret_key, domain), _scramble_text(domain, 'd'))}, {tld})"

    # Preserve octet widths only on early attempts, because addresses with short octets are quickly exhausted.
    width = (
        "length(o)"
        if attempt < _MAX_FORMAT_PRESERVING_ATTEMPTS // 3
        else f"2 + {_random_index(2, '-1 - i')}"
    )
    octet = f"""CASE {width} WHEN 1 THEN 1 + {_random_index(9, "i")} WHEN 2 THEN 10 + {_random_index(90, "i")}
        ELSE 100 + {_random_index("if(i = 0, 124, 155)", "i")} END"""
    ip = f"array_join(transform(split(entity, '[.]'), (o, i) -> string({octet})), '.')"

    check_digit = f"(10 - {entities.luhn_remainder('body || 0')}) % 10"
    card_body = (
        f"left(entity, 1) || {_scramble_text('substr(entity, 3)')} || {extra_digits}"
    )
    account = f"upper({_scramble_text('substr(entity, 5)')}) || {extra_digits}"
    # Preserve the first group of a device address because it identifies the type.
    hex_digit = f"if(c = ':' OR i < instr(entity, ':'), c, {_random_char('0123456789abcdef', 'i')})"
    return f"""CASE kind
        WHEN 'name' THEN {_generate_name(secret_key, attempt)}
        WHEN 'street' THEN {_generate_street()} || {extra_digits}
        WHEN 'device' THEN array_join(transform(split(entity, ''), (c, i) -> {hex_digit}), '') || {extra_digits}
        WHEN 'email' THEN {email}
        WHEN 'ip' THEN concat_ws(':', {ip}, nullif({extra_digits}, ''))
        WHEN 'card' THEN {let("body", card_body, f"concat(body, {check_digit})")}
        WHEN 'iban' THEN {let("account", account, entities.build_iban("left(entity, 2)", "account"))}
        WHEN 'phone' THEN overlay({_scramble_text("entity")} PLACING {_random_char("23456789", "-1")} FROM 3) || {extra_digits}
        ELSE overlay({_scramble_text("entity")} PLACING {_random_char("1234578", "-1")} FROM 1) || {extra_digits} END"""


def _generate_name(secret_key: str, attempt: int) -> str:
    """Build SQL for a synthetic name of similar length with the same gendered ending.

    On the first attempt, a name in ``GIVEN_NAMES`` maps to another name from the same list instead.
    """
    original_ending = (
        f"nullif(regexp_extract(entity, '.({'|'.join(GENDERED_ENDINGS)})$', 1), '')"
    )
    # Use an odd number of letters so that the stem ends in a consonant.
    last_stem_index = f"greatest(int((length(entity) - coalesce(length({original_ending}), 1)) div 2), 1) * 2 + {attempt // 2 * 2}"
    cases = []
    for script in SCRIPTS:
        letter = f"if(i % 2 = 0, {_random_char(script.consonants, 'i')}, {_random_char(script.vowels, 'i')})"
        stem = f"initcap(array_join(transform(sequence(0, {last_stem_index}), i -> {letter}), ''))"
        default_ending = f"""CASE gender WHEN 'f' THEN '{script.feminine_ending}' WHEN 'm' THEN '{script.masculine_ending}'
            ELSE {_random_char(script.vowels, "-1")} END"""
        cases.append(
            f"WHEN entity RLIKE '^[{script.characters}]' THEN {stem} || coalesce({original_ending}, {default_ending})"
        )
    for char_class, (surnames, given_name_chars) in CASELESS_SCRIPTS.items():
        given_name = f"array_join(transform(sequence(2, length(entity) + {attempt // 4}), i -> {_random_char(given_name_chars, 'i')}), '')"
        cases.append(
            f"WHEN entity RLIKE '^[{char_class}]' THEN {_random_char(surnames, '1')} || {given_name}"
        )
    synthetic_name = f"CASE {' '.join(cases)} END"
    if attempt:
        return synthetic_name
    substitutions = []
    for names in GIVEN_NAMES.values():
        permuted_names = sorted(
            names,
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        substitutions += chain.from_iterable(
            zip(permuted_names, permuted_names[1:] + permuted_names[:1])
        )
    return f"coalesce(try_element_at(map({', '.join(map(literal, substitutions))}), entity), {synthetic_name})"


def _generate_street() -> str:
    """Build SQL for a synthetic house number and pronounceable street name of the same length, keeping the street type."""
    position = "word_no, i"
    letter_cases = " ".join(
        f"WHEN c RLIKE '[{s.characters}]' THEN if(i % 2 = 0, {_random_char(s.consonants, position)}, {_random_char(s.vowels, position)})"
        for s in SCRIPTS
    )
    character = f"CASE WHEN c RLIKE '[0-9]' THEN {_random_char('123456789', position)} {letter_cases} ELSE c END"
    synthetic_word = (
        f"array_join(transform(split(word, ''), (c, i) -> {character}), '')"
    )
    is_preserved = is_one_of(
        "word", map(str.lower, chain(PARTICLES, ARTICLES, *STREET_WORDS.values()))
    )
    words = f"split(entity, '(?<= )|(?=[ ,])|(?=(?:{'|'.join(STREET_WORDS['de'])}) )')"
    return f"array_join(transform({words}, (word, word_no) -> if({is_preserved}, word, {synthetic_word})), '')"


def _match_mention_format() -> str:
    """Build SQL that applies the mention's casing to the surrogate, or substitutes it for the mention's trailing digits."""
    case_matched_chars = "zip_with(split(surrogate, ''), split(mention, ''), (new, old) -> if(old != lower(old), upper(new), new))"
    digit = "if(c RLIKE '[0-9A-Z]' AND rest <= length(entity), substr(surrogate, length(entity) + 1 - rest, 1), c)"
    remaining_digits = f"length({entities.normalize_number('substr(mention, i + 1)')})"
    substituted_chars = f"transform(split(mention, ''), (c, i) -> {let('rest', remaining_digits, digit)})"
    return f"""CASE WHEN kind IS NULL THEN mention WHEN kind = 'ip' THEN surrogate
        WHEN kind = 'name' THEN if(mention = upper(mention), upper(surrogate), surrogate)
        WHEN kind = 'device' THEN if(mention = entity, surrogate, upper(surrogate))
        WHEN kind IN ('email', 'street') THEN array_join({case_matched_chars}, '')
        ELSE array_join({substituted_chars}, '') || substr(surrogate, length(entity) + 1) END"""
