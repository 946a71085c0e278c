"""Detect personally identifiable information (PII) in text using only built-in Spark functions."""

from itertools import chain

from gridseries.functions.sql import literal
from gridseries.llm.names import (
    ARTICLES,
    CASELESS_SCRIPTS,
    FOLLOWING_NAME_CUES,
    PRECEDING_NAME_CUES,
    FEMININE_TITLES,
    GIVEN_NAMES,
    MASCULINE_TITLES,
    NAME_LABELS,
    NEUTRAL_TITLES,
    PARTICLES,
    SCRIPTS,
    STREET_WORDS,
    NON_PERSON_WORDS,
    TRAILING_TITLES,
)

LETTERS = "".join(script.characters for script in SCRIPTS)

# Phone numbers are compared on this many trailing digits, which ignores any country code or trunk prefix.
_PHONE_DIGITS = 9

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+\d(?:[ .-]?\d){8,13}",
    # National formats with a trunk prefix: digit pairs, or at least ten digits with a delimited area code.
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4})",
    r"(?=\(?0(?:\)?[ /-]?\d){9})(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ /-])\d{3,4}[ -]?\d{3,4}",
)
_NUMBERS = {
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": "|".join(_PHONES),
}
_NUMBER = rf"(?=[\d+(])(?<!\w|\d\.)(?:{'|'.join(_NUMBERS.values())})(?!\w|\.\d)"

# The length of an international bank account number (IBAN) by country.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}
_IBAN_FORMS = "|".join(
    rf"{country}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for country, length in _IBAN_LENGTHS.items()
)
_IBAN = rf"(?=[A-Z]{{2}}\d)(?<!\w)(?:{_IBAN_FORMS})(?!\w)"

# Global, private and link-local IPv6 addresses, and hardware (MAC) addresses.
_HEX = "[0-9A-Fa-f]"
_GROUP = f"(?::{_HEX}{{1,4}})"
_IPV6 = f"(?:[23]{_HEX}|[fF][c-eC-E]){_HEX}{{2}}(?:{_GROUP}{{7}}|{_GROUP}{{0,5}}:{_GROUP}{{1,6}})"
_DEVICE = rf"(?={_HEX}{{2,4}}+:)(?<!\w|\b{_HEX}{{2}}:)(?:{_IPV6}|{_HEX}{{2}}(?::{_HEX}{{2}}){{5}})(?!:?\w)"

_MAILBOX = rf"[{LETTERS}\d._%+-]"
_LABEL = rf"[{LETTERS}\d-]{{1,63}}"
_EMAIL = rf"(?<!{_MAILBOX}){_MAILBOX}++@(?:{_LABEL}\.){{1,8}}[{LETTERS}]{{2,24}}"

_TITLE = f"(?:{FEMININE_TITLES}|{MASCULINE_TITLES}|{NEUTRAL_TITLES})"
_NAME = (
    rf"(?!{_TITLE} )(?=\p{{Lu}})[{LETTERS}]++(?:['’-]\p{{Lu}}\p{{L}}++)?(?<=\p{{Ll}})"
)
_GIVEN_NAME = f"(?:{'|'.join(chain.from_iterable(GIVEN_NAMES.values()))})"
_PARTICLE, _ARTICLE = (f"(?:(?:{'|'.join(words)}) )" for words in (PARTICLES, ARTICLES))
# Exclude I, V and X so that a regnal number at the end of a sentence is not mistaken for an initial.
_SURNAME_PREFIX = rf"(?:(?![IVX])\p{{Lu}}\. ?){{0,3}}(?:{_PARTICLE}{_ARTICLE}?)?"
# The lookahead is a prefilter: the long list of names is only tried where capitalized words occur close together.
_PERSON = (
    r"(?=\p{Lu}\p{Ll}++\.? (?:[a-z]{2,3} ){0,2}\p{Lu})(?<!\p{L})"
    rf"(?:{_TITLE} |(?={_GIVEN_NAME} {_SURNAME_PREFIX}{_NAME}))((?:{_GIVEN_NAME} )?{_SURNAME_PREFIX}{_NAME}(?: {_NAME}){{0,2}})"
)
_CAPITALIZED_WORD_START = r"(?=\p{Lu})(?<!\p{L})"
_NAME_FIELD_LABEL = f"(?:{'|'.join(NAME_LABELS)}) ?[:：] ?"
_LABELLED_NAME = rf"{_CAPITALIZED_WORD_START}(?<!\p{{L}} ){_NAME_FIELD_LABEL}({_NAME},? {_SURNAME_PREFIX}{_NAME}(?!:)(?: {_NAME}(?!:))?)"

_CASELESS = "".join(CASELESS_SCRIPTS)
_SURNAMES = "".join(surnames for surnames, _ in CASELESS_SCRIPTS.values())
_CASELESS_PERSON = (
    rf"(?=[\p{{Lu}}{_CASELESS}])(?:{_TITLE} |{_NAME_FIELD_LABEL}|(?=[{_SURNAMES}][{_CASELESS}]{{1,2}}(?:{TRAILING_TITLES})))"
    f"((?:(?!{TRAILING_TITLES})[{_CASELESS}]){{2,3}})"
)

# Candidate names: two capitalized words or "SURNAME, Given", to be confirmed by corpus evidence or a context cue.
_UPPERCASE_WORD = rf"[{LETTERS}&&\p{{Lu}}]{{3,}}+"
_NON_PERSON_WORD = rf"(?:{'|'.join([*NON_PERSON_WORDS, *STREET_WORDS['en'], *STREET_WORDS['es']])})(?!\p{{L}})"
_CAPITALIZED_PAIR = f"(?=((?:{_NAME} {_SURNAME_PREFIX}|{_UPPERCASE_WORD}, ){_NAME}))(?!(?:{_NAME} ){{0,3}}{_NON_PERSON_WORD})"
_CUES = (
    rf"(?<=\b(?:{'|'.join(PRECEDING_NAME_CUES)}),?\s|{_NAME_FIELD_LABEL})",
    rf"(?=\1,? (?:{'|'.join(FOLLOWING_NAME_CUES)})\b)",
    rf"(?={_UPPERCASE_WORD}, {_GIVEN_NAME}(?!\p{{L}}))",
)
# Contexts for a pair: mid-sentence, sentence start, sentence start before a third capitalized word, or next to a cue.
PAIR_CONTEXTS = {
    "inner": r"(?<=[\p{L},;] )",
    "opening": rf"(?<![\p{{L}},;] )(?!\1 {_NAME})",
    "leading": rf"(?<![\p{{L}},;] )(?=\1 {_NAME})",
    "cued": f"(?:{'|'.join(_CUES)})",
}
# Words such as "May" and "Will" are not names when they start a question.
_QUESTION_START = rf"(?<=^|\n|[.!?] )(?=\p{{L}}++ (?:I|you|he|she|it|we|they) [^.!?\n]{{0,200}}+\?)(?<!{_TITLE} )"

_NAME_PAIR = f"{_CAPITALIZED_WORD_START}(?=({_NAME} {_NAME}))"
_NAMED_MAILBOX = rf"(?<!{_MAILBOX})([{LETTERS}]{{2,}}+[._][{LETTERS}]{{2,}}+)\d*+@"

_HOUSE_NUMBER = rf"(?=\d)(?!{_NUMBER})\d{{1,5}}[A-Za-z]?"
_PLACE_NAME = f"{_PARTICLE}?{_ARTICLE}?{_NAME}(?: {_NAME}){{0,2}}"
_STREET_TYPES = {
    language: f"(?:{'|'.join(words)})" for language, words in STREET_WORDS.items()
}
_STREET_FORMS = (
    f"{_HOUSE_NUMBER}(?: (?:{_NAME} ){{1,3}}{_STREET_TYPES['en']}|,? {_STREET_TYPES['fr']} {_PLACE_NAME})",
    rf"(?:{_STREET_TYPES['es']} {_PLACE_NAME},?|\p{{Lu}}\p{{Ll}}{{2,30}}{_STREET_TYPES['de']}) {_HOUSE_NUMBER}",
)
_STREET = (
    rf"(?=[\d\p{{Lu}}])(?<![\p{{L}}\d])(?:{'|'.join(_STREET_FORMS)})(?![\p{{L}}\d])"
)


def has_pii_candidate(text: str) -> str:
    """Build a SQL predicate that checks whether a text contains potential PII."""
    has_email = f"contains({text}, '@') AND {text} RLIKE {literal(_EMAIL)}"
    has_digit = " OR ".join(f"contains({text}, '{digit}')" for digit in range(10))
    has_number = (
        f"({has_digit}) AND {text} RLIKE {literal(f'{_IBAN}|{_NUMBER}|{_STREET}')}"
    )
    has_device = f"contains({text}, ':') AND {text} RLIKE {literal(_DEVICE)}"
    person_pattern = rf"(?=[\p{{Lu}}{_CASELESS}])(?:{_PERSON}|{_LABELLED_NAME}|{_CASELESS_PERSON}|{_CAPITALIZED_WORD_START}{_CAPITALIZED_PAIR})"
    return f"coalesce(({has_email}) OR ({has_number}) OR ({has_device}) OR {text} RLIKE {literal(person_pattern)}, false)"


def extract_confident_names(text: str) -> str:
    """Build SQL that extracts the words of person names identifiable from the text alone.

    A name qualifies if it has a title, follows a label such as ``Name:``, starts with a known given name, or
    matches an email address in the text.
    """
    patterns = (_PERSON, _LABELLED_NAME, _CASELESS_PERSON)
    names = ", ".join(
        f"regexp_extract_all({text}, {literal(pattern)}, 1)" for pattern in patterns
    )
    return split_name_words(
        f"array_join(concat({names}, {_extract_email_names(text)}), ' ')"
    )


def extract_capitalized_pairs(text: str, context: str = "") -> str:
    """Build SQL that extracts distinct name-like word pairs, optionally restricted to one of ``PAIR_CONTEXTS``."""
    return f"array_distinct(regexp_extract_all({text}, {literal(_CAPITALIZED_WORD_START + _CAPITALIZED_PAIR + context)}, 1))"


def split_name_words(names: str) -> str:
    """Build SQL that splits names into distinct words, excluding initials and particles."""
    return f"array_distinct(regexp_extract_all({names}, {literal(f'{_NAME}|{_UPPERCASE_WORD}|[{_CASELESS}]++')}, 0))"


def mention_pattern(text: str, name_words: str) -> str:
    """Build SQL for a regex matching all PII mentions. Name words match throughout the text, even in upper case."""
    case_variants = f"flatten(transform({name_words}, name -> array(name, upper(name), initcap(name))))"
    # Sort in descending order so that a hyphenated name is tried before its first half.
    alternatives = f"nullif(array_join(sort_array(array_distinct({case_variants}), false), '|'), '')"
    # Names in caseless scripts do not require word boundaries.
    start = f"(?:{_CAPITALIZED_WORD_START}(?!{_QUESTION_START})|(?=[{_CASELESS}]))"
    end = rf"(?:(?!\p{{L}})|(?<=[{_CASELESS}]))"
    name_pattern = f"{literal(f'{start}(?:')} || {alternatives} || {literal(f'){end}')}"
    email_pattern = f"if(contains({text}, '@'), {literal(_EMAIL)}, NULL)"
    return f"concat_ws('|', {email_pattern}, {literal(f'{_DEVICE}|{_IBAN}|{_NUMBER}|{_STREET}')}, {name_pattern})"


def _extract_email_names(text: str) -> str:
    """Build SQL that extracts capitalized word pairs matching an email in the text, such as ``given.surname@``."""
    local_parts = f"regexp_extract_all({text}, {literal(_NAMED_MAILBOX)}, 1)"
    email_names = (
        f"transform({local_parts}, mailbox -> initcap(translate(mailbox, '._', '  ')))"
    )
    pairs = f"regexp_extract_all({text}, {literal(_NAME_PAIR)}, 1)"
    return (
        f"if(contains({text}, '@'), array_intersect({email_names}, {pairs}), array())"
    )


def extract_titled_given_names(text: str, titles: str) -> str:
    """Build SQL that extracts the given names between one of ``titles`` and a surname."""
    return f"regexp_extract_all({text}, {literal(rf'(?=\p{{Lu}})(?<!\p{{L}})(?:{titles}) ({_NAME}) {_NAME}')}, 1)"


def classify_mention(mention: str) -> str:
    """Build SQL for a mention's type, such as ``email`` or ``street``; null if a card fails the Luhn check."""
    patterns = _NUMBERS | {"street": _STREET}
    is_kind = {
        kind: f"{mention} RLIKE {literal(f'^(?:{pattern})$')}"
        for kind, pattern in patterns.items()
    }
    return f"""CASE WHEN contains({mention}, '@') THEN 'email' WHEN contains({mention}, ':') THEN 'device'
        WHEN {mention} NOT RLIKE '[0-9]' THEN 'name' WHEN {is_kind["street"]} THEN 'street'
        WHEN {mention} RLIKE '^[A-Z]' THEN 'iban'
        WHEN {is_kind["card"]} THEN if({luhn_remainder(normalize_number(mention))} = 0, 'card', NULL)
        WHEN {is_kind["ip"]} THEN 'ip' WHEN {is_kind["ssn"]} THEN 'ssn' ELSE 'phone' END"""


def normalize_mention(mention: str, kind: str) -> str:
    """Build SQL that normalizes a mention to the canonical form for its kind."""
    return f"""CASE WHEN {kind} IN ('email', 'street', 'device') THEN lower({mention})
        WHEN {kind} = 'name' THEN initcap({mention}) WHEN {kind} = 'ip' THEN {mention}
        WHEN {kind} = 'phone' THEN right({normalize_number(mention)}, {_PHONE_DIGITS}) ELSE {normalize_number(mention)} END"""


def normalize_number(number: str) -> str:
    """Build SQL that strips everything except digits and upper-case letters from a formatted number."""
    return f"regexp_replace({number}, '[^0-9A-Z]', '')"


def build_iban(country: str, account: str) -> str:
    """Build SQL for an IBAN: the country code, two ISO 7064 check digits and the account number."""
    step = "(rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    remainder = f"aggregate(split(concat({account}, {country}, '00'), ''), 0, {step})"
    return f"concat({country}, lpad(string(98 - {remainder}), 2, '0'), {account})"


def luhn_remainder(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string, modulo ten."""
    doubled = "int(digit) * 2 % 10 + int(digit) div 5"
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> if(place % 2 = 0, int(digit), {doubled}))"
    return f"aggregate({terms}, 0L, (total, term) -> total + term) % 10"
