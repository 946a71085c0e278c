"""Tests for replacing PII with surrogates. All names, addresses and numbers in this file are synthetic."""

import ipaddress
import random
import re

import pytest

from gridseries.llm.names import GIVEN_NAMES
from gridseries.llm.surrogates import choose_surrogates, replace_personal_data
from tests.helpers import read_table, collect_sorted_rows
from tests.llm.corpus import collect_by_id, documents

TEXTS = {
    "contact": "Write to Jo.Doe7@mail.example.com or ring +1 (274) 555-0102.",
    "contact again": "jo.doe7@mail.example.com, ann@mail.example.com, 274.555.0102",
    "numbers": "4111 1111 1111 1111 4111111111111111 192.0.2.17 078-05-1120",
    "accounts": "GB82 WEST 1234 5698 7654 32, GB82WEST12345698765432, ES00 4111 1111 1111 1111 0000",
    "people": "Ms. Xanthe Brown met John Smith-Jones. Brown thanked John, said Dr. Brown.",
    "scripts": "Анна Петрова и Иван Петров; Μαρία Παπαδοπούλου",
    "longer names": "John Q. Orlet, Maria de la Vessa and Mr. T. van Ruim. ORLET: Frau Kemp den Brief",
    "spelled": "Thanks To Zelkie Quarn (zelkie.quarn7@example.org), as Quarn wrote",
    "streets": "221B Elm Tree Road; 12, rue de la Tourbe; Calle Verde 3; Erlenstraße 15a; 221B Elm Tree Road",
    "devices": "2001:db8::8a2e:370:7334 2001:DB8::8A2E:370:7334 2001:db8:0:1:2:3:4:5 fe80::1 MAC:00:00:5e:00:53:af",
    "cued": "Priya Ramanek met Oliver Hartlo. Name: Wei Zhangle\nSMITHE, John and Ramanek, said Dr. May. May I go?",
    "caseless": "Mr. 王伟, 이름: 김민수, 请王伟先生和李小明先生发言",
    "national": "020 7946 0958, +44 20 7946 0958, 01 23 45 67 89, (030) 1234567",
    "no names": "Der Herr der Burg gab Peter den Ball. He served Henry V. The war went on.",
    "no addresses": "At 12:30:45, std::fe80 took 3 Elm trees to Main Street by a::b, key aa:bb:cc:dd:ee:ff:00:11",
    "harmless": "Version 1.2.3.4.5 of Brown Sugar, order 4111111111111112, on 2021-03-04 at 999.1.1.1 @home DE12",
}


@pytest.fixture(scope="module")
def rewritten(spark) -> dict[str, tuple[str, int]]:
    results = collect_by_id(
        replace_personal_data(documents(spark, list(TEXTS.values())), "key"),
        "text",
        "n_replaced",
    )
    return {name: results[doc_id] for doc_id, name in enumerate(TEXTS)}


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def test_replaces_values_and_preserves_formats(rewritten):
    for name, count in (("contact", 2), ("contact again", 3), ("numbers", 4)):
        assert (
            shape(rewritten[name][0]) == shape(TEXTS[name])
            and rewritten[name][1] == count
        )
        assert not re.search(
            r"(?i)doe7|example|555.0102|1111 ?1111|192\.0\.2\.17|078-05",
            rewritten[name][0],
        )
    assert re.fullmatch(r"Write to \S+\.com or ring \+1 .*", rewritten["contact"][0])


def test_entity_maps_to_same_surrogate_across_formats(rewritten):
    _, _, email, _, _, _, *phone = rewritten["contact"][0].split()
    same_email, other_email, same_phone = rewritten["contact again"][0].split(", ")
    assert (
        email.lower() == same_email
        and other_email.split("@")[1] == same_email.split("@")[1]
    )
    assert re.findall(r"\d", "".join(phone)) == re.findall(r"\d", same_phone)


def test_card_numbers_and_ipv4_addresses_stay_valid(rewritten):
    *card_groups, card, ip_address, _ = rewritten["numbers"][0].split()
    assert "".join(card_groups) == card and card[0] == "4"
    assert (
        sum(
            int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card)
        )
        % 10
        == 0
    )
    assert all(int(octet) < 256 for octet in ip_address.split("."))


def test_ibans_preserve_country_code_and_have_valid_check_digits(rewritten):
    text, count = rewritten["accounts"]
    assert (
        shape(text) == shape(TEXTS["accounts"])
        and count == 3
        and not re.search("WEST|5698|1111 1111", text)
    )
    spaced, compact, spanish = text.replace(" ", "").split(",")
    assert spaced == compact and compact.startswith("GB") and spanish.startswith("ES")
    assert all(
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        for iban in (compact, spanish)
    )


def test_names_preserve_gender_script_and_coreference(rewritten):
    latin = re.fullmatch(
        r"Ms\. (\w+a) (\w+) met (\w+) (\w+)\. \2 thanked \3, said Dr\. \2\.",
        rewritten["people"][0],
    )
    assert latin[3] in GIVEN_NAMES["Latin", "m"] and not re.search(
        "Xanthe|Brown|John|Smith|Jones", latin[0]
    )
    non_latin = re.fullmatch(
        r"(\w+) [А-я]+ова и (\w+) [А-я]+ов; (\w+) [Α-ω]+ου", rewritten["scripts"][0]
    )
    name_keys = [("Cyrillic", "f"), ("Cyrillic", "m"), ("Greek", "f")]
    assert all(
        name in GIVEN_NAMES[key] for name, key in zip(non_latin.groups(), name_keys)
    )
    assert set(non_latin[0].split()) & set(TEXTS["scripts"].split()) == {"и"}


def test_detects_names_with_initials_particles_and_uppercase(rewritten):
    text, _ = rewritten["longer names"]
    names = re.fullmatch(
        r"\w+ Q\. (\w+), \w+ de la \w+ and Mr\. T\. van \w+\. (\w+): Frau \w+ den Brief",
        text,
    )
    assert names[2] == names[1].upper() and not re.search(
        "(?i)John|Orlet|Maria|Vessa|Ruim|Kemp", text
    )


def test_detects_unlisted_name_from_email_local_part(rewritten):
    text, count = rewritten["spelled"]
    assert re.fullmatch(r"Thanks To \w+ (\w+) \(\S+\.org\), as \1 wrote", text)
    assert count == 4 and not re.search("(?i)zelkie|quarn", text)


def test_detects_unlisted_names_from_context_cues(rewritten):
    text, _ = rewritten["cued"]
    assert re.fullmatch(
        r"\w+ (\w+) met \w+ \w+\. Name: \w+ \w+\n[A-Z]+, \w+ and \1, said Dr\. \w+\. May I go\?",
        text,
    )
    assert not re.search(
        r"Priya|Ramanek|Oliver|Hartlo|Wei|Zhangle|SMITHE|John|Dr\. May", text
    )


def test_cjk_names_preserve_script_and_length(rewritten):
    text, _ = rewritten["caseless"]
    assert re.fullmatch(
        r"Mr\. ([一-鿿]{2}), 이름: [가-힣]{3}, 请\1先生和[一-鿿]{3}先生发言", text
    )
    assert not re.search("王伟|김민수|李小明", text)


def test_national_phone_numbers_preserve_trunk_prefix(rewritten):
    text, count = rewritten["national"]
    assert (
        count == 4
        and shape(text) == shape(TEXTS["national"])
        and not re.search("7946|45 67 89|1234567", text)
    )
    assert re.fullmatch(r"0(.+), \+44 \1, 0.+, \(0.+", text)


def test_detects_names_without_cues_from_corpus_and_maps_them_one_to_one(
    spark, medium_dir
):
    rng = random.Random(0)
    syllables = [consonant + vowel for consonant in "bdjkmnprvz" for vowel in "aiouy"]
    people = [
        ["".join(rng.choices(syllables, k=rng.randint(2, 3))).title() for _ in range(2)]
        for _ in range(150)
    ]
    corpus = [
        text
        for text in read_table(medium_dir, "documents")["text"].to_pylist()
        if not re.search(r"[\d@]", text)
    ]
    docs = [text.split(" ") for text in corpus]
    for words in docs[::2]:
        pos = rng.randrange(len(words))
        # Lowercase the displaced word's first letter, since it no longer starts a sentence.
        words[pos : pos + 1] = (
            *rng.choice(people),
            words[pos][:1].lower() + words[pos][1:],
        )

    results = collect_by_id(
        replace_personal_data(documents(spark, list(map(" ".join, docs))), "key"),
        "text",
    )
    # Deduplicate so that a repeated word counts only once per document.
    pairs = [
        pair
        for i, words in enumerate(docs)
        for pair in set(zip(words, results[i].split(" "), strict=True))
    ]
    injected = {word for person in people for word in person}
    changed = [pair for pair in pairs if pair[0] != pair[1]]
    detected = [(old, new) for old, new in changed if old in injected]
    recall = len(detected) / sum(old in injected for old, _ in pairs)
    precision = len(detected) / len(changed)
    assert recall > 0.95 and precision > 0.95
    assert (
        len(set(detected))
        == len(dict(detected))
        == len({new for _, new in detected} - injected)
    )


def test_street_addresses_preserve_format_and_street_type(rewritten):
    text, count = rewritten["streets"]
    assert shape(text) == shape(TEXTS["streets"]) and count == 5
    assert re.fullmatch(r"(.+ Road); .+ rue de la .+; Calle .+; .+straße .+; \1", text)
    assert not re.search("221B|Elm|Tree|Tourbe|Verde|Erlen", text)


def test_ipv6_and_mac_addresses_stay_valid_and_preserve_type(rewritten):
    text, count = rewritten["devices"]
    compressed, uppercase, full, link_local, mac = text.split()
    assert (
        count == 5
        and uppercase == compressed.upper()
        and not set(text.split()) & set(TEXTS["devices"].split())
    )
    assert [
        ipaddress.IPv6Address(ip).is_link_local for ip in (compressed, full, link_local)
    ] == [False, False, True]
    assert re.fullmatch("MAC:00(:[0-9a-f]{2}){5}", mac)


@pytest.mark.parametrize("name", ["harmless", "no names", "no addresses"])
def test_text_resembling_pii_is_unchanged(rewritten, name):
    assert rewritten[name] == (TEXTS[name], 0)


def test_surrogates_are_deterministic_per_key(spark, rewritten):
    docs_df = documents(spark, [TEXTS["contact"]])
    same_key_row, other_key_row = (
        replace_personal_data(docs_df, key).first() for key in ("key", "k'${2}")
    )
    assert same_key_row.text == rewritten["contact"][0] != other_key_row.text


def test_resolves_collisions_in_dense_value_space(spark):
    addresses_df = spark.range(10_000).selectExpr(
        "'ip' AS kind",
        "array_join(split(lpad(id, 4, '0'), ''), '.') AS entity",
        "string(NULL) AS gender",
    )
    mapping = dict(
        choose_surrogates(addresses_df.where("id % 3 > 0"), "key")
        .select("entity", "surrogate")
        .collect()
    )
    assert len(mapping) == len(set(mapping.values()) - mapping.keys()) == 6666


def test_handles_null_empty_long_and_duplicate_documents(spark):
    long_text = "word " * 200_000 + "a" * 200_000
    docs_df = documents(
        spark,
        [None, "", f"{long_text} 192.0.2.1", *["192.0.2.1"] * 3],
        [1, 2, 3, 4, 4, None],
    )
    replaced_df = replace_personal_data(
        docs_df.selectExpr("*", "'old' AS n_replaced"), "key"
    )
    assert replaced_df.columns == [*docs_df.columns, "n_replaced"]
    (_, address, _), *rows = collect_sorted_rows(
        replaced_df.select("doc_id", "text", "n_replaced")
    )
    assert address != "192.0.2.1"
    assert rows == [
        (1, None, 0),
        (2, "", 0),
        (3, f"{long_text} {address}", 1),
        (4, address, 1),
        (4, address, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), "key").isEmpty()
