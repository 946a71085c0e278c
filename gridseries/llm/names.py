"""Word lists and alphabets for detecting person and street names and generating synthetic ones."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """An alphabet's character range and the letters used to generate synthetic words."""

    characters: str
    consonants: str
    vowels: str
    feminine_ending: str
    masculine_ending: str


SCRIPTS = (
    Script("Ѐ-ӿ", "бвгдзклмнпрстф", "аеиоу", "а", "ин"),
    Script("Ά-ώ", "βγδζθκλμνπρτφχ", "αεηιο", "α", "ος"),
    Script("A-Za-zÀ-ÖØ-öø-ɏ", "bcdfghjklmnprstvz", "aeiou", "a", "on"),
)

# Caseless scripts, keyed by character range: common surnames and gender-neutral given name characters.
CASELESS_SCRIPTS = {
    "一-鿿": (
        "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高",
        "安晨春东海华佳嘉林明宁平青思文晓欣阳宇雨悦子",
    ),
    "가-힣": ("김이박최정강조윤장임한오서신", "민서수연영우윤은재준지진하현희"),
}

# Common given names by script and gender. Each is replaced by another name from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "f",
    ): """Alice Amanda Anna Barbara Brigitte Carmen Catherine Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie
        Mary Monika Nathalie Olivia Patricia Sabine Sarah Sophie Susan""".split(),
    (
        "Latin",
        "m",
    ): """Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Edward François George Hans Henry
        Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Nicolas Paul
        Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "f",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "m",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "f"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "m"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Regex patterns for titles that precede a name, by the gender they indicate.
FEMININE_TITLES = (
    r"(?:Mrs|Ms|Mme|Mlle|Sra|Srta)\.?|Miss|Frau|Madame|Señora|Госпожа|Κυρία"
)
MASCULINE_TITLES = r"(?:Mr|Sr)\.?|Herrn?|Monsieur|Señor|Господин|Κύριος"
NEUTRAL_TITLES = r"(?:Dr|Prof)\.?"
# Chinese titles follow the name.
TRAILING_TITLES = "先生|女士|小姐"

# Labels of fields that contain a name.
NAME_LABELS = "Name Author Contact Customer Patient Signed Nom Auteur Nombre Autor Имя 姓名 이름".split()
# Context words that often appear immediately before or after a person's name.
PRECEDING_NAME_CUES = "Dear Hello Hi Regards Sincerely Thanks asked by called contact met named said thanked told with".split()
FOLLOWING_NAME_CUES = "aged asked born called died met replied said says signed told who wrote dijo dit sagte schrieb".split()
# Words that mark the preceding capitalized words, or the next one, as a place or other non-person entity.
NON_PERSON_WORDS = """Act Bank Bridge City College Company Corporation County Fort Foundation Group Hotel Inc Institute
    Island Lake Las Licence License Los Ltd Mount Museum New Port River San School Station United University""".split()

# Gendered surname and patronymic suffixes, which are preserved in synthetic names.
GENDERED_ENDINGS = (
    "ова ева ина ская вна ов ев ин ский вич ου ος ης ας ová ska ski dóttir".split()
)

# Particles and articles that appear within names. In a person's name, an article must follow a particle.
PARTICLES = "al bin da de del di van von".split()
ARTICLES = "den der des du la le".split()

# Street types: placed after the name in English, before it in French and Spanish, and joined to it in German.
STREET_WORDS = {
    "en": "Avenue Boulevard Drive Lane Road Square Street Ave Blvd Rd St".split(),
    "fr": "allée avenue boulevard chemin place quai rue".split(),
    "es": "Avenida Calle Camino Paseo Plaza".split(),
    "de": "allee gasse platz strasse straße weg".split(),
}
