"""Lowercase reference data for personal names and alphabets, by script and gender."""

import unicodedata
from dataclasses import dataclass

FEMALE = "female_name"
MALE = "male_name"
UNGENDERED = "given_name"
FAMILY = "family_name"


@dataclass(frozen=True)
class Script:
    """A script's common names by kind, plus the letters and suffixes used to generate new ones.

    A synthetic name alternates consonants and vowels and ends with a suffix for its kind. A family
    name keeps its original suffix if that suffix is in `gendered_endings`.
    """

    names: dict[str, list[str]]
    consonants: str
    vowels: str
    endings: dict[str, list[str]]
    gendered_endings: tuple[str, ...] = ()


def _group_names_by_kind(female: str, male: str, family: str) -> dict[str, list[str]]:
    ungendered = f"{female} {male}"
    names_by_kind = {FEMALE: female, MALE: male, UNGENDERED: ungendered, FAMILY: family}
    return {kind: words.split() for kind, words in names_by_kind.items()}


# Common given names, family names and name suffixes, keyed by Unicode script name.
SCRIPTS = {
    "LATIN": Script(
        _group_names_by_kind(
            female="""alice anna barbara camille carmen claire claudia elizabeth emily emma hannah
                helen isabel jane jennifer jessica julia karen katharina laura linda lucía margaret
                maria maría marie mary monika olivia patricia sabine sarah sophie susan""",
            male="""alejandro andreas andrew carlos charles daniel david françois george hans henry
                jacques james javier john josé joseph juan jürgen klaus louis matthew michael miguel
                paul peter pierre richard robert stefan thomas william""",
            family="""bauer becker bernard davies dubois evans fischer garcía gómez harris hoffmann
                johnson laurent lópez moreau morris navarro roberts schneider wilson""",
        ),
        "bcdfghjklmnprstvz",
        "aeiou",
        _group_names_by_kind("na ra lia tte", "n r s rd", "son ner rez land"),
        ("ska", "ski", "ová", "ova", "ov"),
    ),
    "CYRILLIC": Script(
        _group_names_by_kind(
            female="анна екатерина елена ирина мария наталья ольга светлана татьяна",
            male="александр алексей андрей владимир дмитрий иван михаил николай сергей",
            family="бондарь коваленко кравчук мельник ткаченко шевченко",
        ),
        "бвгдзклмнпрст",
        "аеиоу",
        _group_names_by_kind("на ра лия", "н р слав", "нко вич рук"),
        ("ская", "ский", "ова", "ева", "ина", "ов", "ев", "ин"),
    ),
    "GREEK": Script(
        _group_names_by_kind(
            female="αικατερίνη βασιλική ελένη μαρία σοφία",
            male="γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος",
            family="αντωνίου γεωργίου δημητρίου νικολάου",
        ),
        "βγδκλμνπρτφχ",
        "αεηιο",
        _group_names_by_kind("νη ρα λία", "νος ρης λας", "νου ρίου"),
        ("ος", "ης", "ας", "ου"),
    ),
    "HANGUL": Script(
        _group_names_by_kind(
            female="민서 서연 수빈 영희 유진 은지 지영 하은",
            male="도윤 민준 서준 성민 영수 준호 지훈 철수",
            family="강 김 박 서 신 오 윤 이 임 장 정 조 최 한",
        ),
        "가경나다도동명미민보상서선성세소수승시연영예우원유윤은인재정주준지진채태하현혜호",
        "",
        _group_names_by_kind("아 희 숙 혜", "호 준 훈 철", "궁 문 백 송"),
    ),
}

# Honorifics in English, German, French, Spanish and Russian, keyed by the name kind they imply.
TITLES = {
    FEMALE: ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora", "Госпожа"),
    MALE: ("Mr", "Sir", "Herr", "Monsieur", "Sr", "Señor", "Господин"),
    UNGENDERED: ("Dr", "Prof"),
}

GIVEN_NAMES = {
    name: kind
    for script in SCRIPTS.values()
    for kind in (FEMALE, MALE)
    for name in script.names[kind]
}


def script_name(character: str) -> str:
    """Return the first word of a character's Unicode name, which for a letter is its script."""
    return unicodedata.name(character, "").partition(" ")[0]
