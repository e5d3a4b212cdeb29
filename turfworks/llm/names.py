"""Alphabets and personal names by script, used to detect names and generate replacements."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Letters and common names for a writing system. Mappings are keyed by gender, ``f`` or ``m``."""

    name: str
    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    given_endings: dict[str, str]
    surname_stems: list[str]
    surname_endings: dict[str, str]


LATIN = Script(
    "Latin",
    "bcdfghklmnprstvz",
    "aeiou",
    {
        "f": """Alice Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elizabeth Emily Emma
            Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret
            Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan""".split(),
        "m": """Ahmed Andreas Andrew Antonio Carlos Charles Christopher Daniel David Francisco François
            George Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Manuel Matthew Michael
            Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William""".split(),
    },
    {"f": "na", "m": "rio"},
    """Adler Bauer Becker Bennett Blanc Brooks Castillo Collins Dubois Durand Ferrari Fischer Fontaine Foster
        Girard Gray Hartmann Hayes Herrera Jensen Keller Lambert Medina Moreau Navarro Novak Ortega Palmer
        Richter Romero Rossi Sandberg Silva Turner Vargas Vogel Walsh Weber""".split(),
    {"f": "", "m": ""},
)

CYRILLIC = Script(
    "Cyrillic",
    "бвгдзклмнпрстф",
    "аеиоу",
    {
        "f": "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        "m": "Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    },
    {"f": "на", "m": "мир"},
    "Белов Волков Егоров Зайцев Козлов Лебедев Морозов Новиков Орлов Соколов Титов Фролов".split(),
    {"f": "а", "m": ""},
)

GREEK = Script(
    "Greek",
    "βγδκλμνπρτφχ",
    "αειου",
    {
        "f": "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
        "m": "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
    },
    {"f": "νη", "m": "νος"},
    "Αλεξόπουλ Βλάχ Γιαννόπουλ Δημόπουλ Μαρίν Νικολόπουλ Σταυρόπουλ Φωτόπουλ".split(),
    {"f": "ου", "m": "ος"},
)

SCRIPTS = [LATIN, CYRILLIC, GREEK]

# Honorifics keyed by gender, with gender-neutral titles under None.
TITLES = {
    "f": "Mrs Ms Miss Madam Frau Madame Mme Mlle Señora Sra Srta Госпожа Κυρία".split(),
    "m": "Mr Sir Herr Monsieur Señor Sr Господин Κύριος".split(),
    None: "Dr Prof Doctor Professor".split(),
}

# Common letters of caseless scripts, used for addresses and secrets written in those scripts.
CASELESS_LETTERS = {
    "Arabic": "ابتجحدرسشصطعفقكلمنهوي",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Devanagari": "कखगघचजटडतदनपबमयरलवसह",
    "Han": "王李张刘陈杨黄赵周吴明华文平安林山海",
    "Hiragana": "あいうえおかきくけこさしすせそたちつてと",
    "Katakana": "アイウエオカキクケコサシスセソタチツテト",
    "Hangul": "김이박최정강조윤장임민서지현수영",
}
