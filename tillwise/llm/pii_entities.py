"""PII detection patterns, and the name lists and alphabets used to generate surrogates."""

import string
from dataclasses import dataclass

# Common given names by script and gender. Each name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Aisha Alice Amanda Amelia Amy Angela Anna Ashley Barbara Camille Carmen Carol Charlotte
        Chloe Claire Deborah Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen
        Kate Laura Leila Linda Lisa Lucia Margaret Maria Marie Mary Mei Melissa Michelle Nancy Nicole Olga Olivia
        Patricia Priya Rachel Rebecca Sandra Sarah Sofia Sophie Stephanie Susan""",
    (
        "Latin",
        "male",
    ): """Adam Ahmed Alexander Ali Andrew Anthony Antonio Benjamin Bob Brian Carlos Charles Christopher
        Daniel David Diego Edward Eric George Hans Hassan Henry Hiroshi Ivan Jack James Jason Javier Jeffrey John José
        Joseph Joshua Juan Kenneth Kevin Klaus Louis Luis Lukas Matthew Michael Miguel Mohammed Muhammad Omar Paul Peter
        Pierre Rahul Raj Richard Robert Ryan Samuel Stephen Steven Thomas Timothy Tom William""",
    ("Latin", "either"): "Alex Chris Jamie Jing Kim Ming Robin Sam Wei Yuki",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Άννα Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
INITIALS = " ".join(f"{letter}." for letter in string.ascii_uppercase)
# Honorifics that precede a surname.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Sr",
    "Sra",
)
# Phrases that precede a name in greetings and signatures.
GREETINGS = (
    "Dear",
    "Hello",
    "Hi",
    "Thanks",
    "[Mm]y name is",
    "[Rr]egards",
    "Sincerely",
    "Signed",
    "[Ww]ritten by",
)
# Lowercase surname particles.
PARTICLES = "al bin da de del della den der di dos du ibn la le ter van von"
# Stop words that often appear capitalized next to a name but are not part of it.
NON_NAMES = """About After All Also An And As Ask At Avenue Before Best Both But By Call College Company Contact
    Corp Customer Dear Did Do Everyone For Friday From Has Have He Hello Her Here Hi His How However If In Inc Is It
    Its Kind Later Ltd Madam Meanwhile Meet Monday My No Not Now Of On Or Our Park Please Regards Road Saturday
    School See She Signed Sincerely Sir So Square Street Sunday Team Thank Thanks That The Their Then There These
    They This Thursday To Today Tomorrow Tuesday University Was We Wednesday What When Where While Who Why With
    World Yes Yesterday You Your"""
# Gendered name suffixes, which surrogates preserve.
GENDERED_ENDINGS = (
    "ová ova ov ska ski a o ова ов ева ев ина ин ская ский а я ος ου α".split()
)
# Each letter is replaced by one from the same group or range. Unlisted letters fall back to the Latin alphabet.
LETTER_GROUPS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "αάεέηήιίοόυύωώ",
    "βγδζθκλμνξπρσςτφχψ",
)
# Inclusive code point ranges for the letters of caseless scripts.
LETTER_RANGES = {
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic, hamza to ghain": (0x0621, 0x063A),
    "Arabic, feh to yeh": (0x0641, 0x064A),
    "Devanagari vowels": (0x0905, 0x0914),
    "Devanagari consonants": (0x0915, 0x0939),
    "Thai consonants": (0x0E01, 0x0E2E),
    "Thai following vowels": (0x0E32, 0x0E33),
    "Thai leading vowels": (0x0E40, 0x0E44),
    "Hiragana": (0x3041, 0x3096),
    "Katakana": (0x30A1, 0x30FA),
    "Han": (0x4E00, 0x9FA5),
    "Hangul": (0xAC00, 0xD7A3),
}
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

_TITLE = "|".join(TITLES)
_GREETING = "|".join(GREETINGS)
_NON_NAME = "|".join([*NON_NAMES.split(), *TITLES])
_PARTICLE = "|".join(PARTICLES.split())
_CAPITALIZED = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_SECRET_KEYWORD = r"(?i:password|passwd|pwd|secret|token|(?:api|access|private)[_-]?key)(?i:[_-](?:access|key|id|value))*+"
_ASSIGNMENT = rf"""{_SECRET_KEYWORD}["']? *+[=:] *+"""
_SECRET_VALUE = r"""[^\s"',;]*[^\s"',;.]"""
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NO_MORE_DIGITS = r"(?![-.]\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
# Thai, Chinese, Japanese and Korean omit spaces around numbers and addresses, so their letters act as word boundaries.
_UNSPACED_SCRIPTS = r"฀-๿々ぁ-ヿ㐀-鿿가-힣"
# List ASCII first to avoid a Unicode category lookup for most characters.
_WORD_CHAR = rf"[a-zA-Z\d[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]"
# Devanagari vowel signs are Unicode marks rather than letters, so they are included explicitly.
_EMAIL_CHARS = rf"{_WORD_CHAR}ऀ-ॣ\-"
_MAILBOX = rf"(?:[{_EMAIL_CHARS}._%+]{{1,64}}+|(?<![{_UNSPACED_SCRIPTS}])[{_UNSPACED_SCRIPTS}]{{1,64}}+)"
_HOST = rf"(?:[{_EMAIL_CHARS}]{{1,63}}+|[{_UNSPACED_SCRIPTS}]{{1,63}}+)"
_TOP_LEVEL_DOMAIN = (
    rf"(?:[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]{{2,24}}+|[{_UNSPACED_SCRIPTS}]{{2}})"
)
WORD_START = f"(?<!{_WORD_CHAR})"
WORD_END = f"(?!{_WORD_CHAR})"


@dataclass(frozen=True)
class EntityPattern:
    """A PII pattern: a non-sensitive prefix (``lead``) followed by the sensitive ``value``.

    Both are Java regexes without capturing groups.
    """

    kind: str
    value: str
    lead: str = ""

    @property
    def whole(self) -> str:
        """Anchored regex for a single mention, capturing ``lead`` and ``value`` as groups 1 and 2."""
        return f"^({self.lead})({self.value})$"


# Order matters: if several patterns match at the same position, the first takes precedence.
ENTITIES = (
    EntityPattern("email", rf"{_MAILBOX}@(?:{_HOST}\.){{1,8}}{_TOP_LEVEL_DOMAIN}"),
    EntityPattern("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})"),
    EntityPattern(
        "card",
        rf"[2-6](?:\d{{12,18}}|\d{{3}}(?:[ -]\d{{4}}){{3}}|\d{{3}}[ -]\d{{6}}[ -]\d{{5}}){_NO_MORE_DIGITS}",
    ),
    EntityPattern("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_NO_MORE_DIGITS}"),
    EntityPattern(
        "ip", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}{_NO_MORE_DIGITS}"
    ),
    EntityPattern(
        "ipv6",
        rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        lead=r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)",
    ),
    EntityPattern(
        "phone",
        rf"(?:\(\d{{3}}\) ?|\d{{3}}[-. ])\d{{3}}[-. ]\d{{4}}{_NO_MORE_DIGITS}",
        lead=r"(?:\+?1[-. ]?)?",
    ),
    EntityPattern(
        "phone",
        r"\(?\d(?:[-. ()]{0,2}\d){6,12}",
        lead=r"\+(?:[17]|\d{3}(?=[-. ])|\d\d)[-. ]?",
    ),
    EntityPattern(
        "secret",
        r"[A-Za-z0-9]{16,}+",
        lead=r"(?:AKIA|ASIA|gh[pousr]_|[sp]k_(?:live|test)_)",
    ),
    EntityPattern(
        "secret",
        r"(?![a-z]++(?:[\s.,;]|$))[\w~+/=-]++(?:\.[\w~+/=-]++)*+",
        lead="Bearer ",
    ),
    EntityPattern("secret", r'[^"\r\n]++(?="|$)', lead=f'{_ASSIGNMENT}"'),
    # Skip prose such as "the token: word", where the keyword is an ordinary noun.
    EntityPattern(
        "secret",
        _SECRET_VALUE,
        lead=rf"""(?!(?<=[Tt]he )(?:secret|token): [a-z]++\b){_ASSIGNMENT}["']?""",
    ),
)
ANY_ENTITY = "|".join(entity.lead + entity.value for entity in ENTITIES)

# A run of capitalized words is a candidate name, classified by its context cue and corpus statistics for its words.
TITLE_CUE = rf"(?:(?:{_TITLE})\.? ){{1,3}}"
GREETING_CUE = rf"(?:{_GREETING})[,:]?\s{{1,4}}+"
NAME_WORD = (
    rf"(?=\p{{Lu}})(?!(?:{_NON_NAME}){WORD_END}|{ANY_ENTITY}){_CAPITALIZED}{WORD_END}"
)
_NEXT_WORD = rf"(?: (?:[A-Z]\. ){{0,2}}(?:(?:{_PARTICLE}) ){{0,2}}{NAME_WORD})"
# The lookahead avoids checking most capitalized words against the stop word list.
NAME_RUN = (
    rf"(?:{TITLE_CUE}|{GREETING_CUE})(?:[A-Z]\. ){{0,2}}(?:(?:{_PARTICLE}) ){{0,2}}{NAME_WORD}{_NEXT_WORD}{{0,5}}"
    rf"|(?={_CAPITALIZED} (?:\p{{Lu}}|(?:{_PARTICLE}) )){NAME_WORD}{_NEXT_WORD}{{1,5}}"
)
