"""Finding personal data and secrets in a text, with built-in expressions only."""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.llm.expressions import let

# Common given names, by script and by the gender that usually bears them.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Isabel
        Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Olivia Patricia Priya Sabine
        Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John
        José Joseph Juan Klaus Luis Manuel Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Thomas
        William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}
# Forms of address after which capitalized words are a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

GIVEN_NAME, NAME = "given_name", "name"
# Kinds whose spaces and punctuation are only layout, and kinds whose case is.
GROUPED_KINDS = ("card", "iban", "phone", "ssn")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", NAME)


@dataclass(frozen=True)
class PiiPattern:
    """A mention is a ``lead``, which stays, and a ``value``, which is replaced. Neither may capture groups."""

    kind: str
    value: str
    lead: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_SECRET_PREFIX = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)["']? {0,3}[:=] {0,3}["']?"""

PATTERNS = (
    PiiPattern(
        "email", r"[\pL\pN][\pL\pM\pN._%+-]{0,63}+@(?:[\pL\pN-]{1,63}\.){1,8}\pL{2,24}"
    ),
    PiiPattern("secret", r"""(?=\S{0,3}[\pL\pN])[^\s"',;]{6,}+""", _SECRET_PREFIX),
    PiiPattern(
        "access_key",
        r"[A-Za-z0-9][A-Za-z0-9_-]{15,}+",
        r"A[KS]IA|gh[oprsu]_|sk-|xox[abp]-",
    ),
    PiiPattern("iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    PiiPattern("card", r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}"),
    PiiPattern("ssn", r"\d{3}-\d\d-\d{4}"),
    PiiPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    PiiPattern(
        "ipv6",
        rf"[0-9A-Fa-f]{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
    ),
    PiiPattern(
        "phone", r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}", r"\+(?:\d{1,3}[ .-]|\d)"
    ),
    PiiPattern("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
)

_BEGIN, _END = r"(?<![\pL\pN])", r"(?![\pL\pN])"
_ALL_GIVEN_NAMES = sorted(chain(*GIVEN_NAMES.values()))
_CAPITALIZED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_GIVEN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_BEGIN}"
    rf"(?:{_TITLE}(?: {_CAPITALIZED})?|{_GIVEN})(?: {_GIVEN})? {_CAPITALIZED}{_END}"
)
_STRUCTURED = "|".join(f"(?:{pattern.lead})(?:{pattern.value})" for pattern in PATTERNS)
# A word of prose with the space after it. None of PATTERNS can begin inside one.
_PLAIN_WORD = r"\p{Ll}+[,.]?\s(?![ :=])"


def _build_scanner_regex(wanted: str, skipped: str) -> str:
    """A pattern whose matches cover a text: each is a gap, in group 1, and whatever is ``wanted`` after it, in group 2.

    Nothing wanted may begin in what is ``skipped`` or in the middle of a word, so it is not tried there.
    """
    return rf"(?s)\G((?:{skipped}|(?!{wanted})(?:[\pL\pN]+|.))*+)({wanted})?"


_PERSON_SCANNER = _build_scanner_regex(_PERSON, r"\P{Lu}+")
_VALUE_SCANNER = _build_scanner_regex(f"{_BEGIN}(?:{_STRUCTURED}){_END}", _PLAIN_WORD)
_VALUE_AND_WORD_SCANNER = _build_scanner_regex(
    f"{_BEGIN}(?:{_STRUCTURED}|{_CAPITALIZED}){_END}", _PLAIN_WORD
)


def find_mentions(text: Column) -> Column:
    """A struct of ``mentions`` and the ``gaps`` around them, which interleaved give the text again.

    A mention has a ``kind``, its ``lead`` and ``value``, and the ``entity``: the value without its layout, which is the
    same wherever the same thing is meant. A person is known by a title or a given name before a capitalized word, and
    each word of the name is then a mention anywhere in that text. Other capitalized words there have a null kind.
    """

    def matches(scanner: str) -> Column:
        return F.array_remove(F.regexp_extract_all(text, F.lit(scanner), 2), "")

    def cut(scanner: str, names: Column) -> Column:
        def around(found: Column) -> Column:
            gaps = F.when(
                F.size(found) > 0, F.regexp_extract_all(text, F.lit(scanner), 1)
            ).otherwise(F.array(text))
            mentions = F.transform(found, lambda match: _parse_mention(match, names))
            return F.struct(mentions.alias("mentions"), gaps.alias("gaps"))

        return let(matches(scanner), around)

    def given(names: Column) -> Column:
        return F.when(F.size(names) > 0, cut(_VALUE_AND_WORD_SCANNER, names)).otherwise(
            cut(_VALUE_SCANNER, names)
        )

    words = F.flatten(
        F.transform(matches(_PERSON_SCANNER), lambda person: F.split(person, r"\.? "))
    )
    return let(F.array_except(words, F.lit(TITLES)), given)


def _parse_mention(match: Column, names: Column) -> Column:
    def mention(kind: Column, lead: Column, value: Column, entity: Column) -> Column:
        return F.struct(
            kind.alias("kind"),
            lead.alias("lead"),
            value.alias("value"),
            entity.alias("entity"),
        )

    def structured(pattern: PiiPattern) -> Column:
        whole = rf"\A({pattern.lead})({pattern.value})\z"
        lead, value = (F.regexp_extract(match, whole, group) for group in (1, 2))
        entity = _normalize_value(pattern.kind, value)
        return F.when(
            match.rlike(whole), mention(F.lit(pattern.kind), lead, value, entity)
        )

    is_given = match.isin(_ALL_GIVEN_NAMES)
    kind = F.when(
        F.array_contains(names, match), F.when(is_given, GIVEN_NAME).otherwise(NAME)
    )
    word = mention(
        kind,
        F.lit(""),
        match,
        F.when(is_given, match).otherwise(_normalize_value(NAME, match)),
    )
    return F.coalesce(*map(structured, PATTERNS), word)


def _normalize_value(kind: str, value: Column) -> Column:
    if kind in GROUPED_KINDS:
        return F.regexp_replace(value, "[^A-Z0-9]", "")
    return F.lower(value) if kind in CASE_INSENSITIVE_KINDS else value
