"""Made-up values that look like the ones they replace, as built-in expressions of a secret key."""

import hashlib
import hmac
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.llm.expressions import characters, interleave, let
from keyloom.llm.pii_patterns import (
    CASE_INSENSITIVE_KINDS,
    GIVEN_NAME,
    GIVEN_NAMES,
    GROUPED_KINDS,
    NAME,
)

# A character is replaced from the alphabet of the first class that its lower case is in.
_ALPHABETS = {
    r"\pN": "0123456789",
    "[aeiouàáâãäåèéêëìíîïòóôõöùúûü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνξπρτφχ",
    r"\p{IsArabic}": "ابتجحدرزسشعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsHan}": "山川田中木林森花月明光文天安华",
    r"\p{IsHangul}": "가나다라마바사아자하",
    r"\pL": "bcdfghjklmnprstvwz",
}
# Endings that show the gender of a name in Slavic, Greek, Icelandic and Romance languages.
_GENDER_ENDING = (
    r"(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οηα]ς|ου|[oe]v[aá]?|sk[ia]|dóttir|[ao])"
)
# Each kind's values in three parts, of which the middle one is scrambled. A card loses its check digit here.
_PART_PATTERNS = {
    "card": r"(.)(.*).()",
    "iban": r"(.{4})(.*)()",
    "email": r"()(.*)(\.[^.]+)",
    NAME: rf"()(.*?)({_GENDER_ENDING})?",
}
_DEFAULT_PART_PATTERN = r"()(.*)()"

# From this attempt on, and again after every four more, a surrogate is two characters longer than what it replaces.
_LENGTHEN_FROM_ATTEMPT = 8


@dataclass(frozen=True)
class SurrogateGenerator:
    """Draws surrogates from HMAC-SHA256 of the entity, so that without the key none can be traced back or foreseen."""

    key: bytes = field(repr=False)

    def draw(self, kind: Column, entity: Column, attempt: Column) -> Column:
        """The surrogate of an entity, without layout. Every attempt gives another, except for given names."""
        growth = F.greatest(
            F.floor((attempt - _LENGTHEN_FROM_ATTEMPT) / 4) + 1, F.lit(0)
        ).cast("int")
        longer = F.concat(F.repeat(F.left(entity, F.lit(2)), growth), entity)
        template = F.when(kind.isin("card", "iban"), entity).otherwise(longer)
        parts = F.coalesce(
            *(F.when(kind == name, own) for name, own in _PART_PATTERNS.items()),
            F.lit(_DEFAULT_PART_PATTERN),
        )
        whole = F.format_string(r"(?s)\A%s\z", parts)
        first, middle, last = (
            F.regexp_extract_all(template, whole, group)[0] for group in (1, 2, 3)
        )
        is_hex = ~kind.isin(*_PART_PATTERNS) & entity.rlike("^[0-9A-Fa-f:]+$")

        def with_check_digits(value: Column) -> Column:
            checked = F.when(kind == "card", _append_luhn_digit(value)).when(
                kind == "iban", _recompute_iban_check_digits(value)
            )
            return checked.otherwise(value)

        def by_kind(seed: Column) -> Column:
            octets = (
                F.pmod(F.xxhash64(seed, F.lit(place)), F.lit(254 if place else 223)) + 1
                for place in range(4)
            )
            scrambled = let(is_hex, lambda hex_only: _scramble(middle, seed, hex_only))
            return (
                F.when(kind == GIVEN_NAME, self._given_names()[entity])
                .when(kind == "ipv4", F.concat_ws(".", *octets))
                .otherwise(let(F.concat(first, scrambled, last), with_check_digits))
            )

        return let(
            self.sign(F.concat_ws(" ", kind, attempt.cast("string"), entity)), by_kind
        )

    def sign(self, message: Column) -> Column:
        """HMAC-SHA256 (RFC 2104) of a text, in hex."""
        block = (
            self.key if len(self.key) <= 64 else hashlib.sha256(self.key).digest()
        ).ljust(64, b"\0")
        inner, outer = (
            F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C)
        )
        return F.sha2(
            F.concat(
                outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
            ),
            256,
        )

    def _given_names(self) -> Column:
        """The names of one script and gender stand in a ring that the key orders, and each yields to the next."""
        following = {}
        for names in GIVEN_NAMES.values():
            ring = sorted(
                names, key=lambda name: hmac.digest(self.key, name.encode(), "sha256")
            )
            following.update(zip(ring, ring[1:] + ring[:1]))
        return F.str_to_map(
            F.lit(",".join(f"{name}:{other}" for name, other in following.items()))
        )


def match_format(mention: Column, surrogate: Column) -> Column:
    """The surrogate with the separators or the case of the mention's value."""
    recased = F.zip_with(characters(surrogate), characters(mention.value), _match_case)
    return (
        F.when(
            mention.kind.isin(*GROUPED_KINDS),
            interleave(F.split(mention.value, "[A-Z0-9]"), characters(surrogate)),
        )
        .when(mention.kind.isin(*CASE_INSENSITIVE_KINDS), F.array_join(recased, ""))
        .otherwise(surrogate)
    )


def _match_case(character: Column, model: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _scramble(text: Column, seed: Column, is_hex: Column) -> Column:
    def replace(character: Column, place: Column) -> Column:
        lower = F.lower(character)
        classes = [F.when(lower.between("a", "f") & is_hex, "abcdef")]
        classes += [
            F.when(lower.rlike(members), alphabet)
            for members, alphabet in _ALPHABETS.items()
        ]
        drawn = let(
            F.coalesce(*classes),
            lambda alphabet: _pick_character(alphabet, F.xxhash64(seed, place)),
        )
        return F.coalesce(_match_case(drawn, character), character)

    return F.array_join(F.transform(characters(text), replace), "")


def _pick_character(alphabet: Column, draw: Column) -> Column:
    return F.substring(alphabet, (F.pmod(draw, F.length(alphabet)) + 1).cast("int"), 1)


def _append_luhn_digit(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(characters(F.reverse(digits)), weighted),
        F.lit(0),
        lambda so_far, n: so_far + n,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _recompute_iban_check_digits(iban: Column) -> Column:
    """Recompute the two check digits after the country, by ISO 7064 MOD 97-10."""

    def shift_in(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(2)), F.lit("00"))
    return F.overlay(
        iban,
        F.format_string(
            "%02d", 98 - F.aggregate(characters(rotated), F.lit(0), shift_in)
        ),
        3,
    )
