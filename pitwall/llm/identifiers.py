"""PII types for pseudonymization: how each is detected, validated and encoded as digits.

Substituting any other digits within the same radices yields a valid value of the same type and format.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.llm.expressions import let, matches

# Scripts written without spaces between words, where a value may directly follow a letter.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}"
WORD_CHARACTER = rf"[\w[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]]"


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    interleaved = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda part, repl: F.concat_ws("", part, repl),
    )
    return F.array_join(interleaved, "")


def _extract_digits(value: Column) -> Column:
    return matches(value, "[0-9]").cast("array<int>")


def _numbers(value: Column) -> Column:
    return matches(value, "[0-9]+").cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return replace_matches(value, "[0-9]", digits.cast("array<string>"))


class Identifier:
    """Base class for PII types. `pattern` is matched at the start of a word and never spans lines."""

    name: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return F.lit(True)

    def digits(self, value: Column) -> Column:
        """Encode the identifying part of the value as an array of digits."""
        return _extract_digits(value)

    def radices(self, value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.digits(value)))

    def write(self, value: Column, digits: Column) -> Column:
        """Return the value with its identifying part replaced by `digits`."""
        return _replace_digits(value, digits)

    def reads_back(
        self, value: Column, pseudonym: Column, preceding_text: Column
    ) -> Column | None:
        """Check that the pseudonym parses like the value after `preceding_text`; None if it always does."""
        return None


class Card(Identifier):
    """A payment card number. The first digit (the network) is preserved and the check digit is recomputed."""

    name = "card"
    # Consecutive four-digit groups form a single match, which `cut` splits into card numbers.
    _GROUPS = r"\d{4}(?:(?: \d{4}){3}(?: \d{4}(?![-/]\d))*|(?:-\d{4}){3,})"
    pattern = rf"(?:[2-6](?:\d{{12,18}}|\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}})|{_GROUPS})(?!\w|\.\d)"

    def cut(self, match: Column) -> Column:
        """Split a match of more than four groups into valid cards, leftmost first, and the surrounding text."""

        def collect_card_starts(starts: Column, pos: Column) -> Column:
            is_past_last_card = pos >= F.coalesce(
                F.try_element_at(starts, F.lit(-1)) + 20, F.lit(0)
            )
            is_card = is_past_last_card & self.is_valid(F.substring(match, pos, 19))
            return F.when(is_card, F.array_append(starts, pos)).otherwise(starts)

        def split_at(boundaries: Column) -> Column:
            segment_starts = F.array_prepend(boundaries, 1)
            segment_ends = F.array_append(boundaries, F.length(match) + 1)
            return F.zip_with(
                segment_starts,
                segment_ends,
                lambda start, end: F.substring(match, start, end - start),
            )

        positions = F.sequence(F.lit(1), F.length(match) - 18, F.lit(5))
        starts = F.aggregate(
            positions, F.array().cast("array<int>"), collect_card_starts
        )
        segments = let(
            F.flatten(F.transform(starts, lambda pos: F.array(pos, pos + 19))), split_at
        )
        return F.when(
            (F.length(match) > 19) & match.rlike(rf"\A{self._GROUPS}\z"), segments
        ).otherwise(F.array(match))

    def reads_back(
        self, value: Column, pseudonym: Column, preceding_text: Column
    ) -> Column:
        """Check that no valid card number starts in the preceding groups and overlaps the pseudonym."""

        def is_card(n: Column) -> Column:
            overlapping = F.concat(
                F.right(preceding_text, n), F.left(pseudonym, 19 - n)
            )
            return (F.length(preceding_text) >= n) & self.is_valid(overlapping)

        return ~F.exists(F.lit([5, 10, 15]), is_card)

    def is_valid(self, value: Column) -> Column:
        return value.rlike(r"\A[2-6].{12,18}\z") & (
            self._luhn_remainder(_extract_digits(value)) == 0
        )

    def digits(self, value: Column) -> Column:
        return let(
            _extract_digits(value),
            lambda digits: F.slice(digits, 2, F.size(digits) - 2),
        )

    def write(self, value: Column, digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return F.array_append(
                payload,
                F.pmod(-self._luhn_remainder(F.array_append(payload, 0)), F.lit(10)),
            )

        return _replace_digits(
            value,
            let(
                F.concat(F.slice(_extract_digits(value), 1, 1), digits),
                append_check_digit,
            ),
        )

    @staticmethod
    def _luhn_remainder(digits: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            F.reverse(digits),
            lambda d, index: F.when(index % 2 == 1, doubled[d]).otherwise(d),
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


class Iban(Identifier):
    """An international bank account number. Letters are preserved and the two check digits are recomputed."""

    name = "iban"
    # Countries whose IBANs end in a full group, keyed by the number of groups after the first. Only the
    # length distinguishes the last group from a following word or number.
    _WHOLE_GROUPS = {
        3: "BE",
        4: "AT|BA|EE|KZ|LT|LU|MN|XK",
        5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
        6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
        7: "LC",
    }
    _KNOWN = "|".join(
        rf"(?:{codes})\d\d(?: [A-Z0-9]{{4}}){{{n}}}"
        for n, codes in _WHOLE_GROUPS.items()
    )
    _ANY = (
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]{0,2}\d{1,3})?)"
    )
    pattern = rf"(?=[A-Z]{{2}}\d)(?:{_KNOWN}|{_ANY})(?!\w)"

    def is_valid(self, value: Column) -> Column:
        return F.substring(value, 3, 2) == self._check_digits(value)

    def digits(self, value: Column) -> Column:
        return _extract_digits(F.substr(value, F.lit(5)))

    def write(self, value: Column, digits: Column) -> Column:
        account = _replace_digits(value, F.concat(F.lit([0, 0]), digits))
        return let(
            account, lambda iban: F.overlay(iban, self._check_digits(iban), 3, 2)
        )

    @staticmethod
    def _check_digits(value: Column) -> Column:
        rotated = matches(
            F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(2)), F.lit("00")),
            r"\w",
        )
        numbers = F.transform(
            rotated, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%02d", 98 - remainder)


class SocialSecurityNumber(Identifier):
    """A US Social Security number. Areas 000, 666 and 900-999, group 00 and serial 0000 are invalid."""

    name = "ssn"
    pattern = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!\w|-\d)"

    def digits(self, value: Column) -> Column:
        def to_zero_based(parts: Column) -> Column:
            return F.array(
                parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
            )

        return let(_numbers(value), to_zero_based)

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class Phone(Identifier):
    """A North American or international phone number. The start of the country code is preserved."""

    name = "phone"
    pattern = (
        r"(?:(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}-\d{3}-|\d{3}\.\d{3}\.|\d{3} \d{3} )\d{4}"
        r"|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
        r"|\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14})(?!\w|[.-]\d)"
    )

    def digits(self, value: Column) -> Column:
        return F.slice(_extract_digits(value), self._kept(value) + 1, F.length(value))

    def write(self, value: Column, digits: Column) -> Column:
        return _replace_digits(
            value,
            F.concat(F.slice(_extract_digits(value), 1, self._kept(value)), digits),
        )

    @staticmethod
    def _kept(value: Column) -> Column:
        return F.when(value.rlike(r"^\+[2-9]"), 2).otherwise(
            F.size(_extract_digits(value)) - 10
        )


class IpAddress(Identifier):
    """An IPv4 address: four octets from 0 to 255."""

    name = "ip"
    pattern = r"(?<!\d\.)(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})(?!\w|\.\d)"

    def is_valid(self, value: Column) -> Column:
        return F.array_max(_numbers(value)) < 256

    def digits(self, value: Column) -> Column:
        return _numbers(value)

    def radices(self, value: Column) -> Column:
        return F.lit([256] * 4)

    def write(self, value: Column, digits: Column) -> Column:
        return F.array_join(digits.cast("array<string>"), ".")


# Month names in English, German, French and Spanish.
_ENGLISH_MONTHS = "January February March April May June July August September October November December"
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
_ENGLISH_MONTHS_SHORT = " ".join(name[:3] for name in _ENGLISH_MONTHS.split())


class _DateFormat(NamedTuple):
    """A regex template with Y, M and D placeholders for the date fields, plus optional month names."""

    shape: str
    months: str = ""

    @property
    def pattern(self) -> str:
        month = f"(?:{self.months.replace(' ', '|')})" if self.months else r"\d\d?"
        return self.shape.translate(
            {ord("Y"): r"(?:19|20)\d\d", ord("M"): month, ord("D"): r"\d\d?"}
        )

    @property
    def order(self) -> str:
        return "".join(letter for letter in self.shape if letter in "YMD")


class Date(Identifier):
    """A valid calendar date from 1900 to 2099. Ambiguous slash-separated dates are parsed month first.

    A given date gets the same pseudonym in every format that can represent that pseudonym unambiguously.
    """

    name = "date"
    _LAYOUTS = (
        *map(
            _DateFormat,
            [
                "Y-M-D",
                "Y/M/D",
                "(?=(?:0?[1-9]|1[0-2])/)M/D/Y",
                "D/M/Y",
                r"D\.M\.Y",
                "D-M-Y",
            ],
        ),
        *(
            _DateFormat("M D,? Y", names)
            for names in (_ENGLISH_MONTHS, _ENGLISH_MONTHS_SHORT)
        ),
        *(
            _DateFormat("D M Y", names)
            for names in (_ENGLISH_MONTHS, _ENGLISH_MONTHS_SHORT, _FRENCH_MONTHS)
        ),
        _DateFormat(r"D\. M Y", _GERMAN_MONTHS),
        _DateFormat("D de M de Y", _SPANISH_MONTHS),
    )
    pattern = rf"(?=[\dA-S])(?:{'|'.join(layout.pattern for layout in _LAYOUTS)})(?![^\WT]|[./-]\d)"
    _FIELD = r"\d+|\p{L}{3,}"
    # The years 1900-2099 contain exactly 17 * 4297 days.
    _FIRST_DAY, _PERIODS, _PERIOD_DAYS = date(1900, 1, 1), 17, 4297

    def is_valid(self, value: Column) -> Column:
        return self._read(value)["day"].isNotNull()

    def digits(self, value: Column) -> Column:
        days = F.date_diff(self._read(value)["day"], F.lit(self._FIRST_DAY))
        return let(
            days,
            lambda n: F.array(
                (n / self._PERIOD_DAYS).cast("int"), n % self._PERIOD_DAYS
            ),
        )

    def radices(self, value: Column) -> Column:
        return F.lit([self._PERIODS, self._PERIOD_DAYS])

    def write(self, value: Column, digits: Column) -> Column:
        day = F.date_add(
            F.lit(self._FIRST_DAY), digits[0] * self._PERIOD_DAYS + digits[1]
        )

        def format_fields(style: Column) -> Column:
            def format_field(letter: Column, index: Column) -> Column:
                number = F.array(F.year(day), F.month(day), F.day(day))[
                    F.position(letter, F.lit("YMD")) - 1
                ]
                formatted = F.printf(
                    F.when(style["padded"][index], "%02d").otherwise("%d"), number
                )
                is_month_name = (letter == "M") & (style["months"] != "")
                return F.when(
                    is_month_name, F.split(style["months"], " ")[number - 1]
                ).otherwise(formatted)

            return F.transform(F.split(style["order"], ""), format_field)

        return replace_matches(
            value, self._FIELD, let(self._read(value)["style"], format_fields)
        )

    def reads_back(
        self, value: Column, pseudonym: Column, preceding_text: Column
    ) -> Column:
        styles = F.transform(
            F.array(value, pseudonym), lambda text: self._read(text)["style"]
        )
        return F.size(F.array_distinct(styles)) == 1

    def _read(self, value: Column) -> Column:
        """Parse a date into `day` (null if invalid) and `style` (its layout and which fields are `padded`)."""
        layouts = [
            F.when(
                value.rlike(rf"\A{layout.pattern}\z"), f"{layout.order}{layout.months}"
            )
            for layout in self._LAYOUTS
        ]

        def parse(layout: Column) -> Column:
            order = F.left(layout, F.lit(3))
            months = F.substr(layout, F.lit(4))
            fields = matches(value, self._FIELD)
            year, month, day = (
                F.get(fields, F.instr(order, letter) - 1) for letter in "YMD"
            )
            month = F.coalesce(
                month.try_cast("bigint"), F.array_position(F.split(months, " "), month)
            )
            # Treat two-digit fields as zero-padded unless the date has a month name or a single-digit field.
            padded_by_default = (months == "") & ~value.rlike(r"\b\d\b")
            padded = F.transform(
                fields, lambda field: field.startswith("0") | padded_by_default
            )
            style = F.struct(
                order.alias("order"), months.alias("months"), padded.alias("padded")
            )
            return F.struct(
                F.concat_ws("-", year, month, day).try_cast("date").alias("day"),
                style.alias("style"),
            )

        return let(F.coalesce(*layouts), parse)


class _AlphanumericIdentifier(Identifier):
    """An identifier whose letters and digits are each replaced with a character from the same alphabet.

    The prefix matching `lead`, the suffix matching `tail` and characters outside `alphabets` are preserved.
    """

    lead, tail = "^", "$"
    # Each alphabet is an inclusive range, given by its first and last character.
    alphabets = ("09", "az", "AZ")

    def digits(self, value: Column) -> Column:
        return F.transform(
            self._codes(value),
            lambda code_point: code_point - self._alphabet(code_point)[0],
        )

    def radices(self, value: Column) -> Column:
        return F.transform(
            self._codes(value), lambda code_point: self._alphabet(code_point)[1]
        )

    def write(self, value: Column, digits: Column) -> Column:
        def to_char(code_point: Column, digit: Column) -> Column:
            return F.decode(
                F.unhex(F.format_string("%04x", self._alphabet(code_point)[0] + digit)),
                "UTF-16BE",
            )

        prefix, suffix = (
            F.regexp_extract(value, pattern, 0) for pattern in (self.lead, self.tail)
        )
        middle = replace_matches(
            self._middle(value),
            self._letter,
            F.zip_with(self._codes(value), digits, to_char),
        )
        return F.concat(prefix, middle, suffix)

    @property
    def _letter(self) -> str:
        return f"[{''.join(f'{first}-{last}' for first, last in self.alphabets)}]"

    def _middle(self, value: Column) -> Column:
        return F.regexp_replace(value, f"{self.lead}|{self.tail}", "")

    def _codes(self, value: Column) -> Column:
        return F.transform(
            matches(self._middle(value), self._letter),
            lambda character: F.ascii(character),
        )

    def _alphabet(self, code_point: Column) -> Column:
        """Return the first code point and the size of the alphabet containing `code_point`."""
        spans = [
            [ord(first), ord(last) - ord(first) + 1]
            for first, last in sorted(self.alphabets)
        ]
        spans_col = F.from_json(F.lit(str(spans)), "array<array<int>>")
        return F.element_at(F.filter(spans_col, lambda span: span[0] <= code_point), -1)


class Email(_AlphanumericIdentifier):
    """An email address. Punctuation and the top-level domain are preserved."""

    name = "email"
    _MAILBOX = rf"{WORD_CHARACTER}[{WORD_CHARACTER}.%+-]{{0,127}}+|(?<!\p{{L}})[{_UNSPACED_SCRIPTS}]{{1,64}}+"
    _TOP_LEVEL = r"[A-Za-z]{2,24}(?![\p{Lu}\p{Ll}])|\p{L}{2,24}(?!\p{L})"
    pattern = rf"(?:{_MAILBOX})@(?:[\p{{L}}\d-]{{1,63}}\.){{1,8}}(?:{_TOP_LEVEL})"
    tail = r"\.\p{L}+$"
    # Also covers accented Latin, Greek, Cyrillic, Hebrew, Arabic, Hiragana, Katakana, Han and Hangul.
    alphabets = (
        *_AlphanumericIdentifier.alphabets,
        *"ÀÖ Øö øſ ΑΡ ΣΩ άώ ЀЯ аџ את ءي ぁゖ ァヺ 一龥 가힣".split(),
    )


class Ipv6Address(_AlphanumericIdentifier):
    """An IPv6 address, either in full or compressed with `::` if its first group has four digits."""

    name = "ipv6"
    _GROUP = r"\p{XDigit}{1,4}"
    _SHORTENED = rf"\p{{XDigit}}{{4}}(?::{_GROUP}){{0,5}}:(?::{_GROUP}){{1,6}}"
    pattern = (
        rf"(?=[A-Fa-f:]{{0,39}}\d)(?:{_GROUP}(?::{_GROUP}){{7}}|{_SHORTENED})(?!\w|:\w)"
    )
    alphabets = ("09", "af", "AF")


class AccessKey(_AlphanumericIdentifier):
    """An AWS access key ID or GitHub token, detected by its prefix."""

    name = "access_key"
    pattern = r"(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})(?!\w)"
    lead = "^.{4}"


class Password(_AlphanumericIdentifier):
    """A secret containing a digit and assigned to a name like `password` or `token`. Punctuation is preserved."""

    name = "password"
    _NAME = r"(?i:(?:[a-z]{1,32}_){0,4}(?:api[_-]?key|passwd|password|secret|token))"
    _ASSIGNMENT = rf"""{_NAME}["']? ?[:=] ?["']?"""
    pattern = rf"{_ASSIGNMENT}(?=[!#-&(-/:-~]*+\d)[!#-&(-~]{{8,}}+"
    lead = f"^{_ASSIGNMENT}"
    # Keep a-f separate so that hex values get hex pseudonyms.
    alphabets = ("09", "af", "gz", "AF", "GZ")


# In priority order: if two types match at the same position, the earlier one takes precedence.
ALL_KINDS = (
    Email(),
    Password(),
    AccessKey(),
    Ipv6Address(),
    Iban(),
    Card(),
    SocialSecurityNumber(),
    Date(),
    IpAddress(),
    Phone(),
)
