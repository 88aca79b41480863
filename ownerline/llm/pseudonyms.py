"""Replace personal data (PII) with format-preserving pseudonyms.

Candidates are validated first: cards by the Luhn check, IBANs by the mod-97 checksum, dates against the calendar. Each
is then permuted under a secret key among the valid values of its format. Equal values get equal pseudonyms in all
documents, regardless of punctuation, and different values never collide. No lookup table is stored or shuffled, and
anyone with the key can restore the text.
"""

import re
import unicodedata
from calendar import monthrange
from collections.abc import Callable, Iterable, Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from ownerline.llm.format_cipher import FormatPreservingCipher
from ownerline.llm.tasks import map_texts

_YEARS = range(1900, 2100)
_MONTHS = "January February March April May June July August September October November December".split()
_DAY = r"(?P<day>\d\d?)"
_MONTH = r"(?P<month>\d\d?)"
_YEAR = r"(?P<year>\d{4})"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
# Supported date formats. The first that gives a valid date is used, so ambiguous slash dates are parsed month first.
_DATE_PATTERNS = (
    *(f"{_YEAR}{sep}{_MONTH}{sep}{_DAY}" for sep in "-/"),
    *(f"{_MONTH}{sep}{_DAY}{sep}{_YEAR}" for sep in "-/"),
    *(f"{_DAY}{sep}{_MONTH}{sep}{_YEAR}" for sep in ("-", "/", r"\.")),
    f"{_DAY} {_MONTH_NAME} {_YEAR}",
    f"{_MONTH_NAME} {_DAY},? {_YEAR}",
)
# Months and days are permuted within these ranges to preserve digit counts and avoid adding day/month ambiguity.
_MONTH_RANGES = (range(1, 10), range(10, 13))
_DAY_RANGES = (range(1, 10), range(10, 13), range(13, 32))
# Country codes by IBAN length (ISO 13616). The length distinguishes the last group from a following word.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN_PATTERNS = [
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
] + [
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)"
]
# Valid IPv4 octet values by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SUBSCRIBER_DIGITS = 10
_DOMAIN = re.compile(r"@(?:[^\W_][\w-]*+\.)+(?:[A-Za-z]{2,}|[^\W\d_]{2,})")
# A long email local part is permuted in blocks of this many symbols.
_LOCAL_PART_BLOCK_SIZE = 64


def _extract_digits(value: str) -> list[str]:
    return re.findall("[0-9]", value)


def _replace_symbols(value: str, pattern: str, symbols: Iterable[str]) -> str:
    """Replace each match of ``pattern`` with the next symbol, preserving punctuation."""
    replacements = iter(symbols)
    return re.sub(pattern, lambda _: next(replacements), value)


def _luhn_digit(payload: list[str]) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - pos % 2), 10))
            for pos, digit in enumerate(payload[::-1])
        )
        % 10
    )


def _pseudonymise_card(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Pseudonymise a card number, keeping the first digit (the card type) and recomputing the check digit."""
    first, *middle, check_digit = _extract_digits(value)
    if _luhn_digit([first, *middle]) != check_digit:
        return None
    payload = [first, *cipher.symbols(middle, [digits] * len(middle), f"card {first}")]
    return _replace_symbols(value, "[0-9]", [*payload, _luhn_digit(payload)])


def _pseudonymise_iban(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Pseudonymise an IBAN, keeping the country code and recomputing the check digits."""
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]

    def build_iban(symbols: str) -> str:
        remainder = (
            int("".join(str(int(symbol, 36)) for symbol in f"{symbols}{country}00"))
            % 97
        )
        return f"{country}{98 - remainder:02d}{symbols}"

    if build_iban(account) != compact:
        return None
    alphabets = [digits if symbol.isdigit() else ascii_uppercase for symbol in account]
    return _replace_symbols(
        value,
        "[^ ]",
        build_iban("".join(cipher.symbols(account, alphabets, f"iban {country}"))),
    )


def _pseudonymise_ssn(value: str, cipher: FormatPreservingCipher) -> str | None:
    def is_valid_ssn(symbols: list[str]) -> bool:
        return bool(
            re.fullmatch(r"(?!000|666|9)...(?!00)..(?!0000)....", "".join(symbols))
        )

    if not is_valid_ssn(number := _extract_digits(value)):
        return None
    return _replace_symbols(
        value,
        "[0-9]",
        cipher.symbols(number, [digits] * len(number), "ssn", is_valid_ssn),
    )


def _pseudonymise_phone(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Permute the last ten digits and keep the country code, so a number maps consistently with or without it."""
    number = _extract_digits(value)
    country = re.match(r"\+(\d{1,3}\b|\d)", value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_length = max(
        len(number) - _SUBSCRIBER_DIGITS, len(country[1]) if country else 0
    )
    subscriber = cipher.symbols(
        number[prefix_length:], [digits] * (len(number) - prefix_length), "phone"
    )
    return _replace_symbols(value, "[0-9]", number[:prefix_length] + subscriber)


def _pseudonymise_ip_address(value: str, cipher: FormatPreservingCipher) -> str | None:
    parts = value.split(".")
    octets = list(map(int, parts))
    alphabets = [_OCTETS[len(part)] for part in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.symbols(octets, alphabets, "ip")))


def _is_valid_date(parts: list[int]) -> bool:
    year, month, day = parts
    return (
        year in _YEARS and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
    )


def _pseudonymise_date(value: str, cipher: FormatPreservingCipher) -> str | None:
    """Permute the parsed date, so it maps consistently across date formats."""
    for match in filter(
        None, (re.fullmatch(pattern, value) for pattern in _DATE_PATTERNS)
    ):
        fields = {name: match[name] for name in ("year", "month", "day")}
        parts = [
            int(text) if text.isdigit() else _MONTHS.index(text) + 1
            for text in fields.values()
        ]
        if _is_valid_date(parts):
            part_ranges = zip(parts, ([_YEARS], _MONTH_RANGES, _DAY_RANGES))
            alphabets = [
                next(alphabet for alphabet in ranges if part in alphabet)
                for part, ranges in part_ranges
            ]
            permuted = dict(
                zip(fields, cipher.symbols(parts, alphabets, "date", _is_valid_date))
            )
            formatted = (
                (
                    str(permuted[name]).zfill(len(text))
                    if text.isdigit()
                    else _MONTHS[permuted[name] - 1]
                )
                for name, text in match.groupdict().items()
            )
            return _replace_symbols(value, r"\w+", formatted)
    return None


def _character_class(symbol: str) -> tuple:
    """Return the properties a substitute must share: Unicode category, script and whether its case swap round-trips."""
    has_other_case = (
        symbol != (swapped := symbol.swapcase())
        and len(swapped) == 1
        and swapped.swapcase() == symbol
    )
    return (
        unicodedata.category(symbol),
        unicodedata.name(symbol, "").partition(" ")[0],
        has_other_case,
    )


def _alphabet_of(symbol: str) -> list[str]:
    """Return the symbols of the same character class within the same block of 128 code points."""
    if symbol.isascii():
        return list(digits if symbol.isdigit() else ascii_lowercase)
    block_start = ord(symbol) // 128 * 128
    char_class = _character_class(symbol)
    return [
        char
        for char in map(chr, range(block_start, block_start + 128))
        if _character_class(char) == char_class
    ]


def _is_local_part_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _pseudonymise_local_part(
    local_part: str, domain: str, cipher: FormatPreservingCipher
) -> str:
    """Permute the letters and digits of any script within their character class, preserving case."""
    positions = [
        pos for pos, char in enumerate(local_part) if _is_local_part_char(char)
    ]
    result = list(local_part)
    for offset in range(0, len(positions), _LOCAL_PART_BLOCK_SIZE):
        block = positions[offset : offset + _LOCAL_PART_BLOCK_SIZE]
        symbols = [
            (
                local_part[i].lower()
                if local_part[i].lower().upper() == local_part[i]
                else local_part[i]
            )
            for i in block
        ]
        permuted = cipher.symbols(
            symbols,
            list(map(_alphabet_of, symbols)),
            f"email {domain.lower()} {offset}",
        )
        for pos, old, new in zip(block, symbols, permuted):
            result[pos] = new if local_part[pos] == old else new.upper()
    return "".join(result)


def _find_email_addresses(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield the start, @ and end offsets of each email address, scanning outwards from the @ with no length limit."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = local_part_start = domain.start()
        while start > cursor and (
            _is_local_part_char(prev_char := text[start - 1]) or prev_char in "._%+-"
        ):
            # Caseless scripts often have no spaces either, so treat a switch to Latin letters as the address start.
            if unicodedata.category(prev_char) == "Lo" and text[start] in ascii_letters:
                break
            start -= 1
            local_part_start = (
                start if _is_local_part_char(prev_char) else local_part_start
            )
        if local_part_start < domain.start():
            yield local_part_start, domain.start(), (cursor := domain.end())


# Maps each PII kind to its candidate regex and a handler that returns the pseudonym, or None if the match is invalid.
_PII_HANDLERS: dict[
    str, tuple[str, Callable[[str, FormatPreservingCipher], str | None]]
] = {
    "iban": ("(?=[A-Z]{2}\\d)(?:" + "|".join(_IBAN_PATTERNS) + ")", _pseudonymise_iban),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{5}|-\d{6}-\d{5})",
        _pseudonymise_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "date": (
        "|".join(re.sub(r"\?P<\w+>", "?:", pattern) for pattern in _DATE_PATTERNS),
        _pseudonymise_date,
    ),
    "ip": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    "phone": (
        r"(?:\+1[ -]?)?(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4}|\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){5,12}",
        _pseudonymise_phone,
    ),
}
# A candidate must not be part of a longer word or number. A date may be followed by the time part of a timestamp.
_PII_CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?<!\d\.)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_HANDLERS.items())
    + r")(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))",
    re.ASCII,
)
# Every candidate contains a digit within this many characters of its start.
_ANCHOR = re.compile("[0-9]")
_LONGEST_LEAD = len("September ")
_PREFILTER_PATTERN = "[0-9@]"
_RESULT_SCHEMA = "text string, spans array<struct<kind: string, start: bigint, end: bigint, pseudonym: string>>"


def _find_number_and_date_spans(
    text: str, offset: int, stop: int, cipher: FormatPreservingCipher
) -> Iterator[tuple[str, int, int, str]]:
    """Yield the number and date spans in ``text[offset:stop]``. Only positions near a digit need to be checked."""
    cursor = offset
    for anchor in _ANCHOR.finditer(text, offset, stop):
        for start in range(max(cursor, anchor.start() - _LONGEST_LEAD), anchor.end()):
            match = _PII_CANDIDATE_PATTERN.match(text, start, stop)
            cursor = start + 1
            if match and (
                pseudonym := _PII_HANDLERS[match.lastgroup][1](match[0], cipher)
            ):
                yield match.lastgroup, start, (cursor := match.end()), pseudonym
                break


def replace_personal_data(
    text: str, cipher: FormatPreservingCipher
) -> tuple[str, list[tuple[str, int, int, str]]]:
    """Return the pseudonymised text and its ``(kind, start, end, pseudonym)`` spans, with offsets into the input."""
    spans, cursor = [], 0
    for start, at_pos, end in _find_email_addresses(text):
        spans += _find_number_and_date_spans(text, cursor, start, cipher)
        if (
            local_part := _pseudonymise_local_part(
                text[start:at_pos], text[at_pos + 1 : end], cipher
            )
        ) != text[start:at_pos]:
            spans.append(("email", start, end, local_part + text[at_pos:end]))
        cursor = end
    spans += _find_number_and_date_spans(text, cursor, len(text), cipher)
    chunks, cursor = [], 0
    for _, start, end, pseudonym in spans:
        chunks += [text[cursor:start], pseudonym]
        cursor = end
    return "".join([*chunks, text[cursor:]]), spans


def pseudonymise(docs: DataFrame, key: bytes, inverse: bool = False) -> DataFrame:
    """Pseudonymise PII in ``text`` and add ``pii_spans``, overwriting any existing column of that name.

    Replaces card numbers, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates from 1900 to 2099
    and email local parts of any script and length. A span is ``kind, start, end, pseudonym``, with offsets in code
    points of the input, and its pseudonym always differs from the original value. With ``inverse``, the same key
    restores the originals.

    Texts without PII, including null and empty ones, are unchanged; long texts are searched in full. All other
    columns, null IDs and duplicate rows pass through. Empty input returns no rows.
    """
    cipher = FormatPreservingCipher(key, inverse)

    def pseudonymise_text(text: str) -> tuple[str | None, list[tuple]]:
        new_text, spans = replace_personal_data(text, cipher)
        return new_text if spans else None, spans

    with_spans = docs.withColumn(
        "pii_spans",
        map_texts(pseudonymise_text, _RESULT_SCHEMA, "text", _PREFILTER_PATTERN),
    )
    return with_spans.withColumns(
        {
            "text": coalesce("pii_spans.text", "text"),
            "pii_spans": col("pii_spans.spans"),
        }
    )
