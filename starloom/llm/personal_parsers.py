"""PII detectors, each defined by its anchor strings and a parser that expands an anchor into a span.

A parser takes the text, the anchor's start and end offsets, and a lower bound for backward scans. It
returns ``(start, end, is_valid)``. The search for the detector's next anchor resumes at ``end``, so
substrings of a span that fails validation are not retried.
"""

import string
from collections.abc import Callable, Container, Sequence
from typing import NamedTuple

from starloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

ParseResult = tuple[int, int, bool]

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = _LETTERS | _DIGITS
_UPPERCASE_AND_DIGITS = _DIGITS | set(string.ascii_uppercase)
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_KEY_CHARS = _DOMAIN_LABEL_CHARS | {"_"}
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-._~+/=!@#$%^&*")

_PLUS_DIGITS = tuple("+" + digit for digit in string.digits)
_OBFUSCATED_AT_SIGNS = ("[at]", "(at)", "{at}")
_OBFUSCATED_DOTS = (".", "[dot]", "(dot)", "{dot}", " [dot] ", " (dot) ", " {dot} ")

# Words allowed between a context keyword and its identifier, as in "account no. 12345678".
_NUMBER_WORDS = ("number", "num", "no", "nr", "id", "is")

# Access key prefixes used by cloud and code hosting providers, mapped to the full key length.
_KEY_LENGTHS = {"AKIA": 20, "AIza": 39, "ghp_": 40}

# Digit groupings of printed card numbers, and the prefixes of the major card networks.
_CARD_LAYOUTS = ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4))
_CARD_PREFIXES = ("22", "23", "24", "25", "26", "27", "3", "4", "5", "6")

# URL paths and query parameters that identify an individual.
_PERSONAL_PATHS = ("/~", "/@", "/user/", "/users/", "/profile/", "/people/")
_PERSONAL_PARAMETERS = frozenset(
    (
        "email",
        "user",
        "username",
        "user_id",
        "uid",
        "token",
        "access_token",
        "key",
        "password",
        "session",
    )
)


class Detector(NamedTuple):
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], ParseResult]


def _parse_email(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse an email address: a local part, an at sign and at least two domain labels."""
    start = _scan_backward(text, anchor_start, _LOCAL_PART_CHARS, min_start)
    end, labels = _scan_groups(text, anchor_end, _DOMAIN_LABEL_CHARS, (".",))
    return start, end, start < anchor_start and len(labels) > 1


def _parse_obfuscated_email(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse an email address obfuscated to evade crawlers, such as ``name [at] example [dot] org``."""
    local_part_end = _scan_backward(text, anchor_start, " ", min_start)
    start = _scan_backward(text, local_part_end, _LOCAL_PART_CHARS, min_start)
    end, labels = _scan_groups(
        text,
        _scan_forward(text, anchor_end, " "),
        _DOMAIN_LABEL_CHARS,
        _OBFUSCATED_DOTS,
    )
    return start, end, start < local_part_end and len(labels) > 1


def _parse_ipv4(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets of at most 255."""
    end, parts = _scan_groups(text, anchor_start, _DIGITS, (".",), most=4)
    octets = (part.lstrip("0") for part in parts)
    return (
        anchor_start,
        end,
        len(parts) == 4 and all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_card(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse a Luhn-valid card number of 14 to 19 digits, optionally separated by single spaces or dashes."""
    end, groups = _scan_groups(text, anchor_start, _DIGITS, (" ", "-"))
    return anchor_start, end, _is_valid_card("".join(groups))


def _parse_embedded_card(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse a card number that ``_parse_card`` misses due to an adjacent number, such as an expiry date.

    It must be contiguous or have a known layout and prefix, to avoid false positives on lists of years.
    """
    _, groups = _scan_groups(text, anchor_start, _DIGITS, (" ", "-"), most=5)
    follows_number = (
        anchor_start > 1
        and text[anchor_start - 1] in " -"
        and text[anchor_start - 2] in _DIGITS
    )
    sizes = tuple(map(len, groups))
    layouts = _CARD_LAYOUTS if text.startswith(_CARD_PREFIXES, anchor_start) else ()
    num_card_groups = next(
        (len(layout) for layout in layouts if sizes[: len(layout)] == layout), 1
    )
    if (follows_number or num_card_groups < len(groups)) and _is_valid_card(
        "".join(groups[:num_card_groups])
    ):
        return (
            anchor_start,
            anchor_start + sum(sizes[:num_card_groups]) + num_card_groups - 1,
            True,
        )
    return anchor_start, anchor_start + sizes[0], False


def _parse_phone(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse an international phone number: a plus sign and 10 to 15 digits."""
    end, num_digits = _scan_phone_digits(text, anchor_start + 1)
    return anchor_start, end, 10 <= num_digits <= 15


def _parse_embedded_phone(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse a phone number followed by another number, ending at the last space within 10 to 15 digits."""
    end, _ = _scan_phone_digits(text, anchor_start + 1)
    phone_parts, num_digits = [], 0
    for part in text[anchor_start:end].split(" "):
        if num_digits + _count_digits(part) > 15:
            return (
                anchor_start,
                anchor_start + len(" ".join(phone_parts).rstrip(" ().-")),
                num_digits >= 10,
            )
        phone_parts.append(part)
        num_digits += _count_digits(part)
    return anchor_start, end, False


def _parse_local_phone(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse a phone number of 7 to 15 digits after a context keyword."""
    start = _find_value_start(text, anchor_end)
    end, num_digits = _scan_phone_digits(text, start)
    return (
        start,
        end,
        7 <= num_digits <= 15 and _is_whole_word(text, anchor_start, anchor_end),
    )


def _parse_iban(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse an IBAN after a keyword: the longest run of groups with 15 to 34 characters that passes mod-97."""
    start = _find_value_start(text, anchor_end)
    end, groups = _scan_groups(text, start, _UPPERCASE_AND_DIGITS, (" ",), most=9)
    while groups:
        iban = "".join(groups)
        if 15 <= len(iban) <= 34 and iban[:2].isalpha():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return start, start + len(" ".join(groups)), True
        groups.pop()
    return start, end, False


def _parse_account(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse an identifier of up to 34 characters, with at least six digits, after a context keyword."""
    start = _find_value_start(text, anchor_end)
    end, _ = _scan_groups(text, start, _ALPHANUMERIC, ("-",))
    if text[start:end].isdigit():
        end, _ = _scan_groups(text, start, _DIGITS, (" ",), most=6)
    return (
        start,
        end,
        end - start <= 34
        and _count_digits(text[start:end]) >= 6
        and _is_whole_word(text, anchor_start, anchor_end),
    )


def _parse_secret(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse a secret assigned to a keyword: at least eight characters, either quoted or containing a digit."""
    operator_pos = _scan_forward(text, anchor_end, "\"' ")
    if not text.startswith(("=", ":"), operator_pos):
        return anchor_start, anchor_end, False
    start = _scan_forward(text, operator_pos + 1, "\"' ")
    end = _scan_forward(text, start, _SECRET_CHARS)
    is_quoted = text[start - 1] in "\"'" and text.startswith(text[start - 1], end)
    if not is_quoted:
        end = _scan_backward(text, end, ".", start)
    return (
        start,
        end,
        end - start >= 8 and (is_quoted or _count_digits(text[start:end]) > 0),
    )


def _parse_access_key(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse an access key with a known provider prefix and the expected length for that prefix."""
    end = _scan_forward(text, anchor_end, _KEY_CHARS)
    return (
        anchor_start,
        end,
        end - anchor_start == _KEY_LENGTHS.get(text[anchor_start:anchor_end])
        and not text[anchor_start - 1 : anchor_start].isalnum(),
    )


def _parse_personal_url(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse a URL, accepting it only if it has credentials, a profile path or a personal query parameter."""
    start = _scan_backward(text, anchor_start, _LETTERS, min_start)
    end = _scan_backward(
        text, _scan_forward(text, anchor_end, _URL_CHARS), ".,;:!?", anchor_end
    )
    location, _, query = text[anchor_end:end].lower().partition("?")
    is_personal = (
        "@" in location.partition("/")[0]
        or any(path in location for path in _PERSONAL_PATHS)
        or any(
            parameter.partition("=")[0] in _PERSONAL_PARAMETERS
            for parameter in query.split("&")
        )
    )
    return start, end, start < anchor_start and is_personal


def _parse_street_address(
    text: str, anchor_start: int, anchor_end: int, min_start: int
) -> ParseResult:
    """Parse a street address: a house number, one to three capitalised words and a capitalised street suffix."""
    end = anchor_start
    for num_words in range(4):
        start = _scan_backward(text, end, _ALPHANUMERIC, min_start)
        if num_words and start < end <= start + 6 and text[start] in _DIGITS:
            return (
                start,
                anchor_end,
                text[anchor_start + 1].isupper()
                and _is_whole_word(text, anchor_start + 1, anchor_end),
            )
        if start in (min_start, end) or text[start].islower() or text[start - 1] != " ":
            break
        end = start - 1
    return anchor_start, anchor_end, False


def _scan_forward(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: Container[str], min_start: int) -> int:
    while pos > min_start and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    start: int,
    allowed: Container[str],
    separators: Sequence[str],
    most: int | None = None,
) -> tuple[int, list[str]]:
    """Scan groups of allowed characters delimited by single separators. Return the end offset and the groups."""
    end, groups = start, []
    while (
        len(groups) != most
        and (group_end := _scan_forward(text, start, allowed)) > start
    ):
        groups.append(text[start:group_end])
        end = group_end
        start = end + next(
            (
                len(separator)
                for separator in separators
                if text.startswith(separator, end)
            ),
            0,
        )
    return end, groups


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    end = _scan_backward(text, _scan_forward(text, start, _PHONE_CHARS), " ().-", start)
    return end, _count_digits(text[start:end])


def _is_valid_card(digits: str) -> bool:
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _count_digits(text: str) -> int:
    return sum(char in _DIGITS for char in text)


def _is_whole_word(text: str, start: int, end: int) -> bool:
    return not text[start - 1 : start].isalpha() and not text[end : end + 1].isalpha()


def _find_value_start(text: str, pos: int) -> int:
    for _ in range(3):
        pos = _scan_forward(text, pos, " :#=._")
        word = text[pos : pos + 7]
        word = word[: _scan_forward(word, 0, _LETTERS)]
        if (
            word.lower() not in _NUMBER_WORDS
            or text[pos + len(word) : pos + len(word) + 1] in _DIGITS
        ):
            break
        pos += len(word)
    return pos


DETECTORS = {
    "email": Detector(["@"], _parse_email),
    "ip": Detector(string.digits, _parse_ipv4),
    "card": Detector(string.digits, _parse_card),
    "phone": Detector(_PLUS_DIGITS, _parse_phone),
    "run_on_card": Detector(string.digits, _parse_embedded_card),
    "run_on_phone": Detector(_PLUS_DIGITS, _parse_embedded_phone),
    "masked_email": Detector(_OBFUSCATED_AT_SIGNS, _parse_obfuscated_email),
    "url": Detector(["://"], _parse_personal_url),
    "street": Detector(
        [" street", " avenue", " road", " boulevard", " lane"], _parse_street_address
    ),
    "local_phone": Detector(
        ["tel", "telephone", "phone", "mobile", "fax"], _parse_local_phone
    ),
    "iban": Detector(["iban"], _parse_iban),
    "account": Detector(
        ["account", "acct", "ssn", "social security", "passport", "customer", "tax"],
        _parse_account,
    ),
    "secret": Detector(
        ["token", "password", "passwd", "secret", "api_key", "apikey", "access_key"],
        _parse_secret,
    ),
    "access_key": Detector(
        [prefix.lower() for prefix in _KEY_LENGTHS], _parse_access_key
    ),
}
