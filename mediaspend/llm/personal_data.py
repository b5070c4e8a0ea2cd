"""Personal data found by anchors that are expanded to whole addresses and numbers.

An Aho-Corasick automaton finds the anchors in one pass: at-signs, address
schemes and words that announce an identifier. Parsers with fixed rules then
walk from each anchor to the ends of the email address, web address or account
it belongs to and check it. Numbers need no announcing word: every run of
number characters is split into IP addresses, payment cards and phone numbers.

Kinds of spans:

* ``email``: local part, at-sign and a host name with at least one dot.
* ``ip``: four dotted numbers, each at most 255.
* ``card``: 12 to 19 digits, blanks or hyphens between them, that pass Luhn's check.
* ``phone``: ``+`` and 9 to 15 digits with the usual separators.
* ``address``: a web or messaging address that names a person or holds a
  sign-in (``mailto:``, ``tel:``, ``sip:``, ``xmpp:``, ``skype:``; ``http``,
  ``https`` and ``ftp`` only with a user before the host).
* ``account``: the value after an identifier cue such as ``iban:``,
  ``account number`` or ``token =``, of 6 characters or more with a digit.
  Tokens and secrets may have dots inside. An IBAN must also pass its check digits.

Positions are code points, ends exclusive. Spans of one kind never overlap;
spans of different kinds may. The work per text is linear in its length. Null
and empty texts have no spans.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from mediaspend.llm.corpus import map_batches, texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")

PERSON_SCHEMES = ("mailto:", "tel:", "sip:", "xmpp:", "skype:")
HOST_SCHEMES = ("http://", "https://", "ftp://")
# Words that announce an identifier; the value follows after "=", ":", "#" or blanks.
ACCOUNT_CUES = (
    "iban", "account number", "account no", "account id", "acct", "passport", "ssn", "social security number",
    "customer id", "user id", "tax id",
)
SECRET_CUES = ("token", "secret", "password", "api key", "api_key", "access key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9+][\x20().0-9+-]*[0-9]")
# Digit runs are matched whole, so a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ADDRESS_END = re.compile(r"[\s<>\"'|`]")
_HOST_PART = re.compile(r"[@/?#]")  # ends the sign-in or the host
_BEFORE_VALUE = re.compile(r"(?:[\x20\t]*+(?:[=:#]|is\b)){0,2}[\x20\t]*+[\"']?(?=[A-Za-z0-9])")
_IBAN = re.compile(r"[A-Za-z0-9]{1,34}+(?![A-Za-z0-9_/+-])(?:\x20[A-Z0-9]{2,4}(?![a-z]))*+")
_ACCOUNT = re.compile(r"[A-Za-z0-9_/+-]++")
_SECRET = re.compile(r"[A-Za-z0-9_/+-]++(?:\.[A-Za-z0-9_/+-]++)*+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_iban(value: str) -> bool:
    plain = value.replace(" ", "").upper()
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain):
        return False
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _email(text: str, at: int, free_from: int) -> tuple[int, int] | None:
    start = at
    while start > free_from and text[start - 1] in _LOCAL:
        start -= 1
    host = _HOST.match(text, at + 1) if start < at else None
    return (start, host.end()) if host else None


def _address(text: str, start: int, scheme: str, end: int) -> tuple[int, int] | None:
    value = start + len(scheme)
    while end > value and text[end - 1] in ".,;:!?)]}":
        end -= 1
    if end == value:
        return None
    if scheme in HOST_SCHEMES:
        sign = _HOST_PART.search(text, value, end)
        if not sign or sign[0] != "@" or sign.start() == value:
            return None
    return start, end


def _account(text: str, after: int, cue: str, read: dict[re.Pattern, tuple[int, int]]) -> tuple[int, int] | None:
    """``read`` holds the end of the last value of each pattern and of its last
    digit, so that a value with many cues inside is read once."""
    found = _BEFORE_VALUE.match(text, after)
    if not found:
        return None
    start = found.end()
    if cue == "iban":
        value = _IBAN.match(text, start)
        return value.span() if value and passes_iban(value[0]) else None
    pattern = _SECRET if cue in SECRET_CUES else _ACCOUNT
    end, digit = read.get(pattern, (0, 0))
    if end <= start:
        end = pattern.match(text, start).end()
        digit = next((i for i in range(end, start, -1) if text[i - 1].isdigit()), 0)
        read[pattern] = end, digit
    return (start, end) if end - start >= 6 and digit > start else None


def _numbers(text: str) -> Iterator[Span]:
    for run in _NUMBERS.finditer(text):
        lo, hi = run.span()
        for m in _IP.finditer(text, lo, hi):
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
                yield "ip", *m.span()
        if hi - lo < 9:
            continue
        for m in _CARD.finditer(text, lo, hi):
            digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() <= 37 else ""
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
        for m in _PHONE.finditer(text, lo, hi):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()


def anchors():
    """The automaton over at-signs, schemes and identifier cues."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for word in ("@", *PERSON_SCHEMES, *HOST_SCHEMES, *ACCOUNT_CUES, *SECRET_CUES):
        found.add_word(word, word)
    found.make_automaton()
    return found


def find_spans(text: str | None, automaton=None) -> list[Span]:
    """All spans of ``text`` by start, then by kind in the order of ``KINDS``."""
    if not text:
        return []
    spans = list(_numbers(text))
    free = dict.fromkeys(KINDS, 0)
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals get longer: keep the positions
        lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    stop = 0  # where the characters of an address end
    read: dict[re.Pattern, tuple[int, int]] = {}
    for last, word in (automaton or anchors()).iter(lower):
        start = last + 1 - len(word)
        if word == "@":
            kind, found = "email", _email(text, start, free["email"])
        elif word[0].isalpha() and start and text[start - 1].isalnum():
            continue
        elif word in PERSON_SCHEMES or word in HOST_SCHEMES:
            if stop <= last:
                end = _ADDRESS_END.search(text, last + 1)
                stop = end.start() if end else len(text)
            kind, found = "address", _address(text, start, word, stop)
        else:
            kind, found = "account", _account(text, last + 1, word, read)
        if found and found[0] >= free[kind]:
            spans.append((kind, *found))
            free[kind] = found[1]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (``kind``,
    ``start``, ``end``, ``value``)."""

    def step(batches):
        automaton = anchors()
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "spans": [
                    [{"kind": k, "start": a, "end": b, "value": text[a:b]} for k, a, b in find_spans(text, automaton)]
                    for text in batch["text"]
                ],
            }

    return map_batches(
        texts(docs), step, "doc_id long, spans array<struct<kind: string, start: long, end: long, value: string>>"
    )
