"""Personal data in texts, found from cues.

An Aho-Corasick automaton reports every at-sign, plus sign, digit, URL scheme and
account word in one pass over a text. At each such anchor a small parser works
out where the address or number begins and ends and whether it is valid. Text
without anchors is never looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame

from paxflow.llm.batches import keyed_texts, map_texts

KINDS = ("email", "ip", "card", "phone")
SCHEMES = ("http://", "https://", "ftp://", "ftps://", "sftp://", "ssh://", "mailto:", "tel:")
ACCOUNT_WORDS = ("account", "acct", "iban", "ssn", "passport")

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"[^\s<>\"'|]*[^\s<>\"'|.,;:!?)\]}]")
ACCOUNT = re.compile(r"(?:\s?(?:no|number|nr)\b\.?)?[ :#=]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){4,33})\b")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def automaton() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for cue in ("@", "+", *"0123456789"):
        cues.add_word(cue, (cue if cue in "@+" else "digit", 1))
    for scheme in SCHEMES:
        cues.add_word(scheme, ("scheme", len(scheme)))
    for word in ACCOUNT_WORDS:
        for form in {word, word.upper(), word.capitalize()}:
            cues.add_word(form, ("account", len(form)))
    cues.make_automaton()
    return cues


def find_spans(text: str, cues: ahocorasick.Automaton) -> list[Span]:
    """All spans ``(kind, start, end)`` of a text in code points, end exclusive.

    Spans of one kind never overlap; the leftmost comes first, and text that a
    rejected candidate covered is not tried again.
    """
    spans: list[Span] = []
    after = dict.fromkeys(("email", "ip", "card", "phone", "url", "account"), 0)

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (cue, length) in cues.iter(text):
        at = last - length + 1
        if cue == "digit":
            if at >= after["ip"]:
                if found := IP.match(text, at):
                    parts = [p.lstrip("0") for p in found.groups()]
                    keep("ip", at, found.end(), all(len(p) < 4 and int(p or 0) < 256 for p in parts))
                else:
                    after["ip"] = DIGITS.match(text, at).end()
            if at >= after["card"] and (found := CARD.match(text, at)):
                digits = found[0].replace(" ", "").replace("-", "")
                keep("card", at, found.end(), 13 <= len(digits) <= 19 and luhn(digits))
        elif cue == "@":
            start = at
            while start > after["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                keep("email", start, found.end())
        elif cue == "+":
            if found := PHONE.match(text, at):
                keep("phone", at, found.end(), 9 <= sum(map(str.isdigit, found[0])) <= 15)
        elif cue == "scheme":
            if at >= after["url"] and (found := URL_REST.match(text, last + 1)):
                keep("url", at, found.end())
        elif at >= after["account"] and (found := ACCOUNT.match(text, last + 1)):
            keep("account", found.start(1), found.end(1))
    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``doc_id`` and ``spans``, an array of structs ``kind``, ``start``, ``end``
    (code points, end exclusive) ordered by kind and start: e-mail and IP
    addresses, card and phone numbers, then URLs and account numbers. Null and
    empty texts have no spans; repeated rows give repeated results; other
    columns are ignored.
    """
    order = {k: i for i, k in enumerate((*KINDS, "url", "account"))}

    def make() -> Callable:
        cues = automaton()

        def work(doc_ids, texts):
            found = [sorted(find_spans(t.decode("utf-8", "surrogatepass"), cues),
                            key=lambda s: (order[s[0]], s[1])) for t in texts]
            return doc_ids, [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found]
        return work

    return map_texts(keyed_texts(docs),
                     "doc_id long, spans array<struct<kind: string, start: int, end: int>>", make)
